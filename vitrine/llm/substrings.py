"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Each block of documents builds a sketch of its word windows. Sketches are merged per shard, so the full sketch
   scales with the corpus and is never held in one place. It can only overestimate, so no duplicate is missed.
2. Only windows estimated to occur in at least two documents are grouped exactly, by 128-bit fingerprint, to find
   the minimum ``doc_id`` that contains them.
3. Each block removes the words covered by windows that also occur in a document with a smaller id.

The sketch follows Cormode and Muthukrishnan, "An improved data stream summary" (2005).
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.blocks import BLOCK_BYTES, Block, ShardExchange, TextBlocks
from vitrine.llm.hashing import (
    HASH_MULTIPLIER,
    mark_run_starts,
    top_bits,
    wide_word_hashes,
    window_hashes,
)

SKETCH_DEPTH = 3
COUNTERS_PER_WINDOW = 4

# A block's sketch is sparse, so only its increments are shuffled. An address maps to one counter in each row.
INCREMENT_DTYPE = np.dtype([("address", "<u4"), ("count", "u1")])

_CANDIDATE_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller id.

    Returns, for every row, ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans as word offsets (0-based,
    end exclusive) and ``text``, the remaining words joined by single spaces. Windows are matched against the
    original input, not the deduplicated output.

    Null and empty texts have no words. Duplicates within a document, or among rows that share an id, are kept. A row
    with a null id is excluded from matching on both sides. Other columns are ignored, and an empty input
    returns no rows.
    """
    blocks = TextBlocks(docs, block_bytes)
    estimates = blocks.inquire(
        ShardExchange(
            partial(_build_sketch_increments, window),
            INCREMENT_DTYPE,
            merged_estimates,
            np.dtype("u1"),
        )
    )
    duplicate_flags = blocks.inquire(
        ShardExchange(
            partial(_find_candidate_windows, window),
            _CANDIDATE_DTYPE,
            _has_earlier_occurrence,
            np.dtype(bool),
        ),
        estimates,
    )
    deduplicated = blocks.apply(
        partial(_deduplicate_block, window), _RESULT_SCHEMA, estimates, duplicate_flags
    )
    return deduplicated.withColumn("text", deduplicated["text"].cast("string"))


def merged_estimates(increments: np.ndarray) -> np.ndarray:
    """Merge the block sketches for one shard and return each address's estimated count, capped at 2."""
    bits = (COUNTERS_PER_WINDOW * len(increments) - 1).bit_length()
    hashes = increments["address"].astype(np.uint64)
    counts = increments["count"].astype(np.uint32)
    estimates = np.full(len(increments), 2, np.uint32)
    for _ in range(SKETCH_DEPTH):
        hashes = (hashes ^ (hashes >> 31)) * HASH_MULTIPLIER
        columns = top_bits(hashes, bits)
        row = np.zeros(1 << bits, np.uint32)
        np.add.at(row, columns, counts)
        np.minimum(estimates, row[columns], out=estimates)
    return estimates


class _WindowIndex:
    """Index of a block's word windows, sorted by hash. Rows with a null id are excluded.

    ``high`` and ``low`` are the fingerprint halves of each distinct window. ``places`` (word offsets in the block)
    and ``doc_ids`` have one entry per occurrence, and ``starts`` is the index where each window's occurrences begin.
    """

    def __init__(self, block: Block, width: int):
        words, row_indexes = wide_word_hashes(block.rows["text"].combine_chunks())
        high, low = (window_hashes(half, width) for half in words.T)
        self.word_counts = np.bincount(row_indexes, minlength=block.rows.num_rows)

        start_rows = row_indexes[: len(high)]
        end_rows = row_indexes[width - 1 :]
        offsets = np.flatnonzero(
            (start_rows == end_rows) & block.doc_ids.is_valid().to_numpy()[start_rows]
        )
        self.places = offsets[np.argsort(high[offsets])]
        self.doc_ids = block.doc_ids.fill_null(0).to_numpy()[row_indexes[self.places]]
        high, low = high[self.places], low[self.places]
        self.starts = np.flatnonzero(mark_run_starts(high, low))
        self.high, self.low = high[self.starts], low[self.starts]
        self.first_doc = np.minimum.reduceat(self.doc_ids, self.starts)

    def per_occurrence(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.starts, append=len(self.places)))


def _build_sketch_increments(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    windows = _WindowIndex(block, width)
    in_multiple_docs = (
        np.maximum.reduceat(windows.doc_ids, windows.starts) > windows.first_doc
    )
    return windows.high, np.rec.fromarrays(
        [windows.low, 1 + in_multiple_docs], dtype=INCREMENT_DTYPE
    )


def _find_candidate_windows(
    width: int, block: Block, estimates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    windows = _WindowIndex(block, width)
    is_candidate = estimates > 1
    fields = [
        field[is_candidate] for field in (windows.high, windows.low, windows.first_doc)
    ]
    return fields[0], np.rec.fromarrays(fields, dtype=_CANDIDATE_DTYPE)


def _has_earlier_occurrence(claims: np.ndarray) -> np.ndarray:
    """Flag each candidate window that also occurs in a document with a smaller id."""
    order = np.lexsort((claims["low"], claims["high"]))
    is_run_start = mark_run_starts(claims["high"][order], claims["low"][order])
    doc_ids = claims["doc_id"][order]
    is_duplicate = np.empty(len(claims), bool)
    is_duplicate[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    return is_duplicate


def _deduplicate_block(
    width: int, block: Block, estimates: np.ndarray, outranked: np.ndarray
) -> pa.Table:
    windows = _WindowIndex(block, width)
    in_earlier_doc = np.zeros(len(estimates), bool)
    in_earlier_doc[estimates > 1] = outranked
    is_duplicate = windows.per_occurrence(in_earlier_doc) | (
        windows.per_occurrence(windows.first_doc) < windows.doc_ids
    )
    starts_repeat = np.zeros(windows.word_counts.sum(), bool)
    starts_repeat[windows.places[is_duplicate]] = True

    masks_per_doc = np.split(starts_repeat, np.cumsum(windows.word_counts)[:-1])
    word_counts, removed_counts, spans, texts = zip(
        *map(partial(_remove_duplicate_spans, width), block.texts(), masks_per_doc)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": pa.array(word_counts, pa.int64()),
            "n_removed": pa.array(removed_counts, pa.int64()),
            "removed": pa.array(spans, _SPANS_TYPE),
            "text": pa.array(texts, pa.binary()),
        }
    )


def _remove_duplicate_spans(
    width: int, text: bytes, starts_repeat: np.ndarray
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    words = text.split()
    if not starts_repeat.any():
        return len(words), 0, [], b" ".join(words)
    is_removed = np.convolve(starts_repeat, np.ones(width, bool))[: len(words)]
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    remaining_text = b" ".join(compress(words, (~is_removed).tolist()))
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
        remaining_text,
    )
