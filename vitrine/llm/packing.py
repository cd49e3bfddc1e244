"""Sequence packing by power-of-two decomposition.

Follows Pouransari et al., "Dataset Decomposition" (2024). Each document is split into segments according to the
binary representation of its token count, and segments are bucketed by length. Each segment is its own sequence, so
no sequence crosses a document boundary or needs padding. A training batch takes a fixed number of tokens from a
single bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from vitrine.llm.hashing import mark_run_starts
from vitrine.llm.token_ids import ID_BYTES, TextEncoder, pack_ids
from vitrine.operators.running import with_row_number
from vitrine.scratch import store

_SEGMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLICE_BYTES = 5 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` JSON file and the end-of-document token id. Only the driver reads the file.

    Set ``by_word`` if the tokenizer splits on whitespace and discards it. Each worker then caches the token ids
    of each word, which gives the same output several times faster.
    """

    path: str
    end_id: int
    by_word: bool = False


def split_into_powers_of_two(n_tokens: int, longest: int) -> list[int]:
    """Decompose ``n_tokens`` into the fewest powers of two no larger than ``longest``, in descending order."""
    n_full, remainder = divmod(n_tokens, longest)
    return [longest] * n_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def tokenize_into_segments(
    docs: DataFrame, vocabulary: Vocabulary, longest: int = 4096
) -> DataFrame:
    """Tokenize each row and split it into segments with ``split_into_powers_of_two``. No shuffle is required.

    Returns one row per segment: ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text produces only the end-of-document token. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"The longest sequence must be a power of two, not {longest}")
    # Workers cache broadcast values across tasks, so an encoder stored in this one is built once per worker.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(vocabulary.path).read_text(encoding="utf-8")}
    )
    schema = to_arrow_schema(StructType.fromDDL(_SEGMENT_SCHEMA))
    end_token = pack_ids([vocabulary.end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = tokenizer_bc.value
        if "encoder" not in cache:
            cache["encoder"] = TextEncoder(
                Tokenizer.from_str(cache["json"]), vocabulary.by_word
            )
        for batch in _split_batches(batches):
            encoded = zip(
                batch["doc_id"].to_pylist(),
                cache["encoder"].encode(batch["text"]).to_pylist(),
            )
            segments = [
                seg
                for doc_id, ids in encoded
                for seg in _iter_segments(doc_id, ids + end_token, longest)
            ]
            yield pa.RecordBatch.from_pylist(segments, schema)
            # Workers are reused, and Arrow would otherwise retain its hash table memory across all later tasks.
            pa.default_memory_pool().release_unused()

    text = make_valid_utf8(coalesce("text", lit("")))
    return docs.select(col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        tokenize_batches, _SEGMENT_SCHEMA
    )


def assign_length_buckets(segments: DataFrame, batch_tokens: int = 4096) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``batch`` columns to segments. The ``ids`` column is optional.

    Buckets are ordered from longest to shortest, and ``sequence_id`` numbers their sequences consecutively from 0.
    Within a bucket, sequences are ordered pseudo-randomly by a hash, and ``batch`` numbers the groups of
    ``batch_tokens`` tokens. ``offset`` is always 0. Row numbering is distributed, not done in one task per bucket.
    """
    segments = store(segments)
    sort_keys = [xxhash64("doc_id", "start"), "doc_id", "start"]
    numbered = with_row_number(segments, sort_keys, ["length"], "place")

    bucket_start, running_total = lit(0), 0
    for length, count in sorted(
        segments.groupBy("length").count().collect(), reverse=True
    ):
        bucket_start = when(col("length") == length, running_total).otherwise(
            bucket_start
        )
        running_total += count
    index_in_bucket = col("place") - 1
    return numbered.select(
        *segments.columns,
        (bucket_start + index_in_bucket).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        floor(
            index_in_bucket / greatest(floor(batch_tokens / col("length")), lit(1))
        ).alias("batch"),
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences as Parquet to a new ``folder``, partitioned by length so a data loader can read each bucket."""
    sequences.sortWithinPartitions("length", "sequence_id").write.partitionBy(
        "length"
    ).parquet(folder)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``_SLICE_BYTES`` of text."""
    for batch in batches:
        starts = np.flatnonzero(
            mark_run_starts(
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
            )
        )
        yield from map(batch.slice, starts, np.diff(starts, append=batch.num_rows))


def _iter_segments(doc_id: int | None, ids: bytes, longest: int) -> Iterator[dict]:
    n_tokens, start = len(ids) // ID_BYTES, 0
    for length in split_into_powers_of_two(n_tokens, longest):
        segment_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        yield {
            "doc_id": doc_id,
            "start": start,
            "length": length,
            "doc_tokens": n_tokens,
            "ids": segment_ids,
        }
        start += length
