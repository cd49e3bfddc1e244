"""Per-document shingle sets, ordered by ascending document frequency for prefix filtering.

Shingles are compared by 64-bit hash. Document frequencies are counted over the whole corpus.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from vitrine.llm.blocks import Block, ShardExchange, TextBlocks
from vitrine.llm.hashing import distinct, window_hashes, word_hashes

_SET_PROFILE_SCHEMA = "doc_id long, size long, digest binary, badge long, prefix_start long, prefix array<long>, shared binary"

# Within a shard, shingles are keyed by 32 more hash bits. A collision only overestimates their document frequency.
_DOC_FREQUENCY_DTYPE = np.dtype([("key", "<u4"), ("documents", "<u4")])
_BUCKETS_PER_DOUBLING = 6


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return sorted hashes of the distinct ``width``-word shingles, with A-Z lower-cased. Shorter texts form one shingle."""
    words = word_hashes(text.lower())
    return distinct(window_hashes(words, min(width, max(len(words), 1))))


def build_set_profiles(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``size`` and ``digest`` of its shingle set.

    The other columns are null unless enough shingles occur in other rows to reach ``percent`` similarity:

    - ``shared``: the shingles that also occur in another row, packed as bytes.
    - ``prefix``: the rarest shared shingles, starting at index ``prefix_start`` of the ordered set. Two similar
      sets always have a prefix shingle in common.
    - ``badge``: a nearly unique ranking key that increases with the frequency of the prefix shingles. Among
      near-duplicates it is highest for the base text that the others are variants of.
    """
    blocks = TextBlocks(docs, block_bytes)
    frequency_buckets = blocks.inquire(
        ShardExchange(
            partial(_count_block_shingles, width),
            _DOC_FREQUENCY_DTYPE,
            _bucket_doc_frequencies,
            np.dtype("u1"),
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_SET_PROFILE_SCHEMA))
    return blocks.apply(
        partial(_profile_block, width, percent, schema),
        _SET_PROFILE_SCHEMA,
        frequency_buckets,
    )


def _count_block_shingles(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    all_shingles = np.concatenate(
        [hash_shingles(text, width) for text in block.texts()]
    )
    shingles, doc_counts = np.unique(all_shingles, return_counts=True)
    return shingles, np.rec.fromarrays(
        [shingles, doc_counts], dtype=_DOC_FREQUENCY_DTYPE
    )


def _bucket_doc_frequencies(tallies: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log scale. Only shingles that occur in a single row get bucket 0."""
    _, shingle_indexes = np.unique(tallies["key"], return_inverse=True)
    frequencies = np.bincount(shingle_indexes, tallies["documents"])
    return np.ceil(_BUCKETS_PER_DOUBLING * np.log2(frequencies))[shingle_indexes]


def _profile_block(
    width: int, percent: int, schema: pa.Schema, block: Block, grades: np.ndarray
) -> pa.Table:
    shingle_sets = [hash_shingles(text, width) for text in block.texts()]
    _, shingle_indexes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    buckets_per_doc = np.split(
        grades[shingle_indexes],
        np.cumsum([len(shingles) for shingles in shingle_sets])[:-1],
    )
    rows = map(
        partial(_profile_document, percent),
        block.doc_ids.to_pylist(),
        shingle_sets,
        buckets_per_doc,
    )
    return pa.Table.from_pylist(list(rows), schema)


def _profile_document(
    percent: int, doc_id: int | None, shingles: np.ndarray, grades: np.ndarray
) -> dict:
    size = len(shingles)
    shared_count = np.count_nonzero(grades)
    digest = xxh3_128_digest(shingles)
    row = {"doc_id": doc_id, "size": size, "digest": digest}
    min_overlap = max(-(-percent * size // 100), 1)
    if doc_id is None or shared_count < min_overlap:
        return row
    rarest_first = np.argsort(grades, kind="stable")
    prefix = rarest_first[: size - min_overlap + 1]
    return row | {
        "badge": int(grades[prefix].mean() * 128) << 48 | int.from_bytes(digest[:6]),
        "prefix_start": size - shared_count,
        "prefix": shingles[prefix[size - shared_count :]].view(np.int64),
        "shared": shingles[grades > 0].tobytes(),
    }
