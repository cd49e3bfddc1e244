"""Deduplication of repeated blocks of lines, using content-defined chunking.

A rolling hash is computed over a document's line hashes, and a chunk ends at each local minimum. A boundary depends
only on the few lines around it, so the interior of a long block is chunked identically wherever it appears. Chunks
at its edges depend on the surrounding text: by default four lines determine a boundary, so a repeated block of five
lines or fewer is usually not removed if its surrounding lines differ.

Chunks are first grouped by hash, without their text. Only those with a duplicate hash are compared byte by byte.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from vitrine.functions.arrays import sub_array
from vitrine.llm.corpus import ROW_KEY, with_row_key
from vitrine.operators.joins import broadcast_if_small, lookup_join
from vitrine.scratch import store

# Match only line breaks before a non-blank line, so that blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\r\f\x0B]*+\S)"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    Chunks have at least ``least_lines`` lines, and ``2 * least_lines - 1`` on average. The rolling hash covers
    ``window`` lines. ``fingerprint`` is only used to select candidate chunks for exact comparison.
    """

    window: int = 2
    least_lines: int = 2
    fingerprint: Callable[[Column], Column] = xxhash64

    def __post_init__(self):
        if self.least_lines < 2 or not 0 < self.window <= 64:
            raise ValueError(
                "A chunk needs two lines or more, and the rolling hash covers 1 to 64 lines"
            )


def split_line_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per chunk: ``ROW_KEY``, its ``first`` line (1-based), ``length`` in lines and ``fingerprint``.

    A document's chunks cover all of its lines. Documents with fewer than ``least_lines`` lines produce no chunks.
    """
    lines = col("lines")
    min_lines = config.least_lines
    n_lines = size(lines)

    def rolling_hash(line_hash: Column, index: Column) -> Column:
        previous_hashes = [
            _rotate_left(get("hashes", index - lag), lag)
            for lag in range(1, config.window)
        ]
        return reduce(Column.bitwiseXOR, previous_hashes, line_hash)

    def is_boundary(line_no: Column) -> Column:
        neighbours = [
            get("rolling", line_no - 1 + offset)
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        return line_no.between(min_lines, n_lines - min_lines) & (
            get("rolling", line_no - 1) < least(*neighbours)
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), lit(0))
        fingerprint = config.fingerprint(sub_array(lines, start + 1, end - start))
        return struct(
            (start + 1).alias("first"),
            (end - start).alias("length"),
            fingerprint.alias("fingerprint"),
        )

    line_numbers = when(n_lines >= min_lines, sequence(lit(1), n_lines))
    return (
        with_row_key(docs)
        .select(*ROW_KEY, split("text", _LINE_BREAK).alias("lines"))
        .withColumn("hashes", transform(lines, lambda line: xxhash64(line)))
        .withColumn("rolling", transform("hashes", rolling_hash))
        .withColumn(
            "ends",
            F.filter(
                line_numbers,
                lambda line_no: (line_no == n_lines) | is_boundary(line_no),
            ),
        )
        .select(*ROW_KEY, inline(transform("ends", build_chunk)))
    )


def remove_duplicate_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate chunks across the corpus, keeping the first occurrence by ``doc_id`` and then position.

    Returns ``doc_id``, the remaining ``text``, ``n_chunks_removed`` and ``n_chars_removed`` for each row. Null,
    empty and single-line texts are unchanged. Rows with the same id and text count as one occurrence and get the
    same result. Null ids sort last, and different texts with the same id are ordered by their hash. Other columns
    are ignored, and empty input returns no rows.
    """
    deduplicated = _deduplicate_texts(docs.select("doc_id", "text"), config)
    n_chars_removed = when(
        col("n_chunks_removed") > 0, F.length("row.text") - F.length("text")
    ).otherwise(0)
    return deduplicated.select(
        "row.doc_id",
        "text",
        "n_chunks_removed",
        n_chars_removed.alias("n_chars_removed"),
    )


def apply_chunk_dedup(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``docs`` with the texts from ``remove_duplicate_chunks``, dropping rows whose lines were all removed.

    If an ``n_chars`` column exists, it is recomputed for the rows whose text changed.
    """
    is_changed = col("n_chunks_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return (
        _deduplicate_texts(docs, config)
        .filter(~col("is_emptied"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _deduplicate_texts(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the original ``row``, its deduplicated ``text``, ``n_chunks_removed`` and an ``is_emptied`` flag."""
    duplicates = store(
        _collect_chunks_per_document(_find_duplicate_chunks(docs, config))
    )
    with_duplicates = _join_chunk_lists(
        with_row_key(docs).drop("text"), duplicates, "left"
    )

    chunks = col("chunks")
    lines = when(chunks.isNotNull(), split("row.text", _LINE_BREAK))
    keep_starts = concat(
        array(lit(1)), transform(chunks, lambda chunk: chunk["first"] + chunk["length"])
    )
    keep_ends = concat(chunks["first"], array(size("lines") + 1))
    kept_lines = flatten(
        zip_with(
            keep_starts,
            keep_ends,
            lambda start, end: sub_array("lines", start, end - start),
        )
    )
    n_lines_removed = aggregate(
        chunks["length"], lit(0), lambda acc, length: acc + length
    )
    return with_duplicates.withColumn("lines", lines).select(
        "row",
        coalesce(array_join(kept_lines, "\n"), "row.text").alias("text"),
        coalesce(array_size(chunks), lit(0)).alias("n_chunks_removed"),
        (chunks.isNotNull() & (n_lines_removed == size("lines"))).alias("is_emptied"),
    )


def _find_duplicate_chunks(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the chunks that are byte-for-byte duplicates of an earlier chunk in the corpus."""
    chunks = store(split_line_chunks(docs, config))
    duplicate_hashes = (
        chunks.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    candidates = store(
        _collect_chunks_per_document(
            lookup_join(chunks, duplicate_hashes, ["fingerprint"], "left_semi")
        )
    )

    candidate_keys = broadcast_if_small(candidates.select(*ROW_KEY))
    texts = lookup_join(
        with_row_key(docs).drop("row"),
        candidate_keys,
        ROW_KEY,
        "left_semi",
        match_nulls=True,
    )
    with_lines = _join_chunk_lists(texts, candidates, "inner").withColumn(
        "lines", split("text", _LINE_BREAK)
    )

    def with_bytes(chunk: Column) -> Column:
        return chunk.withField(
            "bytes",
            array_join(sub_array("lines", chunk["first"], chunk["length"]), "\n"),
        )

    occurrences = with_lines.select(*ROW_KEY, inline(transform("chunks", with_bytes)))
    sort_key = struct(col("doc_id").isNull().alias("comes_last"), *ROW_KEY, "first")
    first_seen = (
        occurrences.groupBy("bytes")
        .agg(F.min(sort_key).alias("place"))
        .select("place.*")
        .drop("comes_last")
    )
    candidate_chunks = candidates.select(*ROW_KEY, inline("chunks"))
    return lookup_join(
        candidate_chunks, first_seen, [*ROW_KEY, "first"], "left_anti", match_nulls=True
    )


def _join_chunk_lists(texts: DataFrame, chunk_lists: DataFrame, how: str) -> DataFrame:
    """Join chunk lists to texts with a shuffle hash join, which avoids sorting the texts.

    The lists grow with the corpus, so they are never broadcast.
    """
    return lookup_join(
        texts, chunk_lists.hint("shuffle_hash"), ROW_KEY, how, match_nulls=True
    )


def _collect_chunks_per_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*ROW_KEY).agg(
        sort_array(collect_set(struct("first", "length"))).alias("chunks")
    )


def _rotate_left(value: Column, bits: int) -> Column:
    """Rotate a 64-bit value left by ``bits``, returning 0 for null."""
    return coalesce(
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits)), lit(0)
    )
