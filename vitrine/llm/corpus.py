"""Helpers for reading corpus tables, keying their rows and passing texts to Python UDFs."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitrine.operators.joins import broadcast_if_small, lookup_join
from vitrine.scratch import store
from vitrine.sources import files

ROW_KEY = ("doc_id", "text_hash")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, assigned by the CRC-32 of its ``doc_id`` string modulo ``num_folds``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY``, ``text`` and the original ``row``, nested in a struct to avoid column name collisions.

    The key distinguishes rows with null or duplicate ids, unless their texts are also equal.
    """
    return docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", struct("*").alias("row")
    )


def exclude_rows(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_keys``, which holds either ``doc_id`` alone or ``ROW_KEY``.

    The keys are broadcast if their row count is small, which avoids shuffling the documents.
    """
    keys = broadcast_if_small(store(excluded_keys))
    return lookup_join(
        with_row_key(docs), keys, excluded_keys.columns, "left_anti", match_nulls=True
    ).select("row.*")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def iter_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the values of a ``text_bytes`` column, copying them out of Arrow one at a time."""
    return (text.as_py() for text in texts)


def map_text_bytes(func: Callable[[bytes], Any], result_type: str) -> Column:
    """Apply ``func`` to the ``text_bytes`` of every row using a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in iter_texts(texts)], arrow_type)

    return apply(text_bytes())
