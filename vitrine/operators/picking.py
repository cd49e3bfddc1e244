"""Deduplication and top-N selection by an explicit order. Rows are reduced map-side first to avoid hot-key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)


def first_non_null(value: Column, order_by: Column) -> Column:
    """Return an aggregate expression for the non-null ``value`` with the lowest ``order_by``."""
    return min_by(value, when(value.isNotNull(), order_by))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by``. Null keys form one group."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``order_by``. Null keys form one group."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, agg_func: Callable
) -> DataFrame:
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_struct, order_by).alias("_picked")
    )
    return deduplicated_df.select(
        *[name if name in keys else f"_picked.{name}" for name in df.columns]
    )


def top_n_rows(df: DataFrame, sort_keys: Sequence[Column], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``sort_keys`` (ascending, nulls first), with a 1-based rank in ``place``."""
    entry = struct(struct(*sort_keys).alias("key"), struct(*df.columns).alias("row"))
    top_entries_df = (
        df.orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    ranked_df = top_entries_df.select(
        posexplode("entries.row").alias("position", "row")
    )
    return ranked_df.select((col("position") + 1).alias("place"), "row.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark plans this as a window group limit, so each task emits at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
