"""Diff two versions of a table whose key is not necessarily unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    bool_or,
    col,
    collect_set,
    lit,
    posexplode,
    when,
)

from vitrine.operators.joins import lookup_join
from vitrine.scratch import materialize


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return one row for each ``key``, including null, whose old and new rows differ as multisets.

    Each row has the ``outcome`` (added, removed or changed) and the counts ``old_rows`` and ``new_rows``. For a
    changed key, ``changed_columns`` lists the columns whose sets of values differ, in schema order. A key's rows
    are never collected into a single array.
    """
    count_aggs = [F.sum(side).alias(side) for side in ("old_rows", "new_rows")]
    old_count = col("old_rows")
    new_count = col("new_rows")
    tagged_df = old_df.withColumns(
        {"old_rows": lit(1), "new_rows": lit(0)}
    ).unionByName(new_df.withColumns({"old_rows": lit(0), "new_rows": lit(1)}))
    row_counts_df = materialize(tagged_df.groupBy(*old_df.columns).agg(*count_aggs))

    outcome = (
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    key_counts_df = row_counts_df.groupBy(key).agg(
        *count_aggs, bool_or(old_count != new_count).alias("differs")
    )
    diff_keys_df = materialize(
        key_counts_df.filter("differs").select(
            key, outcome.alias("outcome"), "old_rows", "new_rows"
        )
    )

    is_changed = col("outcome") == "changed"
    changed_df = lookup_join(
        row_counts_df,
        diff_keys_df.filter(is_changed).select(key),
        [key],
        "left_semi",
        match_nulls=True,
    )
    unpivoted = posexplode(
        array(*[col(name).cast("string") for name in old_df.columns])
    ).alias("column_no", "value")
    value_counts_df = (
        changed_df.select(key, "old_rows", "new_rows", unpivoted)
        .groupBy(key, "column_no", "value")
        .agg(*count_aggs)
    )
    changed_positions_df = (
        value_counts_df.filter((old_count == 0) | (new_count == 0))
        .groupBy(key)
        .agg(collect_set("column_no").alias("at"))
    )

    changed_names = F.filter(
        lit(old_df.columns), lambda _, position: array_contains("at", position)
    )
    diff_df = lookup_join(diff_keys_df, changed_positions_df, [key], match_nulls=True)
    return diff_df.withColumn(
        "changed_columns", when(is_changed, array_join(changed_names, ","))
    ).drop("at")
