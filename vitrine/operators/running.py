"""Running totals, row numbers and medians over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from vitrine.functions.numbers import zero_if_null
from vitrine.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total (``name``) and an overall total (``name_all``) for each of ``measures``.

    Totals are computed per group of ``keys``, or over the whole table if there are none. ``order_by`` must be
    unique within a group and the measures must not be null. A plain window would sort a whole group in one task.
    This instead range-partitions the table evenly; each partition sums its own rows and adds the subtotals of the
    preceding partitions.
    """
    group_key = struct(*keys) if keys else lit(0)
    range_partitioned_df = df.repartitionByRange(*keys, *order_by)
    # Range boundaries are sampled, so materialize the partitions to keep them stable across both reads.
    partitioned_df = materialize(
        range_partitioned_df.withColumns(
            {"_slice": spark_partition_id(), "_group": group_key}
        )
    )

    subtotals_df = partitioned_df.groupBy("_slice", "_group").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = subtotals_df.select(
        "_slice",
        "_group",
        struct(
            *[
                zero_if_null(F.sum(name).over(preceding_window)).alias(name)
                for name in measures
            ]
        ).alias("_before"),
        *[F.sum(name).over(group_window).alias(f"{name}_all") for name in measures],
    )

    running_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col("_before")[name] + F.sum(value).over(running_window)
        for name, value in measures.items()
    }
    return (
        partitioned_df.join(offsets_df, ["_slice", "_group"])
        .withColumns(running_totals)
        .drop("_slice", "_group", "_before")
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but distributed across tasks."""
    return with_running_totals(df, order_by, {name: lit(1)}, keys).drop(f"{name}_all")


def compute_exact_medians(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Return the ``count`` and exact ``median`` per group, given one row per group and distinct ``value_col``."""
    ranked_df = with_running_totals(
        histogram_df, [value_col], {"_rank": col(frequency_col)}, keys
    )
    cumulative_count = col("_rank")
    total_count = col("_rank_all")
    is_median_bin = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col(frequency_col)) <= total_count
    )
    median = (F.min(value_col) + F.max(value_col)).cast("double") / 2
    return (
        ranked_df.filter(is_median_bin)
        .groupBy(*keys)
        .agg(F.max(total_count).alias("count"), median.alias("median"))
    )
