"""Cube aggregation with an exact distinct count, without expanding the input once per grouping set."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    lag,
    spark_partition_id,
    struct,
)

ROWS_PER_TASK = 250_000


def cube_with_distinct_count(
    rows: DataFrame,
    dimensions: Sequence[str],
    distinct_col: str,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Cube ``rows`` by ``dimensions``, summing ``measures`` and counting distinct non-null ``distinct_col`` values.

    Returns ``grouping_id``, the dimensions, the ``distinct`` count and one sum per measure.

    Spark's default plan shuffles every row once per grouping set. This instead pre-aggregates the rows into
    cells and flags the first cell in which each value occurs within each group. The flags are additive, so only
    the cell totals need cubing. A value's window holds at most one row per cell and input partition, regardless
    of how many input rows it has.

    The input is counted first, so that each task groups and sorts about ``ROWS_PER_TASK`` rows at any scale.
    """
    num_partitions = max(
        math.ceil(rows.count() / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    keys = [distinct_col, *dimensions]
    measures_df = rows.select(
        *keys, *[value.alias(name) for name, value in measures.items()]
    )
    # Aggregating before the shuffle would hold nearly a whole input partition in memory. Instead, use the
    # source partition id as a salt to spread heavily skewed values.
    salted_df = measures_df.withColumn("_source", spark_partition_id()).repartition(
        num_partitions, *keys, "_source"
    )
    cells_df = (
        salted_df.groupBy(*keys, "_source")
        .agg(*[F.sum(name).alias(name) for name in measures])
        .repartition(num_partitions, distinct_col)
    )
    first_flags = {}
    for index, (sort_cols, grouping_sets) in enumerate(
        _plan_sort_orders(dimensions).items()
    ):
        lag_col = f"_previous_{index}"
        cells_df = cells_df.withColumn(
            lag_col,
            lag(struct(*sort_cols)).over(
                Window.partitionBy(distinct_col).orderBy(*sort_cols)
            ),
        )
        for grouping_set in grouping_sets:
            same_group = [
                col(name).eqNullSafe(col(lag_col)[name]) for name in grouping_set
            ]
            is_duplicate = reduce(and_, same_group, col(lag_col).isNotNull())
            first_flags[f"_first_{_compute_grouping_id(grouping_set, dimensions)}"] = (
                col(distinct_col).isNotNull() & ~is_duplicate
            )
    totals_df = cells_df.groupBy(*dimensions).agg(
        *[F.sum(name).alias(name) for name in measures],
        *[count_if(flag).alias(name) for name, flag in first_flags.items()],
    )
    distinct_counts = array(
        *[F.sum(f"_first_{grouping_id}") for grouping_id in range(len(first_flags))]
    )
    return totals_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_id"),
        get(distinct_counts, F.grouping_id().cast("int")).alias("distinct"),
        *[F.sum(name).alias(name) for name in measures],
    )


def _compute_grouping_id(grouping_set: Sequence[str], dimensions: Sequence[str]) -> int:
    return sum(
        1 << bit
        for bit, name in enumerate(reversed(dimensions))
        if name not in grouping_set
    )


def _plan_sort_orders(
    dimensions: Sequence[str],
) -> dict[tuple[str, ...], list[tuple[str, ...]]]:
    """Map each sort order to the grouping sets it covers as prefixes. Three dimensions need only three orders."""
    rotations = [
        (*dimensions[start:], *dimensions[:start]) for start in range(len(dimensions))
    ]
    sort_orders = defaultdict(list)
    for size in range(len(dimensions) + 1):
        for grouping_set in combinations(dimensions, size):
            sort_orders[
                next(
                    (
                        order
                        for order in rotations
                        if set(order[:size]) == set(grouping_set)
                    ),
                    grouping_set,
                )
            ].append(grouping_set)
    return sort_orders
