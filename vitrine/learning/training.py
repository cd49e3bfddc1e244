"""Prepare training data for reproducible model fitting."""

import math

from pyspark.sql import DataFrame

from vitrine.scratch import materialize

SEED = 20190101

# Partitions stay small until there are enough to keep a modest cluster busy, then grow in size instead.
_SMALL_TASK_ROWS = 20_000
_LARGE_TASK_ROWS = 500_000
_TARGET_PARALLELISM = 64


def repartition_deterministically(
    df: DataFrame, unique_key: str, row_count: int
) -> DataFrame:
    """Repartition and sort ``df`` by ``unique_key`` so that its layout depends only on its content.

    Seeded sampling and floating-point sums depend on partitioning and row order, which would otherwise vary with
    the input files and the cluster size.
    """
    num_partitions = math.ceil(
        max(
            2,
            min(row_count / _SMALL_TASK_ROWS, _TARGET_PARALLELISM),
            row_count / _LARGE_TASK_ROWS,
        )
    )
    return materialize(
        df.repartition(num_partitions, unique_key).sortWithinPartitions(unique_key)
    )
