"""Approximate counts using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    year,
)

from vitrine.analytics.facts import year_and_month

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

MIN_FREQUENT_SHARE = 0.005
FREQUENCY_TOLERANCE = 0.001


def build_monthly_sketches(facts: DataFrame) -> DataFrame:
    """Return each month's row count and HyperLogLog sketches of its buyers and products."""
    return (
        facts.filter(col("data_pedido").isNotNull())
        .groupBy(*year_and_month())
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id_cliente", HLL_PRECISION).alias("buyers"),
            hll_sketch_agg("id_produto", HLL_PRECISION).alias("products"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and products per month, per year and overall from ``build_monthly_sketches`` output."""
    return sketches.rollup("ano", "mes").agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("buyers", "products")
        ],
    )


def find_frequent_products(
    facts: DataFrame,
    min_share: float = MIN_FREQUENT_SHARE,
    tolerance: float = FREQUENCY_TOLERANCE,
) -> DataFrame:
    """Return every product in at least ``min_share`` of a year's rows, and none below ``min_share - tolerance``.

    A frequent-items sketch with m counters has an error of at most 3.5 N / m for any row order. With 8 / tolerance
    counters that is under half the tolerance, so a threshold midway between the two shares meets both guarantees.
    """
    num_counters = math.ceil(8 / tolerance)
    num_candidates = math.ceil(1 / (min_share - tolerance))
    top_k = call_function(
        "approx_top_k", col("id_produto"), lit(num_candidates), lit(num_counters)
    )
    yearly_top_k = (
        facts.dropna(subset=["data_pedido", "id_produto"])
        .groupBy(year("data_pedido").alias("ano"))
        .agg(top_k.alias("leaders"), count("*").alias("year_rows"))
    )
    estimates = yearly_top_k.select(
        "ano", inline("leaders").alias("id_produto", "estimated_rows"), "year_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= (min_share - tolerance / 2) * col("year_rows")
    )
