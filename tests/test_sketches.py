"""Tests that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, localtimestamp, when

from tests.support import connect_duckdb
from vitrine.analytics import sketches
from vitrine.plans import competitors, expected, sales
from vitrine.sources.raw import read_table


def sorted_groups(data_dir: str, sql: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for *key, value in connect_duckdb(data_dir).sql(sql).fetchall():
        groups[tuple(key)].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def assert_within_rank_tolerance(
    sorted_values: list, estimates: dict[float, float], tolerance: float
) -> None:
    for quantile, estimate in estimates.items():
        min_rank = math.floor((quantile - tolerance) * len(sorted_values))
        max_rank = math.ceil((quantile + tolerance) * len(sorted_values))
        assert estimate in sorted_values[max(min_rank - 1, 0) : max_rank]


def test_price_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = sorted_groups(data_dir, expected.statement("competitor_category_prices"))
    estimates = competitors.approx_competitor_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = groups[(row.categoria,)]
        assert (row.listing_count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        assert_within_rank_tolerance(
            prices, {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}, 0.01
        )


def test_ticket_quantiles_are_within_rank_tolerance(spark, data_dir):
    orders_sql = expected.statement("fact_marketplace_orders")
    groups = sorted_groups(
        data_dir,
        f"SELECT estado, year(data_pedido), ticket_medio FROM ({orders_sql}) WHERE ticket_medio IS NOT NULL",
    )
    estimates = competitors.approx_ticket_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        tickets = groups[row.estado, row.ano]
        assert row.order_count == len(tickets)
        assert_within_rank_tolerance(
            tickets, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}, 0.005
        )


def test_distinct_buyer_and_product_counts_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT year(data_pedido) AS ano, month(data_pedido) AS mes,
               count(*), count(DISTINCT id_cliente), count(DISTINCT id_produto)
        FROM order_facts WHERE data_pedido IS NOT NULL GROUP BY ROLLUP (ano, mes)
    """
    counts_by_period = {
        row[:2]: row[2:] for row in connect_duckdb(data_dir).sql(exact_sql).fetchall()
    }
    estimates = sales.approx_distinct_buyers(spark, data_dir).collect()
    assert len(estimates) == len(counts_by_period)
    for row in estimates:
        row_count, *distinct_counts = counts_by_period[row.ano, row.mes]
        assert row.row_count == row_count
        assert all(
            abs(approx - exact) <= max(0.05 * exact, 2)
            for approx, exact in zip((row.buyers, row.products), distinct_counts)
        )


def assert_frequent_products(facts_df, estimates_df) -> None:
    year_product_df = facts_df.select(F.year("data_pedido"), "id_produto").dropna()
    frequencies = {
        (year, product): count
        for year, product, count in year_product_df.groupBy(*year_product_df.columns)
        .count()
        .collect()
    }
    year_totals = Counter()
    for (year, _), count in frequencies.items():
        year_totals[year] += count
    estimates = {(row.ano, row.id_produto): row for row in estimates_df.collect()}
    assert (
        estimates
        and {
            key
            for key, count in frequencies.items()
            if count >= 0.005 * year_totals[key[0]]
        }
        <= estimates.keys()
    )
    for key, row in estimates.items():
        assert (
            row.year_rows == year_totals[row.ano]
            and frequencies[key] >= 0.004 * row.year_rows
        )
        assert abs(row.estimated_rows - frequencies[key]) <= 0.001 * row.year_rows


def test_frequent_products_are_within_error_bounds(spark, data_dir):
    assert_frequent_products(
        read_table(spark, data_dir, "order_facts"),
        sales.approx_best_sellers(spark, data_dir),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    # The frequent products come first, exactly at the frequency threshold; a long tail then decrements their counters.
    product_id = when(col("id") < 150_000, col("id") % 100).otherwise(col("id"))
    facts_df = spark.range(0, 300_000, 1, 3).select(
        product_id.alias("id_produto"), localtimestamp().alias("data_pedido")
    )
    assert_frequent_products(facts_df, sketches.find_frequent_products(facts_df))
