"""Queries on competitor listings and orders."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics.facts import deduplicate_orders
from vitrine.jobs import competitors
from vitrine.learning import prices
from vitrine.market import comparison, listings, marketplace
from vitrine.scratch import materialize, create_scratch_folder
from vitrine.session import run_concurrently
from vitrine.shop.catalogue import product_dimension
from vitrine.sources import csv_exports
from vitrine.sources.raw import ParquetTables, read_table
from vitrine.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _load_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.price_fact(read_table(spark, data_dir, "competitor_listings"))


def _load_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return marketplace.order_fact(read_table(spark, data_dir, "marketplace_lines"))


def scan_csv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every CSV export as a string, converting missing-value tokens to null."""
    return csv_exports.export_cells(read_table(spark, data_dir, "competitor_files"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized column names of each export, with collisions flagged."""
    return csv_exports.parse_export_headers(
        read_table(spark, data_dir, "competitor_files")
    )


def competitor_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both competitor fact tables from raw CSV exports and return a load report for each feed."""
    exports_df = read_table(spark, data_dir, "competitor_files")
    return competitors.load_exports(
        exports_df, create_scratch_folder(spark), Warehouse.temporary(spark)
    )


def fact_competitor_prices(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the listings with a numeric price and return the fact table."""
    listings_df = read_table(spark, data_dir, "competitor_listings")
    return competitors.load_prices(listings_df, Warehouse.temporary(spark), strict)


def fact_marketplace_orders(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the delivered marketplace orders and return the fact table."""
    lines_df = read_table(spark, data_dir, "marketplace_lines")
    return competitors.load_marketplace(lines_df, Warehouse.temporary(spark), strict)


def marketplace_lines_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every marketplace line into typed columns and flags. Malformed lines are also quarantined."""
    lines_df = read_table(spark, data_dir, "marketplace_lines")
    competitors.quarantine_lines(lines_df, create_scratch_folder(spark))
    return marketplace.parse_lines(lines_df)


def marketplace_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up marketplace orders and freight by city, by state and overall."""
    return marketplace.compute_region_totals(_load_marketplace_orders(spark, data_dir))


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of the marketplace's average ticket per state and year."""
    return marketplace.compute_ticket_quantiles(
        _load_marketplace_orders(spark, data_dir)
    )


def shop_vs_marketplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop's monthly order count and average order value with the marketplace's."""
    shop_orders_df = deduplicate_orders(read_table(spark, data_dir, "order_facts"))
    return comparison.compare_monthly_orders(
        shop_orders_df, _load_marketplace_orders(spark, data_dir)
    )


def approx_competitor_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitor's price quartiles per category."""
    return listings.compute_price_quartiles(_load_competitor_prices(spark, data_dir))


def competitor_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each competitor listing across exports."""
    exports_df = read_table(spark, data_dir, "competitor_files")
    validated_exports = csv_exports.validate_exports(
        exports_df, {listings.FEED: listings.TRACKING_COLUMNS}
    )
    return listings.build_price_history(
        csv_exports.parse_accepted_records(validated_exports, listings.FEED)
    )


def competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shop's median price with the competitor's in each category."""
    source = ParquetTables(spark, data_dir)
    product_dim_df = product_dimension(
        source.read("shop_products"), source.read("shop_prices")
    )
    return comparison.compute_price_gap(
        product_dim_df, _load_competitor_prices(spark, data_dir)
    )


def competitor_product_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shop product name to the most similar competitor listing."""
    products_df = read_table(spark, data_dir, "shop_products")
    return comparison.match_products(
        products_df, _load_competitor_prices(spark, data_dir)
    )


def competitor_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices from titles and colors, and log the model's error on held-out listings."""
    features_df = materialize(
        prices.build_listing_features(_load_competitor_prices(spark, data_dir))
    )
    imputed_df, holdout_error = run_concurrently(
        spark,
        lambda: prices.impute_prices(features_df),
        lambda: prices.evaluate_holdout(features_df),
    )
    log.info("%s", holdout_error)
    return imputed_df
