"""Queries that backfill a streaming job from the stored tables and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.scratch import create_scratch_folder
from vitrine.sources.raw import ParquetTables
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming import setups
from vitrine.streaming.backfill import backfill


def _backfill_and_read(
    spark: SparkSession, data_dir: str, setup: setups.StreamSetup
) -> DataFrame:
    context = setups.StreamPlaces(
        create_scratch_folder(spark),
        Warehouse.temporary(spark),
        ParquetTables(spark, data_dir),
    )
    return backfill(setup, create_scratch_folder(spark), context).read()


def audit_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one timestamped audit log entry for each row inserted into the order fact table."""
    return _backfill_and_read(spark, data_dir, setups.AUDIT_LOG)


def stream_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from each order's first document as it arrives."""
    return _backfill_and_read(spark, data_dir, setups.NEW_ORDER_FACTS)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of every order."""
    return _backfill_and_read(spark, data_dir, setups.ORDER_STATE)


def stream_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed order and whether its document is still pending."""
    return _backfill_and_read(spark, data_dir, setups.PENDING_ORDERS)


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, updated incrementally as fact rows are inserted."""
    return _backfill_and_read(spark, data_dir, setups.MONTHLY_REVENUE)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales, excluding rows that arrived more than a week late."""
    return _backfill_and_read(spark, data_dir, setups.DAILY_SALES)


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently published top five products of each category."""
    return _backfill_and_read(spark, data_dir, setups.CATEGORY_LEADERS)


def stream_marketplace_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marketplace order fact table, updated incrementally as order lines arrive."""
    return _backfill_and_read(spark, data_dir, setups.MARKETPLACE_ORDERS)


def stream_competitor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of every listing, updated incrementally as CSV exports arrive."""
    return _backfill_and_read(spark, data_dir, setups.LISTING_PRICES)
