"""Streaming jobs that update competitor tables as new exports arrive."""

from pyspark.sql import DataFrame

from vitrine.market import listings, marketplace
from vitrine.sources import csv_exports
from vitrine.streaming.base import IncrementalAggregateJob, StreamJob


def marketplace_orders_job(lines_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that incrementally updates the marketplace order fact table, with the same result as a full load."""
    return IncrementalAggregateJob(
        marketplace.order_fact(lines_df), ["id_pedido"], folder
    )


def listing_prices_job(exports_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts the latest price of each listing and quarantines exports with invalid headers."""
    validated_df = csv_exports.validate_exports(
        exports_df, {listings.FEED: listings.TRACKING_COLUMNS}
    )
    latest_prices_df = listings.get_latest_prices(
        csv_exports.parse_accepted_records(validated_df, listings.FEED)
    )
    return IncrementalAggregateJob(
        latest_prices_df,
        ["listing_code"],
        folder,
        set_aside=csv_exports.get_rejected_exports(validated_df),
    )
