"""Parsing and aggregation of competitor price listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lower, max_by, percentile_approx

from vitrine.functions.numbers import parse_brl
from vitrine.functions.text import first_word
from vitrine.operators.columns import nullify_missing_tokens
from vitrine.operators.versions import build_value_history
from vitrine.sources import csv_exports

FEED = "listings"

# Columns required to track a listing across export files.
TRACKING_COLUMNS = ("listing_code", "price_brl")

# Normalised header names never contain a hyphen, so this placeholder cannot collide with them.
UNNAMED_COLUMN = "unnamed-column"


def price_fact(listings: DataFrame, strict: bool = False) -> DataFrame:
    """Return the listings with a numeric ``price_brl``. A malformed price becomes null, or fails the job if ``strict``."""
    return nullify_missing_tokens(listings).withColumn(
        "price_brl", parse_brl(col("price_brl"), strict)
    )


def parse_listing_exports(exports: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the accepted listing exports into the union of their columns, as strings, most frequent first.

    ``headers`` comes from ``csv_exports.materialize_export_validation``.
    """
    accepted_headers = headers.filter((col("feed") == FEED) & col("reason").isNull())
    name_counts = (
        accepted_headers.select(explode("names").alias("name"))
        .filter(col("name") != "price_brl")
        .groupBy("name")
        .count()
    )
    other_names = [
        name
        for name, _ in sorted(
            name_counts.collect(), key=lambda row: (-row["count"], row["name"])
        )
    ]
    columns = [
        col("cells")[name].alias(name or UNNAMED_COLUMN)
        for name in ("price_brl", *other_names)
    ]
    return csv_exports.parse_accepted_records(exports, FEED, headers).select(*columns)


def _extract_listing_prices(records: DataFrame) -> DataFrame:
    return price_fact(
        csv_exports.select_record_columns(records, TRACKING_COLUMNS)
    ).dropna()


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return the latest and lowest price of each listing in accepted export records. Supports streaming input."""
    return (
        _extract_listing_prices(records)
        .groupBy("listing_code")
        .agg(
            max_by("price_brl", "line_no").alias("price_brl"),
            F.max("line_no.file_id").alias("file_id"),
            F.min("price_brl").alias("lowest_price"),
            count("*").alias("seen_count"),
        )
    )


def build_price_history(records: DataFrame) -> DataFrame:
    """Build each listing's price history. A price is valid from the export that introduced it to the one that changed it.

    If a listing appears more than once in an export, its last record is used.
    """
    by_listing_and_file = _extract_listing_prices(records).groupBy(
        "listing_code", col("line_no.file_id").alias("file_id")
    )
    prices = by_listing_and_file.agg(
        max_by("price_brl", "line_no.record_no").alias("price_brl")
    )
    versions = build_value_history(
        prices,
        key="listing_code",
        sequence="file_id",
        value="price_brl",
        time="file_id",
    )
    return versions.withColumnsRenamed(
        {"valid_from": "from_file", "valid_to": "to_file", "observations": "file_count"}
    )


def categorize_prices(prices: DataFrame) -> DataFrame:
    """Return the positive prices from the price fact, using the lower-cased first word of the title as the category."""
    positive_prices = prices.filter(col("price_brl") > 0)
    return positive_prices.select(
        lower(first_word(col("title"))).alias("categoria"),
        col("price_brl").alias("price"),
    )


def compute_price_quartiles(prices: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate price quartiles per category in bounded memory, with a relative rank error of 1/``accuracy``."""
    quartiles = percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        categorize_prices(prices)
        .groupBy("categoria")
        .agg(
            count("*").alias("listing_count"),
            F.min("price").alias("min_price"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(("p25", "p50", "p75"))
            ],
            F.max("price").alias("max_price"),
        )
    )
