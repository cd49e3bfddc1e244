"""Jobs that load the competitor price and marketplace order fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from vitrine.functions.numbers import zero_if_null
from vitrine.jobs.refresh import load_table
from vitrine.market import listings, marketplace
from vitrine.schemas import MARKETPLACE_COLUMNS, MONEY_TOTAL
from vitrine.session import run_concurrently
from vitrine.sources import csv_exports
from vitrine.sources.datasets import replace_dataset
from vitrine.sources.warehouse import (
    COMPETITOR_PRICES_TABLE,
    MARKETPLACE_ORDERS_TABLE,
    Warehouse,
)

REQUIRED_COLUMNS = {
    listings.FEED: ("price_brl",),
    marketplace.FEED: MARKETPLACE_COLUMNS,
}

# Datasets in the quarantine folder.
QUARANTINED_FILES = "quarantined_files"
QUARANTINED_LINES = "quarantined_lines"


def _overwrite_table(warehouse: Warehouse, table: str, fact_df: DataFrame) -> DataFrame:
    load_table(warehouse, table, fact_df)
    return warehouse.read(table)


def load_prices(
    records: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the competitor price fact table from string-typed listing records and return it."""
    return _overwrite_table(
        warehouse, COMPETITOR_PRICES_TABLE, listings.price_fact(records, strict)
    )


def load_marketplace(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Aggregate string-typed order lines, overwrite the marketplace order fact table and return it."""
    return _overwrite_table(
        warehouse, MARKETPLACE_ORDERS_TABLE, marketplace.order_fact(lines, strict)
    )


def quarantine_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Quarantine marketplace lines with an unparseable date or amount, preserving their raw values."""
    return replace_dataset(
        marketplace.get_invalid_lines(lines), folder, QUARANTINED_LINES
    )


def load_price_file(path: str, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Overwrite the price fact table from a CSV file of any size and return it. ``record_no`` preserves row order."""
    records = csv_exports.read_uniform_csv(warehouse.spark, path)
    return load_prices(
        records.select("line_no.record_no", "*").drop("line_no"), warehouse, strict
    )


def load_uniform_files(
    listings_path: str,
    marketplace_path: str,
    warehouse: Warehouse,
    strict: bool = False,
) -> None:
    """Overwrite both fact tables from CSVs of any size. Each path is a file or a folder of files sharing a header."""
    load_prices(
        csv_exports.read_uniform_csv(warehouse.spark, listings_path).drop("line_no"),
        warehouse,
        strict,
    )
    load_marketplace(
        csv_exports.read_uniform_csv(warehouse.spark, marketplace_path),
        warehouse,
        strict,
    )


def load_export_folders(
    listings_folder: str,
    marketplace_folder: str,
    quarantine_folder: str,
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Run ``load_exports`` on the CSV files in the listings and marketplace folders."""
    folders = {listings.FEED: listings_folder, marketplace.FEED: marketplace_folder}
    exports = csv_exports.read_export_folders(warehouse.spark, folders)
    return load_exports(exports, quarantine_folder, warehouse, strict)


def load_exports(
    exports: DataFrame,
    quarantine_folder: str,
    warehouse: Warehouse,
    strict: bool = False,
) -> DataFrame:
    """Overwrite both fact tables from raw CSV exports, quarantining files that fail header validation.

    Returns one row per feed: loaded and rejected file counts, and the table's row count, null count and total amount.
    """
    headers = csv_exports.materialize_export_validation(exports, REQUIRED_COLUMNS)
    order_records = csv_exports.parse_accepted_records(
        exports, marketplace.FEED, headers
    )
    prices, orders, _ = run_concurrently(
        warehouse.spark,
        lambda: load_prices(
            listings.parse_listing_exports(exports, headers), warehouse, strict
        ),
        lambda: load_marketplace(
            csv_exports.select_record_columns(order_records, MARKETPLACE_COLUMNS),
            warehouse,
            strict,
        ),
        lambda: replace_dataset(
            csv_exports.get_rejected_exports(exports, headers),
            quarantine_folder,
            QUARANTINED_FILES,
        ),
    )

    def select_metric_inputs(
        fact_df: DataFrame, feed: str, null_check_col: str, amount_col: str
    ) -> DataFrame:
        return fact_df.select(
            lit(feed).alias("feed"),
            col(null_check_col).isNull().alias("has_gap"),
            col(amount_col).alias("amount"),
        )

    metric_inputs = (
        select_metric_inputs(prices, listings.FEED, "price_brl", "price_brl")
        .union(
            select_metric_inputs(orders, marketplace.FEED, "data_pedido", "valor_total")
        )
        .unionByName(
            headers.select("feed", col("reason").isNull().alias("loaded")),
            allowMissingColumns=True,
        )
    )
    all_feeds = warehouse.spark.range(1).select(
        explode(lit(list(REQUIRED_COLUMNS))).alias("feed")
    )
    return (
        metric_inputs.unionByName(all_feeds, allowMissingColumns=True)
        .groupBy("feed")
        .agg(
            count_if("loaded").alias("files_loaded"),
            count_if(~col("loaded")).alias("files_rejected"),
            count("has_gap").alias("row_count"),
            count_if("has_gap").alias("null_count"),
            zero_if_null(F.sum("amount")).cast(MONEY_TOTAL).alias("amount_total"),
        )
    )
