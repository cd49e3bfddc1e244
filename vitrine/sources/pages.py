"""Reader for a full extract that consists only of raw listing pages and order block files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    ltrim,
    make_valid_utf8,
    struct,
    when,
)

from vitrine.functions import uris
from vitrine.operators.joins import lookup_join
from vitrine.schemas import CUSTOMER, ORDER_DOCUMENT, PRICE, PRODUCT
from vitrine.scratch import store
from vitrine.session import arrow_batches_of, run_concurrently
from vitrine.sources import api, files

# Maps each raw table to its API endpoint and record schema.
ENDPOINTS = {
    "order_docs": (api.ORDER_BLOCKS_ENDPOINT, ORDER_DOCUMENT),
    "shop_customers": (api.CUSTOMERS_ENDPOINT, CUSTOMER),
    "shop_products": (api.PRODUCTS_ENDPOINT, PRODUCT),
    "shop_prices": (api.PRICES_ENDPOINT, PRICE),
}

# Keep Arrow batches small: each Python worker on an executor holds several copies of a batch of rejected pages,
# and block files are large.
BATCH_BYTES = 2 << 20

_REQUEST_KEY_COLUMNS = ["endpoint", "page_offset"]


def read_page_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/<endpoint>/*.json`` for all ``ENDPOINTS``, returning one page per file.

    ``page_offset`` is the natural sort key of the file name, so ``page_9`` sorts before ``page_10``. ``page_id`` is
    the file path: among files with the same key, such as ``40.json`` and ``40_again.json``, the last takes precedence.
    """

    def read_endpoint_pages(endpoint: str) -> DataFrame:
        scan_df = spark.read.text(
            files.join(folder, endpoint), wholetext=True, pathGlobFilter="*.json"
        )
        # Spark skips zero-length files, but they must count as failed pages like any other page without JSON.
        non_empty_df = scan_df.select(
            input_file_name().alias("page_id"), make_valid_utf8("value").alias("body")
        )
        empty_files_df = (
            files.list_scanned_files(scan_df)
            .toDF("page_id")
            .join(non_empty_df.select("page_id"), "page_id", "left_anti")
        )
        return non_empty_df.union(empty_files_df.withColumn("body", lit(""))).select(
            "page_id",
            lit(endpoint).alias("endpoint"),
            uris.natural_sort_key(col("page_id")).alias("page_offset"),
            lit(200).alias("http_status"),
            ltrim("body", lit("\ufeff")).alias("body"),
        )

    return reduce(
        DataFrame.union,
        [read_endpoint_pages(endpoint) for endpoint, _ in ENDPOINTS.values()],
    )


class PagedExtract:
    """The shop's raw tables, parsed from ``pages``. Each page is parsed once and its records are stored as Parquet.

    Pages are deduplicated per request, keeping the valid page with the highest ``page_id``. Only records that are
    JSON objects are returned, with their page offset and position as ``seq``.
    """

    def __init__(self, pages: DataFrame):
        def parse_table(table: str) -> DataFrame:
            endpoint, schema = ENDPOINTS[table]
            return store(
                api.parse_page_contents(
                    pages.filter(col("endpoint") == endpoint), schema
                )
            )

        spark = pages.sparkSession
        with arrow_batches_of(spark, BATCH_BYTES):
            self._contents = dict(
                zip(
                    ENDPOINTS,
                    run_concurrently(
                        spark, *[partial(parse_table, t) for t in ENDPOINTS]
                    ),
                )
            )
        page_status_dfs = [
            df.filter("opens_page").select(*pages.columns, "reason")
            for df in self._contents.values()
        ]
        self._pages = reduce(DataFrame.union, page_status_dfs)

    def read(self, name: str) -> DataFrame:
        endpoint, schema = ENDPOINTS[name]
        latest_page_ids_df = (
            self._requests().filter(col("endpoint") == endpoint).select("page_id")
        )
        records_df = lookup_join(
            self._contents[name].filter("is_object"),
            latest_page_ids_df,
            ["page_id"],
            "left_semi",
        )
        return store(
            records_df.select(
                struct("page_offset", "record_pos").alias("seq"), *schema.names
            )
        )

    def bad_pages(self) -> DataFrame:
        """Return the pages without usable JSON, unchanged, with a rejection ``reason``."""
        return self._pages.filter(col("reason").isNotNull())

    def lost_requests(self) -> DataFrame:
        """Return the ``endpoint``, ``page_offset`` and number of ``attempts`` of each request with no valid page."""
        return self._requests().filter(col("page_id").isNull()).drop("page_id")

    def _requests(self) -> DataFrame:
        latest_valid_page_id = F.max(when(col("reason").isNull(), col("page_id")))
        return self._pages.groupBy(*_REQUEST_KEY_COLUMNS).agg(
            latest_valid_page_id.alias("page_id"), count("*").alias("attempts")
        )
