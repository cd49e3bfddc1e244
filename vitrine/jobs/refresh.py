"""The nightly refresh of the shop's tables: extract, transform to staging, load."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    NumericType,
    StringType,
    StructField,
)

from vitrine.functions.numbers import zero_if_null
from vitrine.jobs.extract import QUARANTINED_PAGES, extract_orders
from vitrine.operators.differences import diff_by_key
from vitrine.schemas import MONEY, MONEY_TOTAL
from vitrine.session import run_concurrently
from vitrine.shop.catalogue import product_dimension
from vitrine.shop.customers import customer_dimension
from vitrine.shop.sales_fact import sales_fact
from vitrine.sources import files
from vitrine.sources.datasets import replace_dataset
from vitrine.sources.pages import PagedExtract
from vitrine.sources.raw import RawSource
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse import (
    CUSTOMERS_TABLE,
    PRODUCTS_TABLE,
    SALES_TABLE,
    Warehouse,
)

log = logging.getLogger(__name__)

TRANSFORM_INPUTS = ("order_docs", "shop_customers", "shop_products", "shop_prices")
SHOP_TABLES = (CUSTOMERS_TABLE, PRODUCTS_TABLE, SALES_TABLE)

# Dataset in the job's output folder listing the requests that never returned a valid page.
LOST_REQUESTS = "lost_requests"

_PROFILE_TOTAL = DecimalType(38, 4)

# Columns used for each table's control totals: its id, a column populated by a join, and its amount.
_CONTROL_COLUMNS = {
    CUSTOMERS_TABLE: ("id_cliente", "cep_cliente", None),
    PRODUCTS_TABLE: ("id_produto", "categoria", "preco_cheio"),
    SALES_TABLE: ("id_pedido", "forma_pagamento", "preco_produto"),
}


@dataclass(frozen=True)
class TableLoadResult:
    """Row counts before and after a table load. ``rows_before`` is None if the table did not exist."""

    table_name: str
    rows_before: int | None
    rows_after: int


def transform(
    source: RawSource,
    staging: Staging,
    documents: DataFrame | None = None,
    run_id: str = "",
) -> None:
    """Stage both dimensions and the sales fact. ``documents`` defaults to the source's first fetch pass."""
    orders, customers, products, prices = run_concurrently(
        staging.spark,
        lambda: source.read("order_docs") if documents is None else documents,
        lambda: source.read("shop_customers"),
        lambda: source.read("shop_products"),
        lambda: source.read("shop_prices"),
    )
    builders = {
        CUSTOMERS_TABLE: partial(customer_dimension, customers, orders),
        PRODUCTS_TABLE: partial(product_dimension, products, prices),
        SALES_TABLE: partial(sales_fact, orders),
    }
    staging.write(builders, run_id)


def load(
    staging: Staging, warehouse: Warehouse, tables: Sequence[str] = SHOP_TABLES
) -> list[TableLoadResult]:
    """Replace the warehouse tables with the staged ones. Nothing is replaced unless all are staged."""
    staged = staging.read(tables)
    return run_concurrently(
        warehouse.spark,
        *[partial(load_table, warehouse, *table) for table in staged.items()]
    )


def load_table(warehouse: Warehouse, table: str, rows: DataFrame) -> TableLoadResult:
    """Replace one table and report its row count before and after."""
    rows_before = warehouse.read(table).count() if warehouse.exists(table) else None
    result = TableLoadResult(table, rows_before, warehouse.replace(table, rows).count())
    log.info("%s", result)
    return result


def refresh(
    source: RawSource,
    folder: str,
    warehouse: Warehouse,
    run_id: str = "",
    block_size: int | None = None,
) -> list[TableLoadResult]:
    """Run extract, transform and load, writing the extract output and staging data under ``folder``.

    The job is safe to restart after an interruption at any point. If the given ``run_id``, such as the run date,
    is already fully staged, only the load runs. With a ``block_size``, the raw documents are also archived.
    """
    staging = Staging(warehouse.spark, files.join(folder, "staging"))
    if not (run_id and staging.holds_run(run_id)):
        collected, _ = extract_orders(source, files.join(folder, "extract"), block_size)
        transform(source, staging, add_fetch_sequence(collected), run_id)
    return load(staging, warehouse)


def stage_pages(pages: DataFrame, folder: str) -> Staging:
    """Stage the three tables in ``<folder>/staging`` from a full extract of raw pages.

    Bad pages are quarantined in ``folder``, and requests that never returned a valid page are recorded there.
    """
    spark = pages.sparkSession
    extract = PagedExtract(pages)
    staging = Staging(spark, files.join(folder, "staging"))
    lost_count, *_ = run_concurrently(
        spark,
        lambda: replace_dataset(extract.lost_requests(), folder, LOST_REQUESTS).count(),
        lambda: replace_dataset(extract.bad_pages(), folder, QUARANTINED_PAGES),
        lambda: transform(extract, staging),
    )
    log.log(
        logging.WARNING if lost_count else logging.INFO,
        "%d requested pages never arrived whole",
        lost_count,
    )
    return staging


def refresh_from_pages(
    pages: DataFrame, folder: str, warehouse: Warehouse
) -> list[TableLoadResult]:
    """Run ``stage_pages`` to completion, then replace the three warehouse tables. Reruns are idempotent."""
    return load(stage_pages(pages, folder), warehouse)


def diff_staging(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return the customers and products that loading ``staging`` would add, remove or change. Read-only."""

    def diff_table(table: str, staged: DataFrame) -> DataFrame:
        key, _, _ = _CONTROL_COLUMNS[table]
        stored = warehouse.read(table) if warehouse.exists(table) else staged.limit(0)
        differences = diff_by_key(stored, staged, key).withColumnRenamed(
            key, "record_id"
        )
        return differences.select(lit(table).alias("table_name"), "*")

    dimensions = staging.read([CUSTOMERS_TABLE, PRODUCTS_TABLE]).items()
    return reduce(
        DataFrame.union,
        run_concurrently(
            staging.spark, *[partial(diff_table, *table) for table in dimensions]
        ),
    )


def add_fetch_sequence(documents: DataFrame) -> DataFrame:
    """Replace ``seq`` with a sort key that orders recovered documents after first-pass ones."""
    return documents.withColumn("seq", struct("retry_round", "seq"))


def summarize_table_loads(
    warehouse: Warehouse, load_results: Sequence[TableLoadResult]
) -> DataFrame:
    """Return each loaded table's current row count and column names, with its row count before the load."""

    def summarize_table(result: TableLoadResult) -> DataFrame:
        table = warehouse.read(result.table_name)
        return table.agg(
            lit(result.table_name).alias("table_name"),
            lit(result.rows_before).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
            lit(",".join(table.columns)).alias("column_names"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, load_results))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for each shop table, for comparing consecutive nightly loads."""
    totals = [
        warehouse.read(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(id_col).alias("distinct_ids"),
            count(joined_col).alias("filled_count"),
            F.sum(amount_col or lit(None).cast(MONEY))
            .cast(MONEY_TOTAL)
            .alias("amount_total"),
        )
        for table, (id_col, joined_col, amount_col) in _CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once.

    ``value_total`` is the sum of a numeric column, the total length of a string column or the number of true
    values in a boolean column. It is null for dates and timestamps.
    """

    def build_cell_struct(field: StructField) -> Column:
        value = col(field.name)
        data_type = field.dataType
        amount = (
            value if isinstance(data_type, (NumericType, BooleanType)) else lit(None)
        )
        amount = length(value) if isinstance(data_type, StringType) else amount
        name_and_value = lit(field.name).alias("column_name"), value.cast(
            "string"
        ).alias("value")
        return struct(*name_and_value, amount.cast(_PROFILE_TOTAL).alias("amount"))

    def profile_table(table: str, rows: DataFrame) -> DataFrame:
        unpivoted = rows.select(inline(array(*map(build_cell_struct, rows.schema))))
        value_counts = unpivoted.groupBy("column_name", "value").agg(
            count("*").alias("count"), F.sum("amount").alias("amount")
        )
        column_names = rows.sparkSession.range(1).select(
            explode(lit(rows.columns)).alias("column_name")
        )
        by_column = value_counts.unionByName(
            column_names, allowMissingColumns=True
        ).groupBy(lit(table).alias("table_name"), "column_name")
        return by_column.agg(
            array_position(lit(rows.columns), col("column_name"))
            .cast("int")
            .alias("column_no"),
            zero_if_null(F.sum("count")).alias("row_count"),
            zero_if_null(F.sum(when(col("value").isNull(), col("count")))).alias(
                "null_count"
            ),
            count("value").alias("distinct_count"),
            F.sum("amount").alias("value_total"),
        )

    return reduce(
        DataFrame.unionByName,
        [profile_table(table, rows) for table, rows in tables.items()],
    )
