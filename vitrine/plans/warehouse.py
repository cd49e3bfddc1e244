"""Queries that build, merge, publish and audit the warehouse's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from vitrine.analytics import integrity
from vitrine.analytics.facts import split_latest_load, year_and_month
from vitrine.forecasting.series import REVENUE_DIVISOR
from vitrine.jobs import merges, refresh
from vitrine.jobs.audited_loads import AuditedFactTable, summarize_audit_log
from vitrine.schemas import CUSTOMER, INSERTED_FACT
from vitrine.scratch import materialize, create_scratch_folder
from vitrine.session import run_concurrently
from vitrine.shop.catalogue import product_dimension
from vitrine.shop.customers import get_current_customers, customer_dimension
from vitrine.shop.sales_fact import FACT_COLUMNS, sales_fact
from vitrine.sources.batch_tables import KeyedTable
from vitrine.sources.database import Database
from vitrine.sources.raw import JsonLanding, ParquetTables, read_table
from vitrine.sources.staging import Staging
from vitrine.sources.warehouse import (
    CUSTOMERS_TABLE,
    INSERTS_TABLE,
    PRODUCTS_TABLE,
    SALES_TABLE,
    Warehouse,
)

YEARLY_REVENUE_BY_STATUS_SQL = """
    SELECT year(data_pedido) AS ano,
           situacao_pedido,
           count(*) AS row_count,
           count(DISTINCT id_pedido) AS order_count,
           CAST(sum(valor_subtotal_pedido) AS DOUBLE) / :divisor AS receita
    FROM {fato_pedidos}
    GROUP BY ALL
"""


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension and return the table."""
    source = ParquetTables(spark, data_dir)
    dimension = customer_dimension(
        source.read("shop_customers"), source.read("order_docs")
    )
    return Warehouse.temporary(spark).replace(CUSTOMERS_TABLE, dimension)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension and return the table."""
    source = ParquetTables(spark, data_dir)
    dimension = product_dimension(
        source.read("shop_products"), source.read("shop_prices")
    )
    return Warehouse.temporary(spark).replace(PRODUCTS_TABLE, dimension)


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table, with one row per item and payment, and return it."""
    return Warehouse.temporary(spark).replace(
        SALES_TABLE, sales_fact(read_table(spark, data_dir, "order_docs"))
    )


def shop_transform_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the shop's tables to a JSON landing zone, run the transform job on them, and profile the staged tables."""
    landing = JsonLanding(spark, create_scratch_folder(spark))
    staging = Staging(spark, create_scratch_folder(spark))
    landing.copy_from(ParquetTables(spark, data_dir), refresh.TRANSFORM_INPUTS)
    refresh.transform(landing, staging)
    return refresh.profile_columns(staging.read(refresh.SHOP_TABLES)).drop(
        "value_total"
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged tables into a warehouse seeded with earlier order facts, and return a load summary."""
    source = ParquetTables(spark, data_dir)
    staging = Staging(spark, create_scratch_folder(spark))
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda: warehouse.replace(SALES_TABLE, source.read("order_facts")),
        lambda: refresh.transform(source, staging),
    )
    return refresh.summarize_table_loads(warehouse, refresh.load(staging, warehouse))


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full nightly job and return the control totals of the three tables."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh(
        ParquetTables(spark, data_dir), create_scratch_folder(spark), warehouse
    )
    return refresh.compute_control_totals(warehouse)


def refresh_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the warehouse using only raw listing pages and order blocks, and profile every column."""
    warehouse = Warehouse.temporary(spark)
    refresh.refresh_from_pages(
        read_table(spark, data_dir, "extract_pages"),
        create_scratch_folder(spark),
        warehouse,
    )
    return refresh.profile_columns(
        {table: warehouse.read(table) for table in refresh.SHOP_TABLES}
    ).drop("column_no")


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers and products that a reload from the later extract would add, remove or change."""
    read = ParquetTables(spark, data_dir).read
    warehouse = Warehouse.temporary(spark)
    staging, *_ = run_concurrently(
        spark,
        lambda: refresh.stage_pages(
            read("extract_pages"), create_scratch_folder(spark)
        ),
        lambda: warehouse.replace(
            CUSTOMERS_TABLE,
            customer_dimension(read("shop_customers"), read("order_docs")),
        ),
        lambda: warehouse.replace(
            PRODUCTS_TABLE,
            product_dimension(read("shop_products"), read("shop_prices")),
        ),
    )
    return refresh.diff_staging(staging, warehouse)


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the customer listing, upsert the later extract into it, and return each row with its merge outcome."""
    table = KeyedTable(spark, create_scratch_folder(spark), CUSTOMER, ["id"])
    table.upsert(get_current_customers(read_table(spark, data_dir, "shop_customers")))
    return merges.merge_customers(table, read_table(spark, data_dir, "api_pages"))


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order fact table, upsert the newly fetched orders into it, and return the full table."""
    existing_facts = read_table(spark, data_dir, "order_facts").select(*FACT_COLUMNS)
    fact_table = KeyedTable(
        spark, create_scratch_folder(spark), existing_facts.schema, ["id_pedido"]
    )
    fact_table.upsert(existing_facts)
    merges.merge_orders(fact_table, read_table(spark, data_dir, "order_docs"))
    return fact_table.read()


def audited_fact_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order fact table, upsert the newly fetched orders into it, and summarise the audit log per load."""
    existing_facts = read_table(spark, data_dir, "order_facts").select(*FACT_COLUMNS)
    warehouse = Warehouse.temporary(spark)
    fact_table = AuditedFactTable(
        create_scratch_folder(spark), existing_facts.schema, warehouse
    )
    fact_table.insert(existing_facts, load_no=1)
    merges.merge_orders(
        fact_table, read_table(spark, data_dir, "order_docs"), load_no=2
    )
    return summarize_audit_log(warehouse)


def warehouse_sql_query(
    spark: SparkSession, data_dir: str, divisor: float = REVENUE_DIVISOR
) -> DataFrame:
    """Load the order facts into a table with a declared schema, and query yearly revenue by status in SQL."""
    warehouse = Warehouse.temporary(spark)
    warehouse.ensure_table(INSERTS_TABLE, INSERTED_FACT)
    warehouse.replace_rows(INSERTS_TABLE, read_table(spark, data_dir, "order_facts"))
    return warehouse.query(YEARLY_REVENUE_BY_STATUS_SQL, {"divisor": divisor})


def database_publish(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = INSERTS_TABLE,
) -> DataFrame:
    """Overwrite a database table with the earlier loads, append the latest, and read it back for monthly totals.

    ``database`` defaults to the one configured in the session, falling back to an in-memory database.
    """
    database = database or Database.configured_or_in_memory(spark)
    earlier_loads, latest_load = split_latest_load(
        read_table(spark, data_dir, "order_facts")
    )
    database.replace(table, earlier_loads)
    database.append(table, latest_load)
    by_month = database.read(table, split_by="id_pedido").groupBy(*year_and_month())
    return materialize(
        by_month.agg(
            count("*").alias("row_count"),
            F.sum("valor_subtotal_pedido").alias("receita_liquida"),
            F.sum(length("nome_produto")).alias("name_chars"),
            F.max("data_pedido").alias("last_order"),
        )
    )


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's customer and product ids that are missing from the dimensions, with the reason."""
    read = ParquetTables(spark, data_dir).read
    return integrity.find_orphan_keys(
        read("order_facts"), read("shop_customers"), read("shop_products")
    )


def outdated_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored orders with a stale status or total, which a merge would correct."""
    read = ParquetTables(spark, data_dir).read
    return integrity.find_stale_orders(read("order_facts"), read("order_docs"))


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and for which customer each order was recorded, and whether it was inserted more than once."""
    return integrity.insert_trail(read_table(spark, data_dir, "order_facts"))
