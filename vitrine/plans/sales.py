"""Queries on the shop's sales and revenue."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.analytics import baskets, products, revenue, sketches
from vitrine.analytics.facts import split_latest_load
from vitrine.jobs.merges import upsert_load_summary
from vitrine.scratch import create_scratch_folder
from vitrine.shop import catalogue
from vitrine.shop.customers import customer_dimension
from vitrine.sources.batch_tables import KeyedTable
from vitrine.sources.raw import ParquetTables, read_table
from vitrine.sources.warehouse import DASHBOARD_TABLE, SKETCHES_TABLE, Warehouse


def top_products(
    spark: SparkSession, data_dir: str, count: int = products.TOP_N
) -> DataFrame:
    """The best-selling products by units."""
    return products.best_sellers(read_table(spark, data_dir, "order_facts"), count)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units sold, rank and cumulative share of sales."""
    return products.rank_products_by_sales(read_table(spark, data_dir, "order_facts"))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's five best sellers, with their rank in the previous month."""
    return products.best_sellers_by_month(read_table(spark, data_dir, "order_facts"))


def size_colour_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's sales by size and colour."""
    source = ParquetTables(spark, data_dir)
    return products.variant_mix(
        source.read("order_facts"),
        catalogue.get_sellable_products(source.read("shop_products")),
    )


def idle_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue products with no sales in the last 180 days."""
    source = ParquetTables(spark, data_dir)
    dimension = catalogue.build_priced_products(
        source.read("shop_products"), source.read("shop_prices")
    )
    return products.find_idle_products(source.read("order_facts"), dimension)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, summed both per fact row and once per order."""
    return revenue.revenue_by_month(read_table(spark, data_dir, "order_facts"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the earlier loads, upsert the latest, and report how each load restated earlier months."""
    earlier_loads, latest_load = split_latest_load(
        read_table(spark, data_dir, "order_facts")
    )
    summary_table = KeyedTable(
        spark,
        create_scratch_folder(spark),
        revenue.summarize_loads(earlier_loads).schema,
        ["load_month"],
    )
    upsert_load_summary(summary_table, earlier_loads)
    upsert_load_summary(summary_table, latest_load)
    return revenue.compute_restatements(summary_table.read())


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly revenue, growth and trailing twelve-month revenue."""
    return revenue.category_growth(read_table(spark, data_dir, "order_facts"))


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's totals by month, category and status, and return the table."""
    cube = revenue.sales_cube(read_table(spark, data_dir, "order_facts"))
    return Warehouse.temporary(spark).replace(DASHBOARD_TABLE, cube)


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by year and customer state."""
    source = ParquetTables(spark, data_dir)
    customers = customer_dimension(
        source.read("shop_customers"), source.read("order_docs")
    )
    return revenue.revenue_by_customer_state(source.read("order_facts"), customers)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's orders by payment method, including how often methods are combined."""
    return revenue.payment_mix(read_table(spark, data_dir, "order_facts"))


def markdown_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markdown from list price by category and month."""
    return revenue.compute_markdowns(read_table(spark, data_dir, "order_docs"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product pairs that are frequently ordered together, with their lift."""
    return baskets.find_product_pairs(read_table(spark, data_dir, "order_facts"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of categories that are frequently ordered together."""
    return baskets.find_frequent_category_sets(
        read_table(spark, data_dir, "order_facts")
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches, and use them to estimate distinct buyers and products for every period."""
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "order_facts")
    )
    return sketches.estimate_distinct_counts(
        Warehouse.temporary(spark).replace(SKETCHES_TABLE, monthly_sketches)
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's most frequent products using bounded memory."""
    return sketches.find_frequent_products(read_table(spark, data_dir, "order_facts"))
