"""Queries that flatten and validate nested order documents."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.shop import orders, sales_fact
from vitrine.sources.raw import read_table


def flatten_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each document's header, customer, status and address into top-level columns."""
    return orders.flatten_headers(read_table(spark, data_dir, "order_docs"))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order item, with all its prices and its product and parent ids."""
    return orders.explode_items(read_table(spark, data_dir, "order_docs"))


def order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment, including payments for orders without items."""
    return orders.explode_payments(read_table(spark, data_dir, "order_docs"))


def order_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipment."""
    return orders.explode_shipments(read_table(spark, data_dir, "order_docs"))


def delivery_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivery addresses, flagging the first one for each tax id."""
    return orders.address_table(read_table(spark, data_dir, "order_docs"))


def fact_one_row_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table at item grain, without duplicates from split payments or repeated fetches."""
    return sales_fact.item_fact(read_table(spark, data_dir, "order_docs"))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history, with validity periods."""
    return orders.build_status_history(read_table(spark, data_dir, "order_docs"))


def order_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents whose subtotal or total is missing or does not reconcile."""
    return orders.amount_mismatches(read_table(spark, data_dir, "order_docs"))
