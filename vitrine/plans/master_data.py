"""Queries that examine the product, price and customer listings."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.shop import catalogue, customers
from vitrine.sources.raw import ParquetTables, read_table


def parse_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every SKU into base code, colour and size."""
    parsed = catalogue.with_sku_parts(read_table(spark, data_dir, "shop_products"))
    return parsed.select(
        "seq", "sku", "sku_base", "cor_estampa", "numero_tamanho", "is_base"
    )


def product_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product records excluded from the dimension, with the rejection reason."""
    return catalogue.get_rejected_products(read_table(spark, data_dir, "shop_products"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting SKUs, base names and prices that the dimension resolves by keeping the first."""
    source = ParquetTables(spark, data_dir)
    return catalogue.find_conflicts(
        source.read("shop_products"), source.read("shop_prices")
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and changed prices in a later extract."""
    source = ParquetTables(spark, data_dir)
    return catalogue.find_changed_prices(
        source.read("shop_prices"), source.read("api_pages")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts that belong to the same person, matching on tax id or email."""
    return customers.resolve_identity_groups(
        read_table(spark, data_dir, "shop_customers")
    )
