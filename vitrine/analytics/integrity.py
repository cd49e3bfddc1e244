"""Data quality checks for the sales fact table: orphan keys, stale orders and duplicate inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    date_diff,
    lit,
    struct,
    when,
)

from vitrine.shop.catalogue import get_sellable_products
from vitrine.shop.orders import latest_documents

CUSTOMER = "cliente"
PRODUCT = "produto"


def find_orphan_keys(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer and product IDs with no dimension row, labeled as null, unknown or dropped (not sellable)."""

    def select_keys(
        df: DataFrame, entity: str, id_column: str, in_dimension: bool
    ) -> DataFrame:
        return df.select(
            lit(entity).alias("entity"),
            col(id_column).alias("orphan_id"),
            lit(in_dimension).alias("kept"),
        )

    known_keys = (
        select_keys(customers, CUSTOMER, "id", True)
        .union(select_keys(products, PRODUCT, "id", False))
        .union(
            select_keys(get_sellable_products(products), PRODUCT, "id_produto", True)
        )
        .groupBy("entity", "orphan_id")
        .agg(bool_or("kept").alias("kept"))
    )
    fact_keys = (
        facts.withColumnsRenamed({"id_cliente": CUSTOMER, "id_produto": PRODUCT})
        .unpivot("data_pedido", [CUSTOMER, PRODUCT], "entity", "orphan_id")
        .groupBy("entity", "orphan_id")
        .agg(count("*").alias("row_count"), F.max("data_pedido").alias("last_order"))
    )
    orphans = fact_keys.join(known_keys, ["entity", "orphan_id"], "left").filter(
        ~col("kept").eqNullSafe(True)
    )
    reason = when(col("orphan_id").isNull(), "null_id").when(
        col("kept").isNull(), "unknown"
    )
    return orphans.select(
        "entity",
        "orphan_id",
        reason.otherwise("dropped").alias("reason"),
        "row_count",
        "last_order",
    )


def find_stale_orders(facts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return stored order states whose status or total differs from the latest document, with row counts."""
    stored_orders = facts.groupBy(
        "id_pedido",
        col("situacao_pedido").alias("stored_status"),
        col("valor_total_pedido").alias("stored_total"),
    ).agg(count("*").alias("row_count"))
    fetched_orders = latest_documents(
        documents,
        col("situacao.nome").alias("fetched_status"),
        col("valor_total").alias("fetched_total"),
    )
    is_stale = struct("stored_status", "stored_total") != struct(
        "fetched_status", "fetched_total"
    )
    return (
        stored_orders.join(fetched_orders, col("id_pedido") == col("numero"))
        .filter(is_stale)
        .drop("numero", "seq")
    )


def insert_trail(facts: DataFrame) -> DataFrame:
    """Summarize insert times, insert counts and ingestion delay for each (order, customer) pair."""
    insert_stats = facts.groupBy(
        col("id_pedido").alias("pedido_id"), col("id_cliente").alias("cliente_id")
    ).agg(
        count("*").alias("entry_count"),
        F.min("inserted_at").alias("first_insert"),
        F.max("inserted_at").alias("last_insert"),
        count_distinct("inserted_at").alias("insert_count"),
        F.min("data_pedido").alias("ordered_at"),
    )
    delay_days = date_diff(
        col("first_insert").cast("date"), col("ordered_at").cast("date")
    )
    return insert_stats.withColumns(
        {"reinserted": col("insert_count") > 1, "delay_days": delay_days}
    ).drop("ordered_at")
