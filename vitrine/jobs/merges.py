"""Incremental merges into stored tables. Each merge is atomic and idempotent."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, count_if, lit, struct, when

from vitrine.analytics.revenue import summarize_loads
from vitrine.schemas import CUSTOMER
from vitrine.scratch import materialize
from vitrine.shop.customers import extract_customer_changes
from vitrine.shop.sales_fact import build_fact_rows, get_latest_sales
from vitrine.sources.batch_tables import KeyedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OrderMergeCounts:
    """Distinct order counts by merge outcome."""

    added: int
    replaced: int
    deleted: int


def merge_customers(table: KeyedTable, pages: DataFrame) -> DataFrame:
    """Upsert the customers from a later extract into a table keyed by ``id``.

    Returns the merged table with an ``outcome`` column: inserted, updated or unchanged.
    """
    record = struct(*CUSTOMER.names)
    joined = extract_customer_changes(pages).join(
        table.read().select("id", record.alias("stored")), "id", "left"
    )
    outcome = (
        when(col("stored").isNull(), "inserted").otherwise("updated").alias("outcome")
    )
    changes = materialize(
        joined.filter(~record.eqNullSafe(col("stored"))).select(
            *CUSTOMER.names, outcome
        )
    )
    table.upsert(changes)
    return (
        table.read()
        .join(changes.select("id", "outcome"), "id", "left")
        .fillna({"outcome": "unchanged"})
    )


def merge_orders(
    fact_table: KeyedTable, documents: DataFrame, load_no: int | None = None
) -> OrderMergeCounts:
    """Upsert whole orders into a fact table keyed by ``id_pedido``. A document with no items deletes its order.

    An ``AuditedFactTable`` also logs the inserted rows and requires ``load_no``.
    """
    sales = materialize(get_latest_sales(documents))
    has_items_expr = coalesce(array_size("items") > 0, lit(False))
    orders = sales.select(
        col("numero").alias("id_pedido"), has_items_expr.alias("has_items")
    )

    stored_orders = (
        fact_table.read().select("id_pedido", lit(True).alias("stored")).distinct()
    )
    matched_orders = stored_orders.join(orders, "id_pedido", "left_semi")
    is_stored = col("stored").isNotNull()
    has_items = col("has_items")
    outcomes = (has_items & ~is_stored, has_items & is_stored, ~has_items & is_stored)
    counts = OrderMergeCounts(
        *orders.join(matched_orders, "id_pedido", "left")
        .agg(*map(count_if, outcomes))
        .first()
    )

    fact_table.upsert(
        build_fact_rows(sales), load_no, deleted=orders.filter(~has_items)
    )
    log.info("%s", counts)
    return counts


def upsert_load_summary(summary_table: KeyedTable, inserted_rows: DataFrame) -> None:
    """Upsert complete loads into a revenue summary keyed by ``load_month``. Rerunning a load overwrites its rows."""
    summary_table.upsert(summarize_loads(inserted_rows))
