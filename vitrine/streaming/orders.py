"""Streaming jobs that incrementally update tables from order documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from vitrine.shop.orders import filter_with_order_number, get_latest_order_states
from vitrine.shop.recovery import parse_order_summaries
from vitrine.shop.sales_fact import build_fact_rows, extract_order_sales
from vitrine.sources.batch_tables import BatchLog
from vitrine.sources.warehouse import Warehouse
from vitrine.streaming.audit import AuditLog
from vitrine.streaming.base import IncrementalAggregateJob, StreamJob, materialize_batch


def order_state_job(documents: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains the latest state of each order, even when documents arrive out of order."""
    return IncrementalAggregateJob(
        get_latest_order_states(documents), ["numero"], folder
    )


def pending_orders_job(
    pages: DataFrame, documents: DataFrame, folder: str
) -> StreamJob:
    """Create a job that tracks which listed orders have no document yet.

    Either stream can lag the other indefinitely, so a stream-stream join would have to keep every row in
    state. Aggregating the union of both streams stores only two timestamps per order.
    """
    listings = parse_order_summaries(pages).select(
        "numero", col("fetched_at").alias("listed_at")
    )
    document_arrivals = documents.select(
        "numero", col("fetched_at").alias("document_at")
    )
    orders = (
        filter_with_order_number(
            listings.unionByName(document_arrivals, allowMissingColumns=True)
        )
        .groupBy("numero")
        .agg(
            F.min("listed_at").alias("listed_at"),
            F.min("document_at").alias("document_at"),
        )
    )
    listed_orders = orders.filter(col("listed_at").isNotNull()).withColumn(
        "pending", col("document_at").isNull()
    )
    return IncrementalAggregateJob(listed_orders, ["numero"], folder)


class NewOrderFactsJob(StreamJob):
    """Append the first document of each order to a sales fact table and log every inserted row.

    The streaming state is one document count per order. Each micro-batch contains its documents and the
    updated counts; an order is new if its cumulative count equals its count in the current batch.
    Documents without an order number are quarantined.
    """

    def __init__(self, documents: DataFrame, folder: str, warehouse: Warehouse):
        sales = extract_order_sales(filter_with_order_number(documents))
        counts = sales.groupBy("numero").agg(count("*").alias("ever_seen"))
        quarantined = documents.filter(col("numero").isNull())
        super().__init__(
            sales.unionByName(counts, allowMissingColumns=True),
            folder,
            "update",
            quarantined,
        )
        self._fact = BatchLog(
            self.spark, self._path("fact"), build_fact_rows(sales).schema
        )
        self.audit_log = AuditLog(warehouse)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not self._fact.append(build_fact_rows(_select_new_orders(batch)), batch_id):
            materialize_batch(batch)
        self.audit_log.record(self._fact.read([batch_id]), batch_id)

    def read(self) -> DataFrame:
        return self._fact.read()


def _select_new_orders(batch: DataFrame) -> DataFrame:
    orders = batch.groupBy("numero").agg(
        min_by(struct("header", "items", "methods"), "seq").alias("first"),
        (count("seq") == F.max("ever_seen")).alias("is_new"),
    )
    return orders.filter("is_new").select("first.*")
