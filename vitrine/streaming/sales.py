"""Streaming jobs that incrementally update sales metrics from fact table inserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    make_dt_interval,
    when,
)

from vitrine.analytics.facts import item_revenue, year_and_month
from vitrine.analytics.products import TOP_N, rank_within_category, product_units
from vitrine.functions.numbers import zero_if_null
from vitrine.operators.joins import lookup_join
from vitrine.scratch import materialize
from vitrine.sources.batch_tables import BatchLog, KeyedTable
from vitrine.streaming.base import IncrementalAggregateJob, StreamJob

LATENESS_THRESHOLD_HOURS = 168


def monthly_revenue_job(inserts: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains monthly revenue. Late rows update their order month, regardless of age."""
    monthly_totals = inserts.groupBy(*year_and_month()).agg(
        F.count("*").alias("row_count"),
        F.sum("valor_subtotal_pedido").alias("receita_liquida"),
        F.max("inserted_at").alias("last_insert"),
    )
    return IncrementalAggregateJob(monthly_totals, ["ano", "mes"], folder)


class CategoryLeadersJob(StreamJob):
    """Publish the top-selling products in each category after every micro-batch.

    Product returns can move any product into the top N, so running totals are stored for all products.
    Each batch emits only the updated products, and only their categories are re-ranked.
    """

    def __init__(
        self, inserts: DataFrame, categories: DataFrame, folder: str, count: int = TOP_N
    ):
        totals = product_units(inserts)
        super().__init__(totals, folder, "update")
        self._categories, self._count = categories, count
        schema = lookup_join(totals, categories, ["id_produto"]).schema
        self._totals = KeyedTable(
            self.spark, self._path("totals"), schema, ["id_produto"]
        )
        empty_ranking = rank_within_category(self.spark.createDataFrame([], schema))
        self._leaders = KeyedTable(
            self.spark, self._path("table"), empty_ranking.schema, ["categoria"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_totals = materialize(
            lookup_join(batch, self._categories, ["id_produto"])
        )
        self._totals.upsert(updated_totals, batch_id)
        affected_categories = updated_totals.select("categoria").distinct()
        candidates = lookup_join(
            self._totals.read(),
            affected_categories,
            ["categoria"],
            "left_semi",
            match_nulls=True,
        )
        self._leaders.upsert(rank_within_category(candidates, self._count), batch_id)

    def read(self) -> DataFrame:
        return self._leaders.read()


class DailySalesJob(StreamJob):
    """Aggregate sales by day, quarantining rows with no order date or inserted past the lateness threshold.

    Lateness is evaluated per row rather than with a watermark, so results do not depend on batch boundaries.
    Each batch stores its sums by day and order, then updates only the affected days. To deduplicate orders,
    it scans back only to the first batch with on-time rows for those days; late rows require no lookback.
    """

    def __init__(
        self,
        inserts: DataFrame,
        folder: str,
        late_after_hours: int = LATENESS_THRESHOLD_HOURS,
    ):
        deadline = col("data_pedido") + make_dt_interval(hours=lit(late_after_hours))
        reason = when(col("data_pedido").isNull(), "undated").when(
            col("inserted_at") > deadline, "late"
        )
        flagged = inserts.withColumn("reason", reason)
        super().__init__(
            flagged, folder, set_aside=flagged.filter(col("reason").isNotNull())
        )
        self._order_days = BatchLog(
            self.spark, self._path("order_days"), _order_days(flagged).schema
        )
        empty_totals = _aggregate_daily_totals(
            _compute_daily_increments(
                self._order_days.read([]), self._order_days.read([]), 0
            )
        )
        self._days = KeyedTable(
            self.spark, self._path("table"), empty_totals.schema, ["dia"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._order_days.append(_order_days(batch), batch_id)
        current = self._order_days.read([batch_id])
        affected_days = current.groupBy("dia").agg(
            bool_or(col("id_pedido").isNotNull()).alias("gets_orders")
        )
        stored = materialize(self._days.read().join(affected_days, "dia"))
        start_batch_id = (
            stored.filter("gets_orders")
            .agg(coalesce(F.min("first_batch"), lit(batch_id)))
            .first()[0]
        )
        increments = _compute_daily_increments(
            current, self._order_days.read(range(start_batch_id, batch_id)), batch_id
        )
        self._days.upsert(
            _aggregate_daily_totals(stored.drop("gets_orders").unionByName(increments)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("first_batch")


def _order_days(flagged: DataFrame) -> DataFrame:
    is_on_time = col("reason").isNull()
    return (
        flagged.filter(col("data_pedido").isNotNull())
        .groupBy(
            col("data_pedido").cast("date").alias("dia"),
            when(is_on_time, col("id_pedido")).alias("id_pedido"),
        )
        .agg(
            count_if(is_on_time).alias("row_count"),
            F.sum(when(is_on_time, item_revenue())).alias("item_revenue"),
            count_if(~is_on_time).alias("late_rows"),
        )
    )


def _compute_daily_increments(
    current: DataFrame, previous: DataFrame, batch_id: int
) -> DataFrame:
    """Return each ``_order_days`` row's daily increments, without recounting orders in ``previous`` for that day."""
    join_keys = ["dia", "id_pedido"]
    has_order_id = col("id_pedido").isNotNull()
    seen_orders = (
        previous.join(current, join_keys, "left_semi")
        .select(*join_keys, lit(True).alias("known"))
        .distinct()
    )
    return current.join(seen_orders, join_keys, "left").select(
        "dia",
        "row_count",
        (has_order_id & col("known").isNull()).cast("bigint").alias("order_count"),
        "item_revenue",
        "late_rows",
        when(has_order_id, batch_id).cast("bigint").alias("first_batch"),
    )


def _aggregate_daily_totals(increments: DataFrame) -> DataFrame:
    sums = [
        zero_if_null(F.sum(name)).alias(name)
        for name in ("row_count", "order_count", "item_revenue", "late_rows")
    ]
    return increments.groupBy("dia").agg(
        *sums, F.min("first_batch").alias("first_batch")
    )
