"""Customer analytics: cohort retention and recency, frequency and monetary (RFM) metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, date_diff, explode

from vitrine.analytics.facts import order_month
from vitrine.functions.dates import month_index
from vitrine.functions.numbers import zero_if_null
from vitrine.scratch import materialize


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    purchases = facts.dropna(subset=["id_cliente", "data_pedido"])
    # collect_set is bounded by the number of calendar months, regardless of a customer's row count.
    customers = purchases.groupBy("id_cliente").agg(
        collect_set(order_month()).alias("months")
    )
    activity = customers.select(
        array_min("months").alias("cohort"), explode("months").alias("month")
    )
    months_since = month_index(col("month")) - month_index(col("cohort"))
    cohorts = activity.groupBy("cohort", months_since.alias("months_since")).agg(
        count("*").alias("active_customers")
    )
    cohorts_with_size = cohorts.withColumn(
        "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
    )
    return cohorts_with_size.withColumn(
        "retention", col("active_customers") / col("cohort_size")
    )


def buying_profiles(facts: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics: days since the last order, order count and total spend."""
    orders = (
        facts.dropna(subset=["id_cliente", "id_pedido", "data_pedido"])
        .groupBy("id_cliente", "id_pedido")
        .agg(
            F.max("data_pedido").alias("ordered_at"),
            F.max("valor_subtotal_pedido").alias("subtotal"),
        )
    )
    customers = materialize(
        orders.groupBy("id_cliente").agg(
            F.max("ordered_at").cast("date").alias("last_order"),
            count("*").alias("order_count"),
            zero_if_null(F.sum("subtotal")).alias("spend"),
        )
    )
    recency = date_diff(customers.agg(F.max("last_order")).scalar(), "last_order")
    return customers.select(
        "id_cliente", recency.alias("recency_days"), "order_count", "spend"
    )
