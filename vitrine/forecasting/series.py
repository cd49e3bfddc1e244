"""Monthly time series for revenue and demand forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from vitrine.analytics.facts import (
    category,
    deduplicate_orders,
    item_revenue,
    order_month,
)
from vitrine.forecasting import model
from vitrine.functions.numbers import scale_down

# Revenue is forecast in tens of reais.
REVENUE_DIVISOR = 10

MIN_HISTORY_MONTHS = 24


def aggregate_monthly(
    df: DataFrame, value: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value`` by key and month of ``data_pedido``. Months without a non-null value are omitted."""
    non_null_df = df.filter(col("data_pedido").isNotNull() & value.isNotNull())
    return non_null_df.groupBy(*keys, order_month().alias("ds")).agg(
        F.sum(value).alias("y")
    )


def revenue_series(
    facts: DataFrame, divisor: float = REVENUE_DIVISOR, once_per_order: bool = False
) -> DataFrame:
    """Sum order subtotals by month. An order is counted once per fact row unless ``once_per_order`` is set."""
    df, subtotal_col = (
        (deduplicate_orders(facts), "subtotal")
        if once_per_order
        else (facts, "valor_subtotal_pedido")
    )
    return aggregate_monthly(df, col(subtotal_col)).withColumn(
        "y", scale_down(col("y"), divisor)
    )


def item_revenue_series(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum item revenue (price times quantity) by month and ``keys``, which may be fact columns or ``categoria``."""
    return aggregate_monthly(
        facts.withColumn("categoria", category()), item_revenue(), keys
    )


def state_series(marketplace_orders: DataFrame) -> DataFrame:
    """Sum the revenue of delivered marketplace orders by month and state."""
    return aggregate_monthly(marketplace_orders, col("valor_total"), ["estado"])


def forecast_demand(
    facts: DataFrame, horizon: int = model.HORIZON, min_months: int = MIN_HISTORY_MONTHS
) -> DataFrame:
    """Forecast unit sales, clipped at zero, for each product with at least ``min_months`` of history.

    A month without sales means zero demand, so gaps are filled with 0.
    """
    sales = facts.dropna(subset=["id_produto", "data_pedido", "qtd_produto"])
    last_month = (
        sales.agg(F.max("data_pedido").alias("data_pedido"))
        .select(order_month())
        .scalar()
    )
    # Fitting costs far more per byte than adaptive query execution assumes, so set the partition count explicitly.
    spark = facts.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    monthly_units = aggregate_monthly(
        sales, col("qtd_produto"), ["id_produto"]
    ).repartition(num_partitions, "id_produto")
    histories = model.fill_gaps(
        model.collect_histories(monthly_units, ["id_produto"]).withColumn(
            "_end", last_month
        ),
        col("_end"),
    )
    scored = model.score(
        model.build_future_calendar(model.fit(histories, min_months), horizon)
    )
    return scored.select(
        "id_produto",
        "ds",
        col("n_points").alias("n_months"),
        *[greatest(name, lit(0.0)).alias(name) for name in model.PREDICTION_COLUMNS],
    )
