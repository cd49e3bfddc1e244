"""Revenue by month, load, category, status, state and payment method."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    inline,
    lag,
    lead,
    lit,
    month,
    row_number,
    when,
    year,
)

from vitrine.analytics.facts import (
    category,
    deduplicate_orders,
    item_revenue,
    load_month,
    order_month,
)
from vitrine.forecasting.series import REVENUE_DIVISOR, item_revenue_series
from vitrine.functions.dates import month_range, month_start
from vitrine.functions.numbers import zero_if_null, safe_divide, scale_down
from vitrine.functions.text import first_word
from vitrine.operators.cubes import cube_with_distinct_count
from vitrine.operators.joins import lookup_join
from vitrine.schemas import MONEY_TOTAL, QUANTITY_TOTAL, REVENUE_TOTAL
from vitrine.shop.orders import latest_documents


def revenue_by_month(facts: DataFrame, divisor: float = REVENUE_DIVISOR) -> DataFrame:
    """Compute monthly revenue both per fact row (the forecast input) and deduplicated by order.

    Rows with a null order date are aggregated into one row, sorted last.
    """
    subtotal = col("valor_subtotal_pedido")
    # Grouping sets aggregate by month and by order in one pass. Each order is assigned to its earliest month.
    totals = (
        facts.withColumn("ds", order_month())
        .groupingSets([["ds"], ["id_pedido"]], "ds", "id_pedido")
        .agg(
            when(grouping("ds") == 0, F.sum(subtotal)).alias("per_row"),
            F.max(subtotal).alias("per_order"),
            F.min("data_pedido").alias("data_pedido"),
        )
    )
    monthly_totals = totals.groupBy(order_month().alias("ds")).agg(
        F.sum("per_row").cast(MONEY_TOTAL).alias("receita_liquida"),
        F.sum(when(col("id_pedido").isNotNull(), col("per_order"))).alias(
            "receita_pedidos"
        ),
    )
    return monthly_totals.select(
        year("ds").alias("ano"),
        month("ds").alias("mes"),
        "ds",
        "receita_liquida",
        scale_down(col("receita_liquida"), divisor).alias("y"),
        "receita_pedidos",
    ).orderBy(asc_nulls_last("ds"))


def summarize_loads(facts: DataFrame) -> DataFrame:
    """Aggregate the rows and revenue each load adds per order month. Each load is summarized independently."""
    return (
        facts.filter(col("data_pedido").isNotNull())
        .groupBy(order_month().alias("ds"), load_month().alias("load_month"))
        .agg(
            count("*").alias("added_rows"),
            zero_if_null(F.sum("valor_subtotal_pedido")).alias("added_revenue"),
        )
    )


def compute_restatements(load_summary: DataFrame) -> DataFrame:
    """Compute each month's cumulative revenue by load from ``summarize_loads`` output, and flag restatements."""
    load_window = Window.partitionBy("ds").orderBy("load_month")
    return load_summary.withColumns(
        {
            "receita_liquida": F.sum("added_revenue")
            .over(load_window)
            .cast(MONEY_TOTAL),
            "restated": row_number().over(load_window) > 1,
        }
    )


def category_growth(facts: DataFrame) -> DataFrame:
    """Compute monthly item revenue per category, with MoM and YoY growth and a trailing 12-month total.

    Missing months between a category's first and last sale are filled with zero.
    """
    category_window = Window.partitionBy("categoria").orderBy("ds")
    gap_end = coalesce(add_months(lead("ds").over(category_window), -1), "ds")
    exploded_months = (
        item_revenue_series(facts, ["categoria"])
        .withColumn("gap_end", gap_end)
        .withColumn("month", explode(month_range(col("ds"), col("gap_end"))))
    )
    revenue_or_zero = zero_if_null(when(col("month") == col("ds"), col("y"))).cast(
        REVENUE_TOTAL
    )
    gap_filled = exploded_months.select(
        "categoria", col("month").alias("ds"), revenue_or_zero.alias("item_revenue")
    )

    def growth_rate(lag_months: int) -> Column:
        previous_revenue = lag("item_revenue", lag_months).over(category_window)
        return safe_divide(col("item_revenue") - previous_revenue, previous_revenue)

    trailing_revenue = F.sum("item_revenue").over(category_window.rowsBetween(-11, 0))
    return gap_filled.withColumns(
        {
            "month_growth": growth_rate(1),
            "year_growth": growth_rate(12),
            "trailing_revenue": trailing_revenue,
        }
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Compute a cube of sales totals over month, category and status.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: 4 for month, 2 for category, 1 for status.
    """
    dimensions = ["ds", "categoria", "situacao_pedido"]
    measures = {
        "row_count": lit(1),
        "units": col("qtd_produto"),
        "item_revenue": item_revenue(),
    }
    with_dimensions = facts.withColumns({"ds": order_month(), "categoria": category()})
    return cube_with_distinct_count(
        with_dimensions, dimensions, "id_pedido", measures
    ).select(
        col("grouping_id").alias("rolled_up"),
        *dimensions,
        "row_count",
        col("distinct").alias("order_count"),
        col("units").cast(QUANTITY_TOTAL),
        "item_revenue",
    )


def revenue_by_customer_state(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, revenue and freight by year and the state in the customer dimension."""
    customer_states = customers.groupBy("id_cliente").agg(
        F.min("estado_cliente").alias("estado")
    )
    return (
        lookup_join(deduplicate_orders(facts), customer_states, ["id_cliente"])
        .groupBy(year("data_pedido").alias("ano"), "estado")
        .agg(
            count("*").alias("order_count"),
            count_distinct("id_cliente").alias("buyer_count"),
            F.sum("subtotal").alias("receita"),
            F.sum("freight").alias("frete"),
        )
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Count orders by month and payment method, including how many combine it with another method."""
    order_payments = (
        facts.filter(col("id_pedido").isNotNull())
        .groupBy("id_pedido", "forma_pagamento")
        .agg(F.min("data_pedido").alias("data_pedido"))
    )
    # Each window partition has one row per payment method, regardless of the order's fact row count.
    order_window = Window.partitionBy("id_pedido")
    dated_payments = order_payments.select(
        month_start(F.min("data_pedido").over(order_window)).alias("ds"),
        "forma_pagamento",
        (count("*").over(order_window) > 1).alias("combined"),
        (row_number().over(order_window.orderBy("forma_pagamento")) == 1).alias(
            "stands_for_order"
        ),
    ).filter(col("ds").isNotNull())
    method_counts = dated_payments.groupBy("ds", "forma_pagamento").agg(
        count("*").alias("order_count"),
        count_if("combined").alias("combined_count"),
        count_if("stands_for_order").alias("orders"),
    )
    order_share = col("order_count") / F.sum("orders").over(Window.partitionBy("ds"))
    return method_counts.withColumn("order_share", order_share).drop("orders")


def compute_markdowns(documents: DataFrame) -> DataFrame:
    """Compute the discount from list price by month and category, using each order's latest document."""
    item_fields = ("nome", "preco_cheio", "preco_venda", "quantidade")
    priced_items = arrays_zip(*[col("itens")[name].alias(name) for name in item_fields])
    orders = latest_documents(
        documents,
        month_start(col("data_criacao")).alias("ds"),
        priced_items.alias("items"),
    )
    list_price = col("preco_cheio")
    sale_price = col("preco_venda")
    units = col("quantidade")
    category_totals = (
        orders.select("ds", inline("items"))
        .filter(sale_price.isNotNull() & (list_price > 0) & (units > 0))
        .groupBy("ds", first_word(col("nome")).alias("categoria"))
        .agg(
            count("*").alias("item_count"),
            count_if(sale_price < list_price).alias("reduced_count"),
            F.sum(list_price * units).alias("list_value"),
            F.sum(sale_price * units).alias("sold_value"),
        )
    )
    return category_totals.withColumn(
        "markdown",
        safe_divide(col("list_value") - col("sold_value"), col("list_value")),
    )
