"""Column expressions and helpers shared by reports on the sales fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, year

from vitrine.functions.dates import month_start
from vitrine.functions.text import first_word


def order_month() -> Column:
    """Return the first day of the month in which the order was placed."""
    return month_start(col("data_pedido"))


def year_and_month() -> list[Column]:
    return [year("data_pedido").alias("ano"), month("data_pedido").alias("mes")]


def category() -> Column:
    """Derive the category from the first word of the product name, preserving case."""
    return first_word(col("nome_produto"))


def item_revenue() -> Column:
    """Return price times quantity. Unlike the order-level amounts, this is a line-item measure."""
    return col("preco_produto") * col("qtd_produto")


def load_month() -> Column:
    """Return the month of insertion. Rows inserted in the same calendar month count as one load."""
    return month_start(col("inserted_at"))


def split_latest_load(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the fact rows into (earlier loads, latest load)."""
    latest_load_month = (
        facts.agg(F.max("inserted_at").alias("inserted_at"))
        .select(load_month())
        .first()[0]
    )
    is_earlier = col("inserted_at") < lit(latest_load_month).cast("timestamp_ntz")
    return facts.filter(is_earlier), facts.filter(~is_earlier)


def deduplicate_orders(facts: DataFrame) -> DataFrame:
    """Return one row per order, collapsing the header fields repeated on every item and payment row."""
    return (
        facts.filter(col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.min("data_pedido").alias("data_pedido"),
            F.min("id_cliente").alias("id_cliente"),
            F.max("valor_subtotal_pedido").alias("subtotal"),
            F.max("valor_envio_pedido").alias("freight"),
        )
    )
