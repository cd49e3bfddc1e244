"""Parsing of marketplace order lines and aggregation into delivered orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    get,
    grouping,
    lit,
    lower,
    percentile_approx,
    year,
)

from vitrine.functions.dates import date_from_parts, month_number
from vitrine.functions.numbers import zero_if_null, parse_brl, safe_divide
from vitrine.functions.text import null_if_missing
from vitrine.operators.picking import first_non_null
from vitrine.schemas import MONEY_TOTAL

FEED = "marketplace"
DELIVERED = "delivered"

_VALUE_COLUMN = "soma_de_preco_real"
_FREIGHT_COLUMN = "soma_de_preco_frete_real"


def _clean_column(name: str) -> Column:
    return null_if_missing(col(name))


def _is_delivered() -> Column:
    return lower("situacao_pedido").eqNullSafe(DELIVERED)


def _with_typed_values(
    lines: DataFrame, strict: bool = False, fold_accents: bool = True
) -> DataFrame:
    """Add typed date and amount columns and flag values that fail to parse. The raw columns are unchanged."""
    typed_lines = lines.withColumn(
        "mes_num", month_number(col("mes"), fold_accents)
    ).withColumns(
        {
            "data_pedido": date_from_parts(col("ano"), col("mes_num"), col("dia")),
            "valor": parse_brl(_clean_column(_VALUE_COLUMN), strict),
            "frete": parse_brl(_clean_column(_FREIGHT_COLUMN), strict),
        }
    )
    has_date_parts = (
        _clean_column("ano").isNotNull()
        & _clean_column("mes").isNotNull()
        & _clean_column("dia").isNotNull()
    )
    bad_value = _clean_column(_VALUE_COLUMN).isNotNull() & col("valor").isNull()
    bad_freight = _clean_column(_FREIGHT_COLUMN).isNotNull() & col("frete").isNull()
    return typed_lines.withColumns(
        {
            "bad_date": has_date_parts & col("data_pedido").isNull(),
            "bad_money": bad_value | bad_freight,
        }
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the date and amounts of every order line and flag malformed values."""
    return _with_typed_values(lines).select(
        "line_no",
        _clean_column("id_pedido").alias("id_pedido"),
        "mes_num",
        "data_pedido",
        "valor",
        "frete",
        _is_delivered().alias("delivered"),
        "bad_date",
        "bad_money",
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with a malformed date or amount, keeping their raw values."""
    flagged_lines = _with_typed_values(lines).select(
        *lines.columns, "bad_date", "bad_money"
    )
    return flagged_lines.filter(col("bad_date") | col("bad_money"))


def order_fact(
    lines: DataFrame, strict: bool = False, fold_accents: bool = True
) -> DataFrame:
    """Aggregate delivered lines into one row per order. Supports streaming input.

    Customer, date and location each take the first non-null value by ``line_no``. ``ticket_medio`` is the value
    per item, excluding freight. With ``strict``, a malformed amount on an included line fails the job.
    """
    delivered_lines = lines.filter(
        _is_delivered() & _clean_column("id_pedido").isNotNull()
    )
    source_columns = {
        "id_cliente": "id_cliente",
        "estado": "estado_cliente",
        "cidade": "cidade_cliente",
        "item": "id_produto",
    }
    first_value_columns = ("id_cliente", "data_pedido", "estado", "cidade")
    orders = (
        _with_typed_values(delivered_lines, strict, fold_accents)
        .withColumns(
            {name: _clean_column(source) for name, source in source_columns.items()}
        )
        .groupBy("id_pedido")
        .agg(
            *[
                first_non_null(col(name), col("line_no")).alias(name)
                for name in first_value_columns
            ],
            zero_if_null(F.sum("valor")).alias("valor_total"),
            zero_if_null(F.sum("frete")).alias("frete_total"),
            count("item").alias("qtd_itens"),
        )
    )
    return orders.withColumn(
        "ticket_medio", safe_divide(col("valor_total"), col("qtd_itens"))
    )


def compute_region_totals(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers, value and freight by city, by state and overall. ``grain`` is the aggregation level."""
    grain = get(lit(["city", "state", "all"]), grouping("estado") + grouping("cidade"))
    totals = orders.rollup("estado", "cidade").agg(
        grain.alias("grain"),
        count("*").alias("order_count"),
        count_distinct("id_cliente").alias("buyer_count"),
        F.sum("valor_total").cast(MONEY_TOTAL).alias("valor_total"),
        F.sum("frete_total").cast(MONEY_TOTAL).alias("frete_total"),
    )
    freight_ratio = safe_divide(col("frete_total"), col("valor_total"))
    return totals.select(
        "grain", *totals.drop("grain").columns, freight_ratio.alias("freight_ratio")
    )


def compute_ticket_quantiles(orders: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``ticket_medio`` per state and year, with a relative rank error of 1/``accuracy``."""
    quantiles = percentile_approx("ticket_medio", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter(col("ticket_medio").isNotNull())
        .groupBy("estado", year("data_pedido").alias("ano"))
        .agg(
            count("*").alias("order_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ],
        )
    )
