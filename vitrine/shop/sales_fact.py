"""The sales fact table, built from order documents at a grain of one row per item and payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    explode_outer,
    get,
    inline,
    posexplode,
    struct,
    when,
)

from vitrine.functions import uris
from vitrine.functions.numbers import list_length
from vitrine.operators.joins import SALT_COLUMN, JoinSalter
from vitrine.scratch import materialize
from vitrine.shop.orders import latest_documents, filter_with_order_number

# Columns of the sales fact table, in output order.
FACT_COLUMNS = (
    "data_pedido",
    "id_pedido",
    "id_cliente",
    "id_produto",
    "nome_produto",
    "preco_produto",
    "qtd_produto",
    "valor_envio_pedido",
    "valor_subtotal_pedido",
    "valor_total_pedido",
    "situacao_pedido",
    "forma_pagamento",
)


def extract_order_sales(documents: DataFrame) -> DataFrame:
    """Project each document to what the fact table needs: ``header``, ``items`` and payment ``methods``."""
    header = struct(
        col("data_criacao").alias("data_pedido"),
        col("numero").alias("id_pedido"),
        col("cliente.id").alias("id_cliente"),
        col("valor_envio").alias("valor_envio_pedido"),
        col("valor_subtotal").alias("valor_subtotal_pedido"),
        col("valor_total").alias("valor_total_pedido"),
        col("situacao.nome").alias("situacao_pedido"),
    )
    # Zip individual fields instead of selecting the whole array, so Spark can prune the rest from the scan.
    item_fields = ("produto", "nome", "preco_venda", "quantidade")
    items = arrays_zip(*[col("itens")[name].alias(name) for name in item_fields])
    methods = col("pagamentos.forma_pagamento.nome").alias("methods")
    return documents.select(
        "seq", "numero", header.alias("header"), items.alias("items"), methods
    )


def _explode_sale_items(sales: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one flat row per item, with ``passthrough_cols`` and the item's fields."""
    # Expand structs first, because Spark can mix up their pruned fields when they pass through a generator.
    return (
        sales.select(*passthrough_cols, "items")
        .select("*", inline("items"))
        .drop("items")
    )


def _select_fact_columns(df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the fact columns from flat rows containing header fields, item fields and ``forma_pagamento``."""
    item_columns = {
        "id_produto": uris.product_id(col("produto")),
        "nome_produto": col("nome"),
        "preco_produto": col("preco_venda"),
        "qtd_produto": col("quantidade"),
    }
    return df.withColumns(item_columns).select(*FACT_COLUMNS, *extra_cols)


def sales_fact(documents: DataFrame) -> DataFrame:
    """Build the full-load fact table by joining items, headers and payments on order number.

    An order with i items and p payments produces i x max(p, 1) rows, and documents with the same order number
    fan out further. Items of a document with a null order number have null header and payment columns. See
    ``item_fact`` for a fact table without this fan-out.

    Most order numbers have a single document and skip the join. Duplicates are materialized in one scan that
    feeds all three sides of the join, which is salted because k duplicates produce k cubed rows.
    """
    sales = extract_order_sales(documents)
    duplicate_counts = (
        filter_with_order_number(documents)
        .groupBy("numero")
        .agg(count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    salter = JoinSalter(
        duplicate_counts.withColumn("matches", col("rows") ** 2), "numero"
    )

    masked_columns = {
        name: when(col("numero").isNotNull(), col(name))
        for name in ("header", "methods")
    }
    single_document_rows = build_fact_rows(
        salter.others(sales).withColumns(masked_columns)
    )

    join_keys = ["numero", SALT_COLUMN]
    duplicate_sales = materialize(salter.counted(sales))
    items = _explode_sale_items(salter.spread(duplicate_sales, by="seq"), *join_keys)
    headers = salter.copy(duplicate_sales).select(*join_keys, "header.*")
    payments = salter.copy(duplicate_sales).select(
        *join_keys, explode("methods").alias("forma_pagamento")
    )
    return single_document_rows.union(
        _select_fact_columns(
            items.join(headers, join_keys, "left").join(payments, join_keys, "left")
        )
    )


def build_fact_rows(sales: DataFrame) -> DataFrame:
    """Explode each ``extract_order_sales`` row into fact rows independently, without a shuffle."""
    items = _explode_sale_items(sales, "header.*", "methods")
    return _select_fact_columns(
        items.withColumn("forma_pagamento", explode_outer("methods"))
    )


def get_latest_sales(documents: DataFrame) -> DataFrame:
    """Return the ``extract_order_sales`` row of each order's most recently fetched document."""
    return latest_documents(
        extract_order_sales(documents), "header", "items", "methods"
    )


def item_fact(documents: DataFrame) -> DataFrame:
    """Return one row per item in each order's latest document, with only the first payment method."""
    orders = get_latest_sales(documents).select(
        "header.*",
        get("methods", 0).alias("forma_pagamento"),
        list_length(col("methods")).alias("payment_count"),
        "items",
    )
    items = orders.select("*", posexplode("items").alias("item_pos", "item")).select(
        "*", "item.*"
    )
    return _select_fact_columns(items, "item_pos", "payment_count")
