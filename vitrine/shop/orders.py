"""Flattened tables and data quality checks derived from nested order documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
)
from pyspark.sql.types import DecimalType

from vitrine.functions import uris
from vitrine.functions.numbers import list_length, zero_if_null
from vitrine.operators.columns import flatten_structs, select_and_rename
from vitrine.operators.picking import last_per_key
from vitrine.operators.versions import build_value_history
from vitrine.schemas import MONEY_TOTAL, QUANTITY_TOTAL

# Maps item fields to item table columns, in output order.
ITEM_COLUMNS = {
    "seq": "seq",
    "item_pos": "item_pos",
    "numero_pedido": "id_pedido",
    "nome": "nome_produto",
    "preco_cheio": "preco_cheio",
    "preco_promocional": "preco_promocional",
    "preco_subtotal": "preco_subtotal",
    "preco_venda": "preco_venda",
    "quantidade": "quantidade",
    "produto": "id_produto",
    "produto_pai": "id_produto_pai",
}


def filter_with_order_number(documents: DataFrame) -> DataFrame:
    """Return the rows with a non-null order number."""
    return documents.filter(col("numero").isNotNull())


def latest_documents(documents: DataFrame, *fields: str | Column) -> DataFrame:
    """Return ``numero``, ``seq`` and the given fields from each order's most recently fetched document."""
    return last_per_key(
        filter_with_order_number(documents).select("numero", "seq", *fields),
        ["numero"],
        "seq",
    )


def flatten_headers(documents: DataFrame) -> DataFrame:
    """Flatten each document to one row without its arrays. ``cliente_uri_id`` is parsed from the customer URI."""
    flattened = flatten_structs(
        documents.drop("fetched_at", "itens", "pagamentos", "envios"), max_depth=2
    )
    return flattened.withColumn(
        "cliente_uri_id", uris.last_segment(col("cliente_resource_uri"))
    )


def _explode_list_field(
    documents: DataFrame, field: str, position_col: str
) -> DataFrame:
    """Explode an array field into flat rows, each with its document's ``seq`` and order number."""
    elements = documents.select(
        "seq", posexplode(field).alias(position_col, "child"), "numero"
    )
    return flatten_structs(
        elements.select(
            "seq", position_col, col("numero").alias("numero_pedido"), "child.*"
        )
    )


def explode_items(documents: DataFrame) -> DataFrame:
    """Return one row per document item, with product ids parsed from the item's URIs.

    Fields missing from the input schema, e.g. in an archive from an older API version, are omitted.
    """
    items = select_and_rename(
        _explode_list_field(documents, "itens", "item_pos"),
        ITEM_COLUMNS,
        ignore_absent=True,
    )
    uri_columns = [
        name for name in ("id_produto", "id_produto_pai") if name in items.columns
    ]
    return items.withColumns({name: uris.product_id(col(name)) for name in uri_columns})


def explode_payments(documents: DataFrame) -> DataFrame:
    """Return one row per payment in each document."""
    return _explode_list_field(documents, "pagamentos", "payment_pos")


def explode_shipments(documents: DataFrame) -> DataFrame:
    """Return one row per shipment in each document."""
    return _explode_list_field(documents, "envios", "shipment_pos")


def address_table(documents: DataFrame) -> DataFrame:
    """Return the delivery addresses with any non-null field; ``is_first`` flags the earliest per tax id."""
    address_fields = documents.select("endereco_entrega.*").columns
    addresses = documents.select(
        "seq", col("numero").alias("numero_pedido"), "endereco_entrega.*"
    )
    non_empty = addresses.dropna(how="all", subset=address_fields)
    # Join the flag on the unique seq, so a skewed tax id's addresses are never shuffled into one partition.
    first_flags = (
        non_empty.groupBy("cpf")
        .agg(F.min("seq").alias("seq"))
        .select("seq", lit(True).alias("is_first"))
    )
    return non_empty.join(first_flags, "seq", "left").fillna({"is_first": False})


def _sum_item_field(field: str, result_type: DecimalType) -> Column:
    """Sum a field over a document's items, skipping nulls. The result is null if there are no values."""
    return aggregate(
        col("itens")[field],
        lit(None).cast(result_type),
        lambda acc, value: coalesce(acc + value, acc, value).cast(result_type),
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return the key metrics of each collected document, for sanity-checking an extract."""
    return documents.select(
        "seq",
        "retry_round",
        "numero",
        "data_criacao",
        col("cliente.id").alias("id_cliente"),
        col("endereco_entrega.cidade").alias("cidade"),
        "valor_total",
        list_length(col("itens")).alias("item_count"),
        list_length(col("pagamentos")).alias("payment_count"),
        _sum_item_field("quantidade", QUANTITY_TOTAL).alias("units"),
    )


def amount_mismatches(documents: DataFrame) -> DataFrame:
    """Return one row per document subtotal or total that is null or does not reconcile with its components."""
    subtotal, discount, shipping = (
        zero_if_null(col(f"valor_{part}")) for part in ("subtotal", "desconto", "envio")
    )
    expected = {
        "subtotal": zero_if_null(_sum_item_field("preco_subtotal", MONEY_TOTAL)),
        "total": subtotal - discount + shipping,
    }
    checks = [
        struct(
            lit(name).alias("check_name"),
            col("numero"),
            col(f"valor_{name}").alias("stated"),
            computed.cast(MONEY_TOTAL).alias("computed"),
        )
        for name, computed in expected.items()
    ]
    stated = col("stated")
    computed = col("computed")
    mismatches = documents.select("seq", inline(array(*checks))).filter(
        ~stated.eqNullSafe(computed)
    )
    return mismatches.withColumn("difference", (stated - computed).cast(MONEY_TOTAL))


def build_status_history(documents: DataFrame) -> DataFrame:
    """Build each order's status history, with each status valid from the fetch that first observed it."""
    statuses = filter_with_order_number(documents).select(
        "numero", "seq", col("situacao.nome").alias("situacao"), "fetched_at"
    )
    history = build_value_history(
        statuses, key="numero", sequence="seq", value="situacao", time="fetched_at"
    )
    return history.withColumnRenamed("observations", "doc_count")


def get_latest_order_states(documents: DataFrame) -> DataFrame:
    """Return the latest state and fetch count of each order. Also supports streaming DataFrames."""
    state = struct(
        col("seq").alias("last_seq"),
        col("situacao.nome").alias("situacao"),
        col("cliente.id").alias("id_cliente"),
        "data_criacao",
        "valor_total",
    )
    orders = (
        filter_with_order_number(documents)
        .groupBy("numero")
        .agg(
            max_by(state, "seq").alias("newest"),
            count("*").alias("doc_count"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    return orders.select("numero", "newest.*", "doc_count", "first_fetched_at")
