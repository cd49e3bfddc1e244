"""Declared schemas of the raw inputs. Field names match the source systems."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
ID = LongType()
LOCAL_TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
QUANTITY = DecimalType(18, 4)

MONEY_TOTAL = DecimalType(28, 2)
QUANTITY_TOTAL = DecimalType(28, 4)
REVENUE_TOTAL = DecimalType(38, 6)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _with_ingestion_fields(
    record_schema: StructType, **ingestion_fields: DataType
) -> StructType:
    """Prepend ingestion metadata fields to an API record schema."""
    return StructType(_struct(**ingestion_fields).fields + record_schema.fields)


# The fields that hold a record's id and URI across the different endpoints.
RECORD_KEYS = _struct(numero=ID, id=ID, produto=TEXT, resource_uri=TEXT)

ORDER_NUMBER = _struct(numero=ID)

ORDER_SUMMARY = _struct(numero=ID, resource_uri=TEXT)

ORDER_ITEM = _struct(
    nome=TEXT,
    preco_cheio=MONEY,
    preco_promocional=MONEY,
    preco_subtotal=MONEY,
    preco_venda=MONEY,
    produto=TEXT,
    produto_pai=TEXT,
    quantidade=QUANTITY,
)

ORDER_DOCUMENT = _struct(
    numero=ID,
    data_criacao=LOCAL_TIME,
    valor_desconto=MONEY,
    valor_envio=MONEY,
    valor_subtotal=MONEY,
    valor_total=MONEY,
    cliente=_struct(id=ID, resource_uri=TEXT),
    situacao=_struct(nome=TEXT),
    itens=ArrayType(ORDER_ITEM),
    pagamentos=ArrayType(_struct(forma_pagamento=_struct(nome=TEXT))),
    envios=ArrayType(_struct(id=ID, valor=MONEY)),
    endereco_entrega=_struct(
        id=ID, nome=TEXT, cpf=TEXT, cep=TEXT, cidade=TEXT, estado=TEXT
    ),
)

CUSTOMER = _struct(
    id=ID,
    nome=TEXT,
    cpf=TEXT,
    sexo=TEXT,
    email=TEXT,
    data_nascimento=DateType(),
    data_criacao=LOCAL_TIME,
)

PRODUCT = _struct(
    id=ID, nome=TEXT, tipo=TEXT, sku=TEXT, removido=BooleanType(), resource_uri=TEXT
)

PRICE = _struct(produto=TEXT, cheio=MONEY, promocional=MONEY)

INSERTED_FACT = _struct(
    id_pedido=ID,
    data_pedido=LOCAL_TIME,
    id_cliente=ID,
    id_produto=ID,
    nome_produto=TEXT,
    preco_produto=MONEY,
    qtd_produto=QUANTITY,
    valor_envio_pedido=MONEY,
    valor_subtotal_pedido=MONEY,
    valor_total_pedido=MONEY,
    situacao_pedido=TEXT,
    forma_pagamento=TEXT,
    inserted_at=LOCAL_TIME,
)

LISTING_COLUMNS = ("listing_code", "title", "color", "price_brl", "details")

MARKETPLACE_COLUMNS = (
    "id_pedido",
    "id_cliente",
    "id_produto",
    "ano",
    "mes",
    "dia",
    "estado_cliente",
    "cidade_cliente",
    "situacao_pedido",
    "soma_de_preco_real",
    "soma_de_preco_frete_real",
)

PAGE = _struct(
    page_id=ID,
    fetched_at=LOCAL_TIME,
    endpoint=TEXT,
    page_offset=ID,
    http_status=IntegerType(),
    body=TEXT,
)

# Every raw table except order_facts starts with one of these columns: a unique sequence number in arrival order.
ARRIVAL_COLUMNS = ("seq", "line_no", "page_id", "file_id")

RAW_TABLES = {
    "api_pages": PAGE,
    "order_docs": _with_ingestion_fields(ORDER_DOCUMENT, seq=ID, fetched_at=LOCAL_TIME),
    "order_retries": _struct(
        seq=ID,
        fetched_at=LOCAL_TIME,
        retry_round=IntegerType(),
        resource_uri=TEXT,
        http_status=IntegerType(),
        body=TEXT,
    ),
    "shop_customers": _with_ingestion_fields(CUSTOMER, seq=ID),
    "shop_products": _with_ingestion_fields(PRODUCT, seq=ID),
    "shop_prices": _with_ingestion_fields(PRICE, seq=ID),
    "order_facts": INSERTED_FACT,
    "competitor_listings": _struct(line_no=ID, **dict.fromkeys(LISTING_COLUMNS, TEXT)),
    "marketplace_lines": _struct(
        line_no=ID, **dict.fromkeys(MARKETPLACE_COLUMNS, TEXT)
    ),
    "competitor_files": _struct(file_id=ID, feed=TEXT, file_name=TEXT, csv_text=TEXT),
    "extract_pages": PAGE,
}
