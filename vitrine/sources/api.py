"""Parsing and validation of raw shop API responses: listing pages and individual order documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    raise_error,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from vitrine.functions.dates import month_start
from vitrine.functions.json_values import field_names, parse_container, simplified
from vitrine.functions.numbers import list_length
from vitrine.operators.columns import decode_variant, with_column_evaluated_once
from vitrine.schemas import (
    CUSTOMER,
    ORDER_DOCUMENT,
    ORDER_NUMBER,
    PRICE,
    PRODUCT,
    RECORD_KEYS,
)

ORDERS_ENDPOINT = "pedido"
ORDER_BLOCKS_ENDPOINT = "pedido_bloco"
CUSTOMERS_ENDPOINT = "cliente"
PRODUCTS_ENDPOINT = "produto"
PRICES_ENDPOINT = "produto_preco"

PAGE_SIZE = 20

HTTP_ERROR = "http_error"
CORRUPT_BODY = "corrupt_body"
OVERSIZED_FIELD = "oversized_field"
NO_ORDER_NUMBER = "no_order_number"

_USED_FIELDS = {"objects", "results"}.union(
    *map(field_names, (RECORD_KEYS, ORDER_DOCUMENT, CUSTOMER, PRODUCT, PRICE))
)


def _with_payload(responses: DataFrame, schema: StructType = RECORD_KEYS) -> DataFrame:
    """Add ``payload``, the body parsed as a variant, and a failure ``reason`` where it is null.

    A body that Spark cannot parse is retried with unused fields removed, so those fields cannot cause a rejection.
    ``OVERSIZED_FIELD`` only applies when a declared field exceeds Spark's limit of 20 million characters.
    """
    is_success = col("http_status").eqNullSafe(200)
    payload = col("payload")
    parsed = with_column_evaluated_once(
        responses, "payload", when(is_success, parse_container(col("body")))
    )
    unparsed_body = when(is_success & payload.isNull(), col("body"))
    with_fallback = with_column_evaluated_once(
        parsed,
        "simplified",
        simplified(unparsed_body, _USED_FIELDS | field_names(schema)),
    )
    parse_error = when(col("simplified").isNull(), CORRUPT_BODY).otherwise(
        OVERSIZED_FIELD
    )
    return (
        with_fallback.withColumn(
            "payload", coalesce(payload, try_parse_json("simplified"))
        )
        .withColumn(
            "reason", when(~is_success, HTTP_ERROR).when(payload.isNull(), parse_error)
        )
        .drop("simplified")
    )


def unwrap_envelope(payload: Column) -> Column:
    """Return a page's records: the payload if it is an array, else ``objects`` if non-empty, else ``results``."""
    root_array, objects, results = (
        try_variant_get(payload, path, "array<variant>")
        for path in ("$", "$.objects", "$.results")
    )
    has_objects = try_variant_get(payload, "$.objects[0]", "variant").isNotNull()
    return coalesce(root_array, when(has_objects, objects), results)


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with no usable JSON, unchanged except for an added ``reason``."""
    return _with_payload(pages).filter(col("reason").isNotNull()).drop("payload")


def parse_page_records(
    pages: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Parse valid pages into one row per record, with page metadata, ``record_pos`` and the ``schema`` fields.

    Bad pages are skipped, or fail the job if ``strict`` is set. Also supports streaming DataFrames.
    """
    payload = col("payload")
    if strict:
        payload = coalesce(
            payload, raise_error(format_string("Bad page %d: %s", "page_id", "reason"))
        )
    records = _with_payload(pages, schema).select(
        "page_id",
        "fetched_at",
        "endpoint",
        "page_offset",
        posexplode(unwrap_envelope(payload)).alias("record_pos", "record"),
    )
    return decode_variant(records, "record", schema)


def parse_page_contents(pages: DataFrame, schema: StructType) -> DataFrame:
    """Like ``parse_page_records``, but keep one row for each empty or bad page, so pages are parsed only once.

    ``opens_page`` flags each page's first row and ``is_object`` flags records that are JSON objects. ``reason``
    and ``body`` are populated only for bad pages.
    """
    exploded = posexplode_outer(unwrap_envelope(col("payload"))).alias(
        "record_pos", "record"
    )
    records = _with_payload(pages, schema).select("*", exploded).drop("payload")
    metadata_columns = {
        "body": when(col("reason").isNotNull(), col("body")),
        "opens_page": coalesce("record_pos", lit(0)) == 0,
        "is_object": col("record").try_cast("struct<id: variant>").isNotNull(),
    }
    return decode_variant(records.withColumns(metadata_columns), "record", schema)


def parse_endpoint_records(
    pages: DataFrame, endpoint: str, schema: StructType, strict: bool = False
) -> DataFrame:
    """Apply ``parse_page_records`` to one endpoint's pages; other endpoints' pages are not parsed."""
    return parse_page_records(pages.filter(col("endpoint") == endpoint), schema, strict)


def record_index(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the id and URI of every record, mapping endpoint-specific fields to common columns."""
    endpoint = col("endpoint")
    return parse_page_records(pages, RECORD_KEYS, strict).select(
        "page_id",
        "record_pos",
        "endpoint",
        "page_offset",
        when(endpoint == ORDERS_ENDPOINT, col("numero"))
        .otherwise(col("id"))
        .alias("record_id"),
        when(endpoint == PRICES_ENDPOINT, col("produto"))
        .otherwise(col("resource_uri"))
        .alias("resource_uri"),
    )


def check_page_completeness(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count each requested page's failed attempts and classify its last valid response as full, short or empty."""
    reason = col("reason")
    record_count = col("record_count")
    last_valid_count = max_by(
        list_length(unwrap_envelope(col("payload"))),
        when(reason.isNull(), col("page_id")),
    )
    page_stats = (
        _with_payload(pages)
        .groupBy("endpoint", "page_offset")
        .agg(
            count("*").alias("attempts"),
            count_if(reason == HTTP_ERROR).alias("http_errors"),
            count_if(reason == CORRUPT_BODY).alias("corrupt_bodies"),
            last_valid_count.alias("record_count"),
        )
    )
    status = (
        when(record_count.isNull(), "lost")
        .when(record_count == 0, "empty")
        .when(record_count < page_size, "short")
    )
    return page_stats.withColumn("verdict", status.otherwise("full"))


def order_documents(
    responses: DataFrame, schema: StructType = ORDER_DOCUMENT
) -> DataFrame:
    """Parse the responses that contain an order, returning ``retry_round``, ``seq`` and the typed ``schema`` fields."""
    parsed = _with_payload(responses.filter(col("http_status") == 200), schema)
    payloads = parsed.select("retry_round", "seq", "fetched_at", "payload")
    return decode_variant(payloads, "payload", schema).filter(col("numero").isNotNull())


def get_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the responses that ``order_documents`` filters out, unchanged except for an added ``reason``."""
    decoded = decode_variant(_with_payload(responses), "payload", ORDER_NUMBER)
    rejected = decoded.filter(col("numero").isNull()).drop("numero")
    return rejected.withColumn("reason", coalesce("reason", lit(NO_ORDER_NUMBER)))


def count_failures(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Count quarantined requests by month, HTTP status, reason and ``request`` (the endpoint, or ``retry``)."""
    group_cols = (month_start(col("fetched_at")).alias("ds"), "http_status", "reason")
    failures = (
        bad_pages(pages)
        .select(col("endpoint").alias("request"), *group_cols)
        .union(get_rejected_responses(responses).select(lit("retry"), *group_cols))
    )
    return failures.groupBy(*failures.columns).agg(count("*").alias("failures"))
