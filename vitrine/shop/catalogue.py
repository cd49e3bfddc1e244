"""The product dimension, plus reports on the records it rejects and the conflicts it resolves silently.

Logically, each product is joined to every name of its base product and every price of its URI; null prices
are filled from the first joined row with the same name; and the result is deduplicated to the first row per SKU.
Products without a SKU all share one base code, so that join would produce a quadratic number of rows. Since only
first values are ever used, names and prices are instead pre-aggregated to their first values before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    min_by,
    struct,
    when,
)

from vitrine.functions import sku as skus
from vitrine.functions.text import contains_marker, first_word
from vitrine.operators.joins import lookup_join
from vitrine.operators.picking import first_non_null, first_per_key, last_per_key
from vitrine.schemas import PRICE
from vitrine.scratch import materialize
from vitrine.sources import api

# The product type and the name markers that identify records that are not for sale.
EXCLUDED_TYPE = "normal"
DUPLICATE_MARKER = "duplicado"
DRAFT_MARKER = "produto-rascunho"

_PRICE_COLUMNS = ("cheio", "promocional")


def with_sku_parts(products: DataFrame) -> DataFrame:
    """Add base code, colour and size. A null SKU is treated as empty; a SKU without a size is a base product."""
    sku = col("sku")
    return products.fillna({"sku": ""}).withColumns(
        {
            "sku_base": skus.extract_base_code(sku),
            "cor_estampa": skus.extract_colour(sku),
            "numero_tamanho": skus.size(sku),
            "is_base": ~skus.has_size(sku),
        }
    )


def _with_product_names(parsed_products: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add ``nome_produto``, falling back to the base product's name, and any ``extra_aggs`` per base code."""
    base_name = min_by("nome", when(col("is_base"), col("seq"))).alias("base_name")
    joined = lookup_join(
        parsed_products,
        parsed_products.groupBy("sku_base").agg(base_name, *extra_aggs),
        ["sku_base"],
    )
    return joined.withColumn("nome_produto", coalesce("nome", "base_name")).drop(
        "base_name"
    )


def _deduplicate_skus(named_products: DataFrame) -> DataFrame:
    """Keep the first record per SKU and add its rejection ``reason``, which is null for sellable records."""
    sku, name = col("sku"), col("nome_produto")
    reason = (
        when(col("tipo") == EXCLUDED_TYPE, "type_normal")
        .when(
            contains_marker(sku, DUPLICATE_MARKER)
            | contains_marker(name, DUPLICATE_MARKER),
            "duplicate_marker",
        )
        .when(contains_marker(sku, DRAFT_MARKER), "draft")
    )
    return first_per_key(named_products, ["sku"], "seq").withColumn("reason", reason)


def _select_sellable(named_products: DataFrame, *extra_columns: str) -> DataFrame:
    return (
        _deduplicate_skus(named_products)
        .filter(col("reason").isNull())
        .select(
            "seq",
            *extra_columns,
            col("id").alias("id_produto"),
            "nome_produto",
            "removido",
            col("tipo").alias("tipo_produto"),
            "cor_estampa",
            "numero_tamanho",
            first_word(col("nome_produto")).alias("categoria"),
        )
    )


def get_sellable_products(products: DataFrame) -> DataFrame:
    """Return the dimension rows without prices, including their ``seq`` and ``resource_uri``."""
    return _select_sellable(
        _with_product_names(with_sku_parts(products)), "resource_uri"
    )


def _aggregate_prices_by_uri(prices: DataFrame) -> DataFrame:
    """Return each URI's earliest price record (``first``) and first non-null value per price column (``known``)."""
    non_null_prices = struct(
        *[
            first_non_null(col(price_col), col("seq")).alias(price_col)
            for price_col in _PRICE_COLUMNS
        ]
    )
    return prices.groupBy(col("produto").alias("resource_uri")).agg(
        min_by(struct(*_PRICE_COLUMNS), "seq").alias("first"),
        non_null_prices.alias("known"),
    )


def _price_candidate(price_col: str) -> Column:
    """Return a struct of ``seq`` and the record's first non-null price, or null if it has none.

    ``seq`` is the leading field so that the minimum struct is the earliest candidate.
    """
    value = col("known")[price_col]
    return when(value.isNotNull(), struct("seq", value.alias("value")))


def _aggregate_prices_by_name(named_products: DataFrame) -> DataFrame:
    """Return each name's ``fallback`` prices: the first non-null values among products that have or inherit it.

    A base product also contributes the price candidates of unnamed products with its base code (``nameless``).
    Records excluded from the dimension contribute their prices too.
    """
    inherited_candidates = when(col("is_base"), col("nameless"))
    fallback_aggs = [
        F.min(least(_price_candidate(price_col), inherited_candidates[price_col]))[
            "value"
        ].alias(price_col)
        for price_col in _PRICE_COLUMNS
    ]
    return named_products.groupBy(col("nome").alias("nome_produto")).agg(
        struct(*fallback_aggs).alias("fallback")
    )


def build_priced_products(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the product dimension, keeping the ``seq`` of each row's source record. Each input is scanned once."""
    priced_products = materialize(
        lookup_join(
            with_sku_parts(products), _aggregate_prices_by_uri(prices), ["resource_uri"]
        )
    )
    unnamed_price_aggs = [
        F.min(when(col("nome").isNull(), _price_candidate(price_col))).alias(price_col)
        for price_col in _PRICE_COLUMNS
    ]
    named_products = materialize(
        _with_product_names(
            priced_products.drop("resource_uri"),
            struct(*unnamed_price_aggs).alias("nameless"),
        )
    )
    sellable_products = _select_sellable(
        named_products.drop("known", "nameless", "sku_base", "nome"), "first"
    )
    return lookup_join(
        sellable_products, _aggregate_prices_by_name(named_products), ["nome_produto"]
    ).select(
        *sellable_products.drop("first", "categoria").columns,
        *[
            coalesce(f"first.{price_col}", f"fallback.{price_col}").alias(
                f"preco_{price_col}"
            )
            for price_col in _PRICE_COLUMNS
        ],
        "categoria",
    )


def product_dimension(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per sellable SKU, with inherited name, colour, size, prices and category."""
    return build_priced_products(products, prices).drop("seq")


def deduplicate_by_product_id(dimension: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the earliest row per product id, so that joins to facts do not fan out."""
    rows_with_id = dimension.filter(col("id_produto").isNotNull()).select(
        "id_produto", "seq", *columns
    )
    return first_per_key(rows_with_id, ["id_produto"], "seq").drop("seq")


def get_rejected_products(products: DataFrame) -> DataFrame:
    """Return the records excluded from the dimension, each with the first rejection reason that applies."""
    deduplicated = _deduplicate_skus(_with_product_names(with_sku_parts(products)))
    rejection_reasons = deduplicated.select(
        "seq", "reason", lit(True).alias("is_first")
    )
    records = products.fillna({"sku": ""}).join(rejection_reasons, "seq", "left")
    reason = when(col("is_first"), col("reason")).otherwise("repeated_sku")
    return records.select("seq", "id", "sku", reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def find_conflicts(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Find SKUs with multiple ids, base codes with multiple names and URIs with multiple prices."""
    parsed_products = with_sku_parts(products)
    return (
        _find_ambiguous_keys("sku", parsed_products, "sku", "id")
        .unionByName(
            _find_ambiguous_keys(
                "base_name", parsed_products.filter("is_base"), "sku_base", "nome"
            )
        )
        .unionByName(
            _find_ambiguous_keys(
                "price",
                prices.filter(col("produto").isNotNull()),
                "produto",
                *_PRICE_COLUMNS,
            )
        )
    )


def _find_ambiguous_keys(
    kind: str, records: DataFrame, key: str, *values: str
) -> DataFrame:
    counts_by_key = records.groupBy(col(key).alias("conflict_key")).agg(
        count_distinct(struct(*values)).alias("value_count"),
        count("*").alias("row_count"),
        F.min("seq").alias("first_seq"),
    )
    return counts_by_key.filter(col("value_count") > 1).select(
        lit(kind).alias("kind"), "*"
    )


def find_changed_prices(prices: DataFrame, pages: DataFrame) -> DataFrame:
    """Find the prices in a later, partial extract that are new or differ from those the dimension uses."""
    extracted_prices = api.parse_endpoint_records(
        pages, api.PRICES_ENDPOINT, PRICE
    ).filter(col("produto").isNotNull())
    arrival_order = struct("page_id", "record_pos").alias("arrival")
    new_prices = last_per_key(
        extracted_prices.select(
            "produto", arrival_order, struct(*_PRICE_COLUMNS).alias("new")
        ),
        ["produto"],
        "arrival",
    )
    old_prices = _aggregate_prices_by_uri(prices).select(
        col("resource_uri").alias("produto"), col("first").alias("old")
    )
    changes = new_prices.join(old_prices, "produto", "left").filter(
        ~col("new").eqNullSafe(col("old"))
    )
    return changes.select(
        "produto",
        when(col("old").isNull(), "new").otherwise("changed").alias("outcome"),
        *[
            col(side)[price_col].alias(f"{side}_{price_col}")
            for price_col in _PRICE_COLUMNS
            for side in ("old", "new")
        ],
    )
