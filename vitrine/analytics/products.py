"""Product analytics: sales rankings, variant mix and idle products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    broadcast,
    col,
    count_if,
    date_diff,
    desc,
    lit,
    struct,
    when,
)

from vitrine.analytics.facts import order_month
from vitrine.functions.numbers import safe_divide
from vitrine.operators.joins import lookup_join
from vitrine.operators.picking import top_n_per_group, top_n_rows
from vitrine.operators.running import with_running_totals
from vitrine.schemas import QUANTITY_TOTAL
from vitrine.scratch import materialize
from vitrine.shop.catalogue import deduplicate_by_product_id

TOP_N = 5
IDLE_DAYS = 180


def aggregate_units_sold(facts: DataFrame, *group_keys: str) -> DataFrame:
    """Sum units per product and any extra ``group_keys``, keeping the lexicographically greatest product name."""
    # max() on a string column cannot use hash aggregation. Pre-aggregate by name to avoid sorting the fact table.
    units_by_name = facts.groupBy(*group_keys, "id_produto", "nome_produto").agg(
        F.sum("qtd_produto").alias("units")
    )
    return units_by_name.groupBy(*group_keys, "id_produto").agg(
        F.max("nome_produto").alias("nome_produto"),
        F.sum("units").cast(QUANTITY_TOTAL).alias("total_vendido"),
    )


def best_sellers(facts: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top ``count`` products by units sold. Null totals rank first, and ties go to the lower ID."""
    return top_n_rows(
        aggregate_units_sold(facts), [-col("total_vendido"), col("id_produto")], count
    )


def rank_products_by_sales(facts: DataFrame) -> DataFrame:
    """Return units sold per product, with rank and cumulative share for products with a positive total."""
    total_units = col("total_vendido")
    has_sales = total_units > 0
    measures = {"place": lit(1), "units": when(has_sales, total_units).otherwise(0)}
    ranked = with_running_totals(
        aggregate_units_sold(facts),
        [total_units.desc_nulls_last(), "id_produto"],
        measures,
    )
    return ranked.select(
        "id_produto",
        "nome_produto",
        "total_vendido",
        when(has_sales, col("place")).alias("place"),
        when(has_sales, safe_divide(col("units"), col("units_all"))).alias(
            "cumulative_share"
        ),
    )


def best_sellers_by_month(facts: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return each month's top ``count`` products with their previous-month rank, even if outside the top ``count``.

    To avoid ranking a full month, the previous rank is computed by counting the products that sort at or before it.
    """
    sales = facts.dropna(
        subset=["data_pedido", "id_produto", "qtd_produto"]
    ).withColumn("ds", order_month())
    keys = ["ds", "id_produto"]
    monthly_totals = materialize(
        sales.groupBy(*keys).agg(F.sum("qtd_produto").alias("total_vendido"))
    )
    top_products = materialize(
        top_n_per_group(monthly_totals, ["ds"], _sales_rank_order(), count)
    )

    # Safe to broadcast: each broadcast DataFrame has at most ``count`` rows per calendar month.
    top_product_sales = sales.join(broadcast(top_products), keys, "left_semi")
    product_names = top_product_sales.groupBy(*keys).agg(
        F.max("nome_produto").alias("nome_produto")
    )
    sort_key = struct(-col("total_vendido"), "id_produto").alias("standing")
    previous_month = monthly_totals.select(
        add_months("ds", 1).alias("ds"), "id_produto", sort_key
    )
    top_products_previous_month = previous_month.join(
        broadcast(top_products), keys, "left_semi"
    )
    comparison_pairs = previous_month.select("ds", col("standing").alias("rival")).join(
        broadcast(top_products_previous_month), "ds"
    )
    previous_ranks = comparison_pairs.groupBy(*keys).agg(
        count_if(col("rival") <= col("standing")).alias("previous_place")
    )
    enriched = top_products.join(product_names, keys).join(previous_ranks, keys, "left")
    return enriched.select(
        "ds", "place", "id_produto", "nome_produto", "total_vendido", "previous_place"
    )


def _sales_rank_order() -> list[Column]:
    return [desc("total_vendido"), asc("id_produto")]


def best_sellers_by_category(
    totals: DataFrame, categories: DataFrame, count: int = TOP_N
) -> DataFrame:
    """Return the top ``count`` products per category by ``total_vendido``. Unmatched products get a null category."""
    return rank_within_category(lookup_join(totals, categories, ["id_produto"]), count)


def rank_within_category(totals: DataFrame, count: int = TOP_N) -> DataFrame:
    """Return the top ``count`` products per category from totals that already have a ``categoria`` column."""
    top_products = top_n_per_group(totals, ["categoria"], _sales_rank_order(), count)
    return top_products.select("categoria", "place", "id_produto", "total_vendido")


def product_units(facts: DataFrame) -> DataFrame:
    """Sum units per product as ``total_vendido``, skipping null IDs and quantities. Supports streaming DataFrames."""
    sales = facts.dropna(subset=["id_produto", "qtd_produto"])
    return sales.groupBy("id_produto").agg(F.sum("qtd_produto").alias("total_vendido"))


def variant_mix(facts: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute units sold per category, size and colour, and each variant's share of its category."""
    variant_columns = ("categoria", "numero_tamanho", "cor_estampa")
    product_sales = product_units(facts).join(
        deduplicate_by_product_id(catalogue, *variant_columns), "id_produto"
    )
    variant_totals = materialize(
        product_sales.groupBy(*variant_columns).agg(
            F.sum("total_vendido").cast(QUANTITY_TOTAL).alias("units"),
            F.count("*").alias("product_count"),
        )
    )
    category_totals = variant_totals.groupBy("categoria").agg(
        F.sum("units").alias("category_units")
    )
    joined = lookup_join(
        variant_totals, category_totals, ["categoria"], match_nulls=True
    )
    return joined.select(
        *variant_totals.columns,
        safe_divide(col("units"), col("category_units")).alias("category_share")
    )


def find_idle_products(
    facts: DataFrame, catalogue: DataFrame, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Return active products that never sold, or last sold at least ``idle_days`` before the latest sale overall."""
    sales = facts.filter(col("qtd_produto") > 0)
    max_sale_date = F.max("data_pedido").cast("date")
    last_sales = sales.groupBy("id_produto").agg(max_sale_date.alias("last_sale"))
    products = deduplicate_by_product_id(
        catalogue, "nome_produto", "categoria", "preco_cheio", "removido"
    )
    active_products = products.filter(~col("removido").eqNullSafe(True)).drop(
        "removido"
    )
    as_of_date = sales.agg(max_sale_date).scalar()
    with_idle_days = active_products.join(last_sales, "id_produto", "left").withColumn(
        "idle_days", date_diff(as_of_date, "last_sale")
    )
    return with_idle_days.filter(
        col("last_sale").isNull() | (col("idle_days") >= idle_days)
    )
