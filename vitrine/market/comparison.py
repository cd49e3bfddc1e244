"""Comparisons between the shop and its competitors: order values, price levels and product matches."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from vitrine.functions.dates import month_start
from vitrine.functions.numbers import zero_if_null, safe_divide
from vitrine.functions.text import word_set
from vitrine.market.listings import categorize_prices
from vitrine.operators.joins import lookup_join, force_shuffle_join
from vitrine.operators.picking import first_per_key
from vitrine.operators.running import compute_exact_medians
from vitrine.operators.similarity import find_best_matches
from vitrine.scratch import materialize

MATCH_THRESHOLD = Fraction(3, 5)


def compare_monthly_orders(
    shop_orders: DataFrame, market_orders: DataFrame
) -> DataFrame:
    """Compare shop and marketplace order counts and mean order values for each month in which either has an order."""
    orders = shop_orders.select(
        "data_pedido", col("subtotal").alias("value"), lit("shop").alias("side")
    ).union(market_orders.select("data_pedido", "valor_total", lit("market")))
    side_filters = {side: col("side") == side for side in ("shop", "market")}
    side_values = {
        side: when(is_side, col("value")) for side, is_side in side_filters.items()
    }
    monthly_stats = (
        orders.filter(col("data_pedido").isNotNull())
        .groupBy(month_start(col("data_pedido")).alias("ds"))
        .agg(
            *[
                count_if(is_side).alias(f"{side}_orders")
                for side, is_side in side_filters.items()
            ],
            *[
                safe_divide(F.sum(value), count(value)).alias(f"{side}_mean")
                for side, value in side_values.items()
            ],
        )
    )
    return monthly_stats.withColumn(
        "mean_ratio", safe_divide(col("shop_mean"), col("market_mean"))
    )


def compute_price_gap(
    product_dim: DataFrame, competitor_prices: DataFrame
) -> DataFrame:
    """Compute exact shop and competitor median prices per category, and count listings below the shop's median."""
    shop_prices = product_dim.select(
        lower("categoria").alias("categoria"),
        coalesce("preco_promocional", "preco_cheio").alias("price"),
    ).filter(col("price") > 0)
    prices = shop_prices.withColumn("is_shop", lit(True)).unionByName(
        categorize_prices(competitor_prices).withColumn("is_shop", lit(False))
    )
    histogram = materialize(
        prices.dropna()
        .groupBy("categoria", "is_shop", "price")
        .agg(count("*").alias("listings"))
    )

    side_filters = {"shop": col("is_shop"), "competitor": ~col("is_shop")}
    medians = materialize(
        compute_exact_medians(histogram, ["categoria", "is_shop"], "price", "listings")
        .groupBy("categoria")
        .agg(
            *[
                zero_if_null(F.max(when(is_side, col("count")))).alias(f"{side}_count")
                for side, is_side in side_filters.items()
            ],
            *[
                F.max(when(is_side, col("median"))).alias(f"{side}_median")
                for side, is_side in side_filters.items()
            ],
        )
    )

    competitor_histogram = lookup_join(
        histogram.filter(side_filters["competitor"]), medians, ["categoria"], "inner"
    )
    below_median = competitor_histogram.filter(col("price") < col("shop_median"))
    cheaper_counts = below_median.groupBy("categoria").agg(
        F.sum("listings").alias("cheaper")
    )
    return medians.join(cheaper_counts, "categoria", "left").select(
        *medians.columns,
        safe_divide(col("shop_median"), col("competitor_median")).alias("price_ratio"),
        when(col("shop_median").isNotNull(), zero_if_null(col("cheaper"))).alias(
            "cheaper_listings"
        ),
    )


def match_products(
    products: DataFrame,
    competitor_prices: DataFrame,
    threshold: Fraction = MATCH_THRESHOLD,
) -> DataFrame:
    """Match each product name to the listing whose title has the highest word-set similarity."""
    names = products.select(col("nome").alias("id")).dropna().distinct()
    probes = names.withColumn("words", word_set(col("id")))
    # Deduplicate listings by word set before matching, since only the first of each can be the best match.
    tokenized = competitor_prices.select(
        "line_no", "title", "price_brl", word_set(col("title")).alias("words")
    )
    listings = materialize(first_per_key(tokenized, ["words"], "line_no"))
    matches = find_best_matches(
        probes, listings.select(col("line_no").alias("id"), "words"), threshold
    )
    best_matches = matches.withColumnsRenamed({"probe": "nome", "target": "line_no"})
    return best_matches.join(force_shuffle_join(listings), "line_no").select(
        "nome", "line_no", "title", "price_brl", "similarity"
    )
