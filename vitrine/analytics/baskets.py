"""Market basket analysis: product pairs and frequent category itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    count_distinct,
    lower,
    sort_array,
)

from vitrine.analytics.facts import category
from vitrine.operators.joins import broadcast_if_small, lookup_join
from vitrine.operators.pairs import find_frequent_pairs
from vitrine.scratch import materialize

MIN_SUPPORT = Fraction(5, 1000)
MIN_ORDERS = 2


def _basket_items(facts: DataFrame, item_col: Column) -> DataFrame:
    """Materialize the distinct, non-null (``basket``, ``item``) pairs, where ``basket`` is the order ID."""
    return materialize(
        facts.select(col("id_pedido").alias("basket"), item_col.alias("item"))
        .dropna()
        .distinct()
    )


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.agg(count_distinct("basket")).first()[0]


def find_product_pairs(facts: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    basket_items = _basket_items(facts, col("id_produto"))
    order_count = float(_count_baskets(basket_items))
    return find_frequent_pairs(basket_items).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        (order_count * col("shared") / col("baskets_a") / col("baskets_b")).alias(
            "lift"
        ),
    )


def find_frequent_category_sets(
    facts: DataFrame, min_support: Fraction = MIN_SUPPORT, min_orders: int = MIN_ORDERS
) -> DataFrame:
    """Return category itemsets that meet both the ``min_support`` and ``min_orders`` thresholds."""
    basket_items = _basket_items(facts, lower(category()))
    order_count = _count_baskets(basket_items)
    min_count = max(math.ceil(min_support * order_count), min_orders)

    # Prune infrequent categories: they cannot be in a frequent itemset, and dropping them bounds the basket size.
    frequent_categories = materialize(
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    pruned_items = lookup_join(
        basket_items, broadcast_if_small(frequent_categories), ["item"], "left_semi"
    )
    baskets = materialize(
        pruned_items.groupBy("basket").agg(collect_list("item").alias("items"))
    )
    # FPGrowth rounds the support up to a count. Subtract 0.5 so floating-point error cannot push it above min_count.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), " ").alias("categories"),
        array_size("items").alias("set_size"),
        col("freq").alias("order_count"),
        (col("freq") / order_count).alias("support"),
    )
