"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in large baskets.

Self-joining a basket of n items costs O(n^2), although very few pairs in a huge basket occur twice.
Following Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms" (1985), each basket-item membership
is expanded from its cheaper side. A *light* membership is joined to the other items in its basket. A *heavy*
membership, whose basket is large and has more items than the item has baskets, is joined to the other baskets
containing its item. Heavy memberships are paired only where two baskets overlap, and every such pair belongs
to the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from vitrine.operators.joins import lookup_join, salted_join
from vitrine.scratch import materialize

MAX_SMALL_BASKET_SIZE = 64

_ANCHORS_PER_SALT = 64
_PAIR_COLUMNS = ["anchor", "partner"]


def find_frequent_pairs(
    memberships_df: DataFrame, max_small_basket_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return every pair of items that co-occurs in at least two baskets.

    ``memberships_df`` must hold distinct, non-null ``basket`` and ``item`` rows and is read several times. Returns
    ``item_a`` < ``item_b``, ``shared``, ``baskets_a`` and ``baskets_b``. ``max_small_basket_size`` only tunes the
    query plan and does not affect the result.
    """
    weighted_df = materialize(
        _weight_memberships(memberships_df, max_small_basket_size)
    )
    pair_counts_df = _count_light_pairs(weighted_df)
    heavy_df = weighted_df.filter("heavy").drop("heavy")
    if not heavy_df.isEmpty():
        pair_counts_df = _add_heavy_basket_counts(materialize(pair_counts_df), heavy_df)

    is_anchor_first = col("anchor.id") < col("partner.id")
    item_a = when(is_anchor_first, col("anchor")).otherwise(col("partner"))
    item_b = when(is_anchor_first, col("partner")).otherwise(col("anchor"))
    return pair_counts_df.filter(col("shared") >= 2).select(
        item_a["id"].alias("item_a"),
        item_b["id"].alias("item_b"),
        "shared",
        item_a["baskets"].alias("baskets_a"),
        item_b["baskets"].alias("baskets_b"),
    )


def _weight_memberships(
    memberships_df: DataFrame, max_small_basket_size: int
) -> DataFrame:
    """Keep the memberships that can form a frequent pair and flag the ``heavy`` ones.

    ``item`` becomes a struct that sorts by item frequency.
    """
    item_counts_df = (
        memberships_df.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= 2)
    )
    basket_sizes_df = (
        memberships_df.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") >= 2)
    )
    enriched_df = lookup_join(
        lookup_join(memberships_df, basket_sizes_df, ["basket"], "inner"),
        item_counts_df,
        ["item"],
        "inner",
    )
    return enriched_df.select(
        "basket",
        "size",
        struct("baskets", col("item").alias("id")).alias("item"),
        (col("size") > greatest("baskets", lit(max_small_basket_size))).alias("heavy"),
    )


def _count_light_pairs(weighted_df: DataFrame) -> DataFrame:
    """Count each pair in the baskets where its more frequent item, the anchor, is not heavy."""
    anchors_df = weighted_df.filter(~col("heavy")).select(
        "basket", col("item").alias("anchor")
    )
    partners_df = weighted_df.select("basket", col("item").alias("partner"))
    pairs_df = salted_join(
        anchors_df, partners_df, "basket", spread_by="anchor"
    ).filter(col("partner") < col("anchor"))
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(count("*").alias("shared"))


def _add_heavy_basket_counts(
    light_counts_df: DataFrame, heavy_df: DataFrame
) -> DataFrame:
    """Add the counts from baskets where the anchor, and therefore also the less frequent partner, is heavy."""
    anchors_df, partners_df = (
        heavy_df.select("basket", col("item").alias(role)) for role in _PAIR_COLUMNS
    )
    light_candidates_df = lookup_join(
        light_counts_df.select(*_PAIR_COLUMNS), anchors_df, ["anchor"], "left_semi"
    )
    candidates_df = light_candidates_df.unionByName(
        _find_heavy_pair_candidates(heavy_df)
    ).distinct()
    partner_baskets_df = lookup_join(candidates_df, partners_df, ["partner"], "inner")
    shared_baskets_df = partner_baskets_df.join(
        anchors_df, ["basket", "anchor"], "left_semi"
    )
    partial_counts_df = light_counts_df.unionByName(
        shared_baskets_df.select(*_PAIR_COLUMNS, lit(1).alias("shared"))
    )
    return partial_counts_df.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared")
    )


def _find_heavy_pair_candidates(heavy_df: DataFrame) -> DataFrame:
    """Return a superset of the pairs that are heavy in two baskets. Large overlaps are salted across tasks."""
    other_baskets_df = heavy_df.select(col("basket").alias("other"), "item")
    overlaps_df = heavy_df.join(other_baskets_df, "item").filter(
        col("basket") < col("other")
    )
    # A basket with many near-duplicates would yield the same pairs for each, so pool its overlaps into one group.
    should_pool = F.sum(col("count") ** 2) > col("size") ** 2
    num_salts = ceil(
        when(should_pool, col("size")).otherwise(F.max("count")) / _ANCHORS_PER_SALT
    )
    overlap_sizes_df = overlaps_df.groupBy("basket", "size", "other").count()
    salt_plan_df = overlap_sizes_df.groupBy("basket", "size").agg(
        should_pool.alias("pooled"), num_salts.alias("salts")
    )

    group_key = struct(
        "basket", when(~col("pooled"), col("other")).alias("other")
    ).alias("group")
    groups_df = (
        lookup_join(overlaps_df, salt_plan_df, ["basket", "size"], "inner")
        .select(group_key, "item", "salts")
        .distinct()
    )
    anchors_df = groups_df.select(
        "group",
        pmod(xxhash64("item"), "salts").alias("salt"),
        col("item").alias("anchor"),
    )
    exploded_salts = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    partners_df = groups_df.select(
        "group", exploded_salts, col("item").alias("partner")
    )
    return (
        anchors_df.join(partners_df, ["group", "salt"])
        .filter(col("partner") < col("anchor"))
        .select(*_PAIR_COLUMNS)
    )
