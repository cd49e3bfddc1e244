"""Product recommendations using collaborative filtering with MinHash clustering.

Customers are never compared pairwise. As in Das et al., "Google News Personalization" (2007), MinHash assigns
each customer to a few clusters (the ``circles`` column), so the probability that two customers share a cluster
roughly follows the Jaccard similarity of their purchases. A product's score in a cluster is the fraction of
members who bought it, and its score for a customer is the maximum across their clusters. Every customer also
belongs to one global cluster, a fallback for those with uninformative purchase histories. The cost is linear in
the number of purchases, even with skew from a reseller who has bought the whole catalogue.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    min_by,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from vitrine.operators.joins import lookup_join
from vitrine.operators.picking import top_n_per_group
from vitrine.operators.running import with_row_number
from vitrine.scratch import materialize

NUM_RECOMMENDATIONS = 5
NUM_HASH_FUNCTIONS = 8

# Smoothing pseudo-count added to each cluster's size, so two buyers in a cluster of three do not dominate the ranking.
PRIOR_MEMBERS = 10


def assign_minhash_clusters(
    purchases: DataFrame, num_hash_functions: int = NUM_HASH_FUNCTIONS
) -> DataFrame:
    """Return each customer's purchased product count (``owned``) and cluster ids (``circles``).

    A cluster's id is the product with the minimum hash, which all its members bought. The global cluster's id is null.
    """
    product_id = col("id_produto")
    minhash_products = [
        min_by(
            product_id, when(product_id.isNotNull(), xxhash64(product_id, lit(seed)))
        )
        for seed in range(num_hash_functions)
    ]
    cluster_ids = array_distinct(array(*minhash_products, lit(None)))
    return purchases.groupBy("id_cliente").agg(
        count(product_id).alias("owned"), cluster_ids.alias("circles")
    )


def _rank_cluster_products(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each cluster's products by descending buyer count, as ``position``.

    A single buyer is insufficient support, so such products are dropped except in the global cluster.
    """
    cluster_id = explode("circles").alias("circle")
    cluster_purchases = lookup_join(
        purchases.dropna(), customers, ["id_cliente"], "inner"
    ).select(cluster_id, "id_produto")
    buyer_counts = cluster_purchases.groupBy("circle", "id_produto").agg(
        count("*").alias("buyers")
    )
    supported = materialize(
        buyer_counts.filter((col("buyers") > 1) | col("circle").isNull())
    )
    return with_row_number(supported, [desc("buyers"), "id_produto"], ["circle"])


def _rank_bucket(position: Column) -> Column:
    """Bucket positions as 1-15, 16-31, 32-63 and so on, turning the ``position <= depth`` join into an equi-join."""
    return length(F.bin(shiftright(position, 3)))


def recommend(facts: DataFrame, top_n: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return the ``top_n`` highest-scoring products that each customer has not bought.

    ``because_of`` is the purchased product that identifies the recommending cluster, or null for an overall best
    seller. The ranking is exact without scoring every product: for a customer who has bought n products, the best
    new ones are always among the first n + ``top_n`` of each cluster.
    """
    keys = ["id_cliente", "id_produto"]
    purchases = materialize(
        facts.filter(col("id_cliente").isNotNull()).select(*keys).distinct()
    )
    customers = materialize(assign_minhash_clusters(purchases))
    depth = (col("owned") + top_n).alias("depth")
    members = customers.select("id_cliente", depth, explode("circles").alias("circle"))
    cluster_sizes = members.groupBy("circle").agg(count("*").alias("members"))

    scored_products = lookup_join(
        _rank_cluster_products(purchases, customers),
        cluster_sizes,
        ["circle"],
        "inner",
        match_nulls=True,
    ).withColumns(
        {
            "score": col("buyers") / (col("members") + PRIOR_MEMBERS),
            "tier": _rank_bucket(col("position")),
        }
    )
    member_buckets = members.withColumn(
        "tier", explode(sequence(lit(1), _rank_bucket(col("depth"))))
    )
    joined = lookup_join(
        member_buckets, scored_products, ["circle", "tier"], "inner", match_nulls=True
    )
    unpurchased = joined.filter(col("position") <= col("depth")).join(
        purchases, keys, "left_anti"
    )

    best_cluster = F.max(struct("score", col("circle").alias("because_of"))).alias(
        "reason"
    )
    candidates = unpurchased.groupBy(*keys).agg(best_cluster).select(*keys, "reason.*")
    recommendations = top_n_per_group(
        candidates, ["id_cliente"], [desc("score"), asc("id_produto")], top_n
    )
    return recommendations.select(
        "id_cliente", "place", "id_produto", "score", "because_of"
    )
