"""Tests for the ML models: holdout accuracy, determinism and degenerate training data."""

import random
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct, when

from tests.support import (
    assert_same_rows,
    document,
    connect_duckdb,
    create_df,
    raw,
    collect_sorted_rows,
)
from vitrine.analytics.customers import buying_profiles
from vitrine.learning import prices
from vitrine.learning.cancellations import score_cancellation_risk
from vitrine.learning.recommendations import (
    PRIOR_MEMBERS,
    assign_minhash_clusters,
    recommend,
)
from vitrine.learning.segments import RFM_COLUMNS, segment_customers
from vitrine.market.listings import price_fact
from vitrine.plans.competitors import competitor_price_estimate
from vitrine.plans.customers import customer_segments, order_cancellation_risk
from vitrine.sources.raw import read_table

BUYING_PROFILES_SQL = """
    SELECT id_cliente, max(max(day)) OVER () - max(day), count(*), sum(coalesce(subtotal, 0))
    FROM (SELECT id_cliente, max(data_pedido)::DATE AS day, max(valor_subtotal_pedido) AS subtotal
          FROM order_facts
          WHERE id_cliente IS NOT NULL AND id_pedido IS NOT NULL AND data_pedido IS NOT NULL
          GROUP BY id_cliente, id_pedido)
    GROUP BY id_cliente
"""


def test_segments_have_correct_rfm_features_and_form_compact_clusters(spark, data_dir):
    segments_df = customer_segments(spark, data_dir)
    assert_same_rows(
        segments_df.drop("segment").collect(),
        connect_duckdb(data_dir).sql(BUYING_PROFILES_SQL).fetchall(),
    )

    segments_pdf = segments_df.toPandas()
    log_rfm = np.log1p(
        segments_pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0)
    ).to_numpy()
    features = (log_rfm - log_rfm.mean(axis=0)) / log_rfm.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_segments_do_not_depend_on_partitioning(spark, regular_dir):
    profiles_df = buying_profiles(read_table(spark, regular_dir, "order_facts"))
    assert collect_sorted_rows(segment_customers(profiles_df)) == collect_sorted_rows(
        segment_customers(profiles_df.repartition(5))
    )


def test_identical_customers_share_one_segment(spark):
    schema = "id_cliente int, recency_days int, order_count int, spend int"
    profiles_df = create_df(spark, schema, [(1, 0, 1, -5), (2, 0, 1, 0)])
    assert collect_sorted_rows(segment_customers(profiles_df), "segment") == [
        (0,),
        (0,),
    ]


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, regular_dir):
    scored_pdf = order_cancellation_risk(spark, regular_dir).toPandas()
    n_pos = scored_pdf.cancelled.sum()
    n_neg = (~scored_pdf.cancelled).sum()
    roc_auc = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert (
        len(scored_pdf) >= 500
        and scored_pdf.numero.is_unique
        and scored_pdf.risk.between(0, 1).all()
    )
    assert (
        roc_auc >= 0.65
        and abs(scored_pdf.risk.mean() - scored_pdf.cancelled.mean()) <= 0.07
    )


def test_cancellation_risk_has_no_label_leakage(spark, data_dir):
    orders_df = read_table(spark, data_dir, "order_docs")
    risks = collect_sorted_rows(score_cancellation_risk(orders_df), "numero", "risk")
    is_scored = col("numero").isin([numero for numero, _ in risks])
    relabelled_status = when(
        is_scored, struct(lit("Cancelado").alias("nome"))
    ).otherwise(col("situacao"))
    relabelled_df = orders_df.withColumn("situacao", relabelled_status).repartition(3)
    assert (
        risks
        and collect_sorted_rows(
            score_cancellation_risk(relabelled_df), "numero", "risk"
        )
        == risks
    )


def test_last_twelve_months_are_scored_without_cancellations_in_training_data(spark):
    timestamps = [
        datetime(2023, 5, 31),
        datetime(2023, 6, 1),
        datetime(2024, 5, 1),
        None,
    ]
    orders_df = raw(
        spark,
        "order_docs",
        [document(n, data_criacao=ts) for n, ts in enumerate(timestamps)],
    )
    assert collect_sorted_rows(score_cancellation_risk(orders_df)) == [
        (1, False, 1 / 3),
        (2, False, 1 / 3),
    ]


def test_price_model_beats_median_baseline_on_holdout(spark, regular_dir):
    features_df = prices.build_listing_features(
        price_fact(read_table(spark, regular_dir, "competitor_listings"))
    )
    metrics = prices.evaluate_holdout(features_df)
    assert (
        metrics.listings > 300 and metrics.model_error <= 0.7 * metrics.baseline_error
    )


def test_every_listing_price_is_estimated_from_title_and_color_only(spark, data_dir):
    fact_df = price_fact(read_table(spark, data_dir, "competitor_listings"))
    estimates_df = competitor_price_estimate(spark, data_dir)
    assert collect_sorted_rows(estimates_df) == collect_sorted_rows(
        prices.impute_prices(prices.build_listing_features(fact_df.repartition(3)))
    )

    listings_pdf = estimates_df.join(
        fact_df.select("line_no", "title", "color"), "line_no"
    ).toPandas()
    price = listings_pdf.price_brl.astype(float)
    assert (
        len(listings_pdf) == fact_df.count()
        and (listings_pdf.estimated_price > 0).all()
    )
    assert (
        listings_pdf.groupby(["title", "color"], dropna=False).estimated_price.nunique()
        == 1
    ).all()
    assert (listings_pdf.is_estimate == ~(price > 0)).all()
    assert (
        listings_pdf.filled_price
        == price.where(price > 0, listings_pdf.estimated_price)
    ).all()


@pytest.mark.parametrize(
    ("cells", "estimate"), [(["R$ 0", None], None), (["R$ 12,34", None], 12.34)]
)
def test_impute_prices_with_little_or_no_training_data(spark, cells, estimate):
    features_df = prices.build_listing_features(
        price_fact(raw(spark, "competitor_listings", [{"price_brl": c} for c in cells]))
    )
    assert (
        collect_sorted_rows(prices.impute_prices(features_df), "estimated_price")
        == [(estimate,)] * 2
    )


def test_recommendations_recall_held_out_purchase_from_same_product_group(spark):
    rng = random.Random(0)
    # Ten groups of eight products each. A popularity baseline would have a hit rate of about 1 in 15.
    product_groups = [range(start, start + 8) for start in range(0, 80, 8)]
    baskets = {
        customer: rng.sample(group, 4)
        for customer, group in enumerate(product_groups * 40)
    }
    train_rows = [
        {"id_cliente": customer, "id_produto": p}
        for customer, products in baskets.items()
        for p in products[1:]
    ]
    recommended = set(
        collect_sorted_rows(
            recommend(raw(spark, "order_facts", train_rows)), "id_cliente", "id_produto"
        )
    )
    assert len(recommended) == 400 * 5
    assert not recommended & {
        (row["id_cliente"], row["id_produto"]) for row in train_rows
    }
    assert (
        np.mean(
            [
                (customer, products[0]) in recommended
                for customer, products in baskets.items()
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_recommendations_match_brute_force_scoring(spark, many_tasks, request, tables):
    facts_df = read_table(spark, request.getfixturevalue(tables), "order_facts")
    purchases_df = (
        facts_df.select("id_cliente", "id_produto")
        .dropna(subset="id_cliente")
        .distinct()
    )
    clusters = {
        row.id_cliente: row.circles
        for row in assign_minhash_clusters(purchases_df).collect()
    }
    purchased = set(collect_sorted_rows(purchases_df.dropna()))
    cluster_sizes = Counter(
        cluster
        for customer_clusters in clusters.values()
        for cluster in customer_clusters
    )
    buyer_counts = Counter(
        (cluster, product)
        for customer, product in purchased
        for cluster in clusters[customer]
    )

    def score(customer, product) -> float:
        eligible = [
            cluster
            for cluster in clusters[customer]
            if cluster is None or buyer_counts[cluster, product] > 1
        ]
        return max(
            buyer_counts[cluster, product] / (cluster_sizes[cluster] + PRIOR_MEMBERS)
            for cluster in eligible
        )

    expected = []
    for customer in clusters:
        ranked = sorted(
            (-score(customer, p), p)
            for p in {p for _, p in purchased}
            if (customer, p) not in purchased
        )
        expected += [
            (customer, rank, p, -neg_score)
            for rank, (neg_score, p) in enumerate(ranked[:5], start=1)
        ]
    recommended = recommend(facts_df).collect()
    assert_same_rows([row[:4] for row in recommended], expected)
    assert all(
        row.because_of is None or (row.id_cliente, row.because_of) in purchased
        for row in recommended
    )
