"""Predict order cancellation risk from features available when the order is placed."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    log1p,
)

from vitrine.functions.dates import month_index
from vitrine.functions.numbers import list_length
from vitrine.learning.training import repartition_deterministically
from vitrine.scratch import materialize
from vitrine.shop.orders import latest_documents

CANCELLED = "Cancelado"
SCORED_MONTHS = 12

_NUM_HASH_FEATURES = 1 << 13


def _log_amount(amount: Column) -> Column:
    return log1p(greatest(amount.cast("double"), lit(0.0)))


def _feature_columns() -> dict[str, Column]:
    """Return the feature expressions by name.

    String features are hashed as categorical values. The hasher skips nulls, so they never cause an order to be dropped.
    """
    order_value = coalesce("valor_subtotal", "valor_total")
    return {
        "method": coalesce(get("pagamentos.forma_pagamento.nome", 0), lit("")),
        "payments": least(list_length(col("pagamentos")), lit(2)).cast("string"),
        "items": least(list_length(col("itens")), lit(8)).cast("string"),
        "state": col("endereco_entrega.estado"),
        "value": _log_amount(order_value),
        "value_known": order_value.isNotNull(),
        "discounted": col("valor_desconto") > 0,
        "pays_freight": col("valor_envio") > 0,
    }


def score_cancellation_risk(
    documents: DataFrame, scored_months: int = SCORED_MONTHS
) -> DataFrame:
    """Score orders from the last ``scored_months`` with a logistic regression trained on all earlier orders."""
    features = _feature_columns()
    latest = latest_documents(
        documents,
        month_index(col("data_criacao")).alias("month"),
        col("situacao.nome").eqNullSafe(CANCELLED).alias("cancelled"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    orders = materialize(latest.filter(col("month").isNotNull()))
    is_recent = (
        col("month") > lit(orders.agg(F.max("month")).first()[0]) - scored_months
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    train_df = orders.filter(~is_recent)
    scoring_df = orders.filter(is_recent)

    train_count, cancelled_count = train_df.agg(
        count("*"), count_if("cancelled")
    ).first()
    if cancelled_count in (0, train_count):
        # Feature weights cannot be learned from a single class, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "numero",
            "cancelled",
            lit((cancelled_count + 1) / (train_count + 2)).alias("risk"),
        )

    examples = hasher.transform(train_df).select(
        "numero", "features", col("cancelled").cast("double").alias("label")
    )
    estimator = LogisticRegression(
        regParam=5 / train_count, standardization=False, maxIter=40, tol=1e-5
    )
    predictions = estimator.fit(
        repartition_deterministically(examples, "numero", train_count)
    ).transform(hasher.transform(scoring_df))
    return predictions.select(
        "numero",
        "cancelled",
        F.round(vector_to_array("probability")[1], 9).alias("risk"),
    )
