"""Estimate a competitor's prices from the title and colour of a listing."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    percentile_approx,
    when,
    xxhash64,
)

from vitrine.functions.text import first_word, word_set
from vitrine.learning.training import SEED, repartition_deterministically

HOLDOUT_FRACTION = 0.2

_NUM_HASH_FEATURES = 1 << 16
_RIDGE_REG_PARAM = 0.5


@dataclass(frozen=True)
class HoldoutMetrics:
    """Median absolute error in BRL for the model and for a baseline that predicts the median training price."""

    listings: int
    model_error: float | None
    baseline_error: float | None


def _has_price() -> Column:
    return coalesce(col("price_brl") > 0, lit(False))


def build_listing_features(prices: DataFrame) -> DataFrame:
    """Return ``line_no``, ``price_brl`` and the hashed category, colour and title words of each listing."""
    tags = array(
        concat_ws(":", lit("category"), lower(first_word(col("title")))),
        concat_ws(":", lit("colour"), lower("color")),
    )
    terms = concat(tags, coalesce(word_set(col("title")), array()))
    hasher = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    return hasher.transform(
        prices.select("line_no", "price_brl", terms.alias("terms"))
    ).drop("terms")


def _fit_predict(train_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Fit a ridge regression on log price, so each term has a multiplicative effect, and score ``listings``."""
    examples = train_df.filter(_has_price()).select(
        "line_no", "features", log("price_brl").alias("label")
    )
    train_count, min_label, max_label = examples.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        predictions = listings.withColumn("prediction", lit(min_label).cast("double"))
    else:
        estimator = LinearRegression(
            regParam=_RIDGE_REG_PARAM / train_count,
            standardization=False,
            solver="l-bfgs",
            maxIter=30,
        )
        predictions = estimator.fit(
            repartition_deterministically(examples, "line_no", train_count)
        ).transform(listings)
    clipped_prediction = least(greatest("prediction", lit(min_label)), lit(max_label))
    return predictions.withColumn(
        "estimated_price", F.round(exp(clipped_prediction), 6)
    )


def impute_prices(listings: DataFrame) -> DataFrame:
    """Estimate a price for every row from ``build_listing_features``, and impute null or non-positive prices."""
    filled_price = when(_has_price(), col("price_brl").cast("double")).otherwise(
        col("estimated_price")
    )
    return _fit_predict(listings, listings).select(
        "line_no",
        "price_brl",
        (~_has_price()).alias("is_estimate"),
        "estimated_price",
        filled_price.alias("filled_price"),
    )


def evaluate_holdout(
    listings: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION
) -> HoldoutMetrics:
    """Split the priced rows from ``build_listing_features`` by hash, train, and evaluate on the holdout set."""
    is_holdout = xxhash64("line_no", lit(SEED)) / 2.0**64 + 0.5 < holdout_fraction
    priced = listings.filter(_has_price())
    train_df = priced.filter(~is_holdout)
    price = col("price_brl").cast("double")
    estimates = (
        col("estimated_price"),
        train_df.agg(percentile_approx(price, 0.5)).scalar(),
    )
    errors = _fit_predict(train_df, priced.filter(is_holdout)).select(
        *[F.abs(price - estimate) for estimate in estimates]
    )
    medians = [percentile_approx(name, 0.5) for name in ("model", "baseline")]
    return HoldoutMetrics(
        *errors.toDF("model", "baseline").agg(count("*"), *medians).first()
    )
