"""Forecast diagnostics: residuals, plot bounds, trend changepoints and backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    col,
    count,
    date_add,
    explode,
    floor,
    get,
    greatest,
    lit,
    posexplode,
    try_divide,
    when,
)

from vitrine.forecasting import model
from vitrine.forecasting.solver import DAYS_PER_YEAR
from vitrine.functions.dates import month_index
from vitrine.operators.joins import lookup_join
from vitrine.scratch import materialize

AXIS_STEP = 10_000
BACKTEST_CUTOFFS = (6, 12, 18)
BACKTEST_MIN_MONTHS = 24
CHANGEPOINT_THRESHOLD = 0.01


def add_residuals(forecast: DataFrame) -> DataFrame:
    """Add the residual of each historical month and flag values outside the prediction interval."""
    y = col("y")
    is_outside_interval = ~y.between(col("yhat_lower"), col("yhat_upper"))
    return forecast.drop("trend", "yearly").withColumns(
        {"residual": y - col("yhat"), "outside_band": is_outside_interval}
    )


def compute_plot_bounds(
    forecast: DataFrame, keys: Sequence[str], axis_step: int = AXIS_STEP
) -> DataFrame:
    """Return the date range and peak of each series, and the next multiple of ``axis_step`` above that peak."""
    bounds = forecast.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.max("y").alias("peak_actual"),
        greatest(F.max("y"), F.max("yhat")).alias("peak"),
    )
    return bounds.withColumn(
        "axis_max", (floor(col("peak") / axis_step) + 1) * float(axis_step)
    )


def find_significant_changepoints(
    models: DataFrame, keys: Sequence[str], threshold: float = CHANGEPOINT_THRESHOLD
) -> DataFrame:
    """Return significant trend changepoints, with the slope per average month before and after each one.

    A changepoint is significant if its slope change, sustained over the length of the history, would move the
    series by at least ``threshold`` times its largest absolute value. ``relative_change`` holds that ratio.
    """
    days_per_month = DAYS_PER_YEAR / 12
    changepoints = models.select(
        "*", posexplode("slope_changes").alias("earlier", "change")
    )
    slope_before = aggregate(
        F.slice("slope_changes", 1, col("earlier")),
        col("slope"),
        lambda acc, x: acc + x,
    )
    return changepoints.select(
        *keys,
        date_add("start_month", get("changepoints", "earlier").cast("int")).alias("ds"),
        (slope_before * days_per_month).alias("slope_before"),
        ((slope_before + col("change")) * days_per_month).alias("slope_after"),
        (col("change") * days_per_month).alias("slope_change"),
        try_divide(col("change") * col("span_days"), "y_scale").alias(
            "relative_change"
        ),
    ).filter(F.abs("relative_change") >= threshold)


def backtest(
    series: DataFrame,
    keys: Sequence[str],
    cutoffs: Sequence[int] = BACKTEST_CUTOFFS,
    horizon: int = model.HORIZON,
    min_months: int = BACKTEST_MIN_MONTHS,
) -> DataFrame:
    """Refit ``cutoffs`` months before the end of the data and compare the held-out months with the forecast.

    ``naive`` is the seasonal naive baseline: the value of the same month in the previous year.
    """
    monthly = materialize(
        series.dropna(subset=["ds", "y"]).withColumn("y", col("y").cast("double"))
    )
    ds = col("ds")
    cutoff = col("cutoff")
    y = col("y")
    prior_year_window = (
        Window.partitionBy(*keys).orderBy(month_index(ds)).rangeBetween(-12, -12)
    )
    folds = (
        monthly.withColumn("naive", F.max(y).over(prior_year_window))
        .withColumn("months_back", explode(lit(list(cutoffs))))
        .withColumn(
            "cutoff", add_months(monthly.agg(F.max("ds")).scalar(), -col("months_back"))
        )
    )
    fold_keys = [*keys, "cutoff"]
    models = model.fit(
        model.collect_histories(folds.filter(ds <= cutoff), fold_keys), min_months
    ).drop("history")
    holdout = folds.filter((ds > cutoff) & (ds <= add_months(cutoff, horizon)))
    return model.score(
        lookup_join(holdout, models, fold_keys, "inner", match_nulls=True)
    ).select(
        *fold_keys,
        "ds",
        "y",
        "naive",
        F.abs(y - col("naive")).alias("naive_error"),
        "yhat",
        F.abs(y - col("yhat")).alias("abs_error"),
        y.between(col("yhat_lower"), col("yhat_upper")).alias("in_band"),
    )


def summarize_backtest(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``backtest`` results per series. A ``relative_error`` below 1 beats the seasonal naive baseline."""
    comparable_error = F.sum(when(col("naive").isNotNull(), col("abs_error")))
    return results.groupBy(*keys).agg(
        count("*").alias("months_tested"),
        avg("abs_error").alias("mean_abs_error"),
        try_divide(comparable_error, F.sum("naive_error")).alias("relative_error"),
        avg(col("in_band").cast("double")).alias("coverage"),
    )
