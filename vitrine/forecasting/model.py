"""Model fitting, forecast calendars and scoring.

A *series* table has key columns, ``ds`` (a month start) and ``y``. Facts are aggregated by month before a
series is collected into an array, so its size is bounded by the number of months, not the number of fact rows.
Fitting runs in parallel across series; scoring uses only column expressions on the model table.
"""

import math
from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_except,
    array_size,
    col,
    collect_list,
    concat,
    cos,
    date_diff,
    element_at,
    explode,
    get,
    greatest,
    inline,
    last_day,
    lit,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from vitrine.forecasting.solver import (
    COEFFICIENTS_SCHEMA,
    DAYS_PER_YEAR,
    ModelSettings,
    fit_batches,
)
from vitrine.functions.dates import month_range
from vitrine.operators.columns import with_column_evaluated_once

HORIZON = 6
INTERVAL_WIDTH = 0.8

MONTH_START = "month_start"
MONTH_END = "month_end"

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")


def collect_histories(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series, with its non-null (ds, y) points sorted by date in ``history``."""
    point = struct("ds", col("y").cast("double").alias("y"))
    non_null_df = series.dropna(subset=["ds", "y"])
    histories = non_null_df.groupBy(*keys).agg(
        sort_array(collect_list(point)).alias("history")
    )
    return histories.filter(array_size("history") > 0)


def fill_gaps(histories: DataFrame, last_month: Column) -> DataFrame:
    """Extend each history through ``last_month``, filling missing months with 0."""
    missing_months = array_except(
        month_range(get("history.ds", 0), last_month), "history.ds"
    )
    zero_points = transform(
        missing_months, lambda ds: struct(ds.alias("ds"), lit(0.0).alias("y"))
    )
    return with_column_evaluated_once(
        histories, "history", sort_array(concat("history", zero_points))
    )


def fit(
    histories: DataFrame, min_months: int = 2, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Fit one model per history with at least ``max(min_months, 2)`` months.

    The ``history`` column is retained so that a calendar can be built without a join; scoring does not use it.
    """
    eligible_histories = histories.filter(array_size("history") >= max(min_months, 2))
    schema = StructType(
        [*eligible_histories.schema, *StructType.fromDDL(COEFFICIENTS_SCHEMA)]
    )
    models = eligible_histories.mapInArrow(
        partial(fit_batches, settings=settings), schema
    )
    start_month = element_at("history.ds", 1)
    end_month = element_at("history.ds", -1)
    return models.withColumns(
        {
            "start_month": start_month,
            "end_month": end_month,
            "span_days": date_diff(end_month, start_month),
            "n_points": array_size("history"),
        }
    )


def future_date(last_month: Column, step: Column, anchor: str = MONTH_START) -> Column:
    """Return the date ``step`` months ahead. With ``MONTH_END``, step 1 is the last day of ``last_month`` itself."""
    if anchor == MONTH_START:
        return add_months(last_month, step)
    if anchor == MONTH_END:
        return last_day(add_months(last_month, step - 1))
    raise ValueError(f"anchor must be {MONTH_START!r} or {MONTH_END!r}, not {anchor!r}")


def _horizon_steps(horizon: int) -> Column:
    if horizon < 1:
        raise ValueError("The horizon must be at least one month")
    return sequence(lit(1), lit(horizon))


def build_future_calendar(models: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row per model and future month. ``history`` is not required, so this works on persisted models."""
    steps = models.drop("history").withColumn(
        "step_no", explode(_horizon_steps(horizon))
    )
    return steps.withColumn("ds", future_date(col("end_month"), col("step_no")))


def build_calendar(
    histories: DataFrame, horizon: int = HORIZON, anchor: str = MONTH_START
) -> DataFrame:
    """Return one row per historical month (``step_no`` 0, with its ``y``) and per future step."""
    last_month = element_at("history.ds", -1)
    null_y = lit(None).cast("double").alias("y")
    past = transform("history", lambda point: point.withField("step_no", lit(0)))
    future = transform(
        _horizon_steps(horizon),
        lambda step: struct(
            future_date(last_month, step, anchor).alias("ds"),
            null_y,
            step.alias("step_no"),
        ),
    )
    return histories.select("*", inline(concat(past, future))).drop("history")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def score(dated_models: DataFrame, interval_width: float = INTERVAL_WIDTH) -> DataFrame:
    """Add ``trend``, ``yearly`` and the ``PREDICTION_COLUMNS`` for the date ``ds`` of each model row.

    In sample, the prediction interval reflects observation noise. Out of sample, it also reflects uncertainty in
    the level and slope, and future slope changes with the same frequency and magnitude as in the history.
    """
    elapsed_days = date_diff("ds", "start_month")
    changepoint_terms = zip_with(
        "changepoints",
        "slope_changes",
        lambda day, change: change * greatest(elapsed_days - day, lit(0)),
    )
    angle = unix_date("ds") % DAYS_PER_YEAR * (2 * math.pi / DAYS_PER_YEAR)
    fourier_terms = transform(
        "sines",
        lambda sine, k: sine * sin((k + 1) * angle)
        + get("cosines", k) * cos((k + 1) * angle),
    )

    days_ahead = date_diff("ds", "end_month")
    trend_variance = (
        col("level_sd") ** 2
        + (col("slope_sd") * days_ahead) ** 2
        + col("slope_drift") * days_ahead**3 / 3
    )
    variance = col("noise_sd") ** 2 + when(days_ahead > 0, trend_variance).otherwise(
        0.0
    )
    margin = NormalDist().inv_cdf((1 + interval_width) / 2) * sqrt(variance)

    components = {
        "trend": col("level")
        + col("slope") * elapsed_days
        + _array_sum(changepoint_terms),
        "yearly": _array_sum(fourier_terms),
    }
    yhat = col("trend") + col("yearly")
    return dated_models.withColumns(components).withColumns(
        dict(zip(PREDICTION_COLUMNS, (yhat, yhat - margin, yhat + margin)))
    )


def forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
    anchor: str = MONTH_START,
    interval_width: float = INTERVAL_WIDTH,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit every series with at least two months, then score its history and the next ``horizon`` months."""
    scored = score(
        build_calendar(
            fit(collect_histories(series, keys), settings=settings), horizon, anchor
        ),
        interval_width,
    )
    is_future = (col("step_no") > 0).alias("is_future")
    return scored.select(
        *keys, "ds", "y", is_future, "trend", "yearly", *PREDICTION_COLUMNS
    )
