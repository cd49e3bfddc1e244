"""Forecast queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from vitrine.analytics.facts import split_latest_load
from vitrine.forecasting import diagnostics, model, series
from vitrine.jobs import forecasts
from vitrine.market.marketplace import order_fact
from vitrine.scratch import materialize, create_scratch_folder
from vitrine.sources.database import Database
from vitrine.sources.raw import ParquetTables, read_table
from vitrine.sources.warehouse import FORECAST_TABLE, SALES_TABLE, Warehouse

_CATEGORY_KEYS = ("categoria",)


def _load_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.item_revenue_series(
        read_table(spark, data_dir, "order_facts"), _CATEGORY_KEYS
    )


def _forecast_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.forecast(_load_category_series(spark, data_dir), _CATEGORY_KEYS)


def _store_and_read_forecast(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    forecasts.forecast_revenue(
        read_table(spark, data_dir, "order_facts"), warehouse, **options
    )
    return warehouse.read(FORECAST_TABLE)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    divisor: float = series.REVENUE_DIVISOR,
    horizon: int = model.HORIZON,
) -> DataFrame:
    """Write a monthly revenue forecast with an 80% prediction interval to a new table, and return the table."""
    return _store_and_read_forecast(spark, data_dir, divisor=divisor, horizon=horizon)


def database_forecast(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the fact table to a database, run the forecast job there twice, and return the stored results per date.

    ``database`` defaults to the one configured in the session, falling back to an in-memory database. The tables
    are created in a temporary schema, which is dropped at the end.
    """
    database = database or Database.configured_or_in_memory(spark)
    with database.temporary_schema(SALES_TABLE, FORECAST_TABLE) as schema:
        sales_table = f"{schema}.{SALES_TABLE}"
        forecast_table = f"{schema}.{FORECAST_TABLE}"
        database.replace(sales_table, read_table(spark, data_dir, "order_facts"))
        for _ in range(2):
            run_result = forecasts.forecast_in_database(
                database, sales_table, forecast_table
            )
        stored_forecast = database.query(f"SELECT * FROM {forecast_table}")
        counts_by_date = stored_forecast.groupBy(*stored_forecast.columns).agg(
            count("*").alias("stored_rows")
        )
        return materialize(
            run_result.select("data", "receita_liquida").join(
                counts_by_date, "data", "right"
            )
        )


def month_end_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue with future dates at month ends, starting at the end of the last observed month."""
    return _store_and_read_forecast(spark, data_dir, anchor=model.MONTH_END)


def order_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue in unscaled reais, counting each order once to reflect the shop's actual revenue."""
    return _store_and_read_forecast(spark, data_dir, divisor=1, once_per_order=True)


def extract_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from raw API responses, and return the stored forecast with actual revenue."""
    source = ParquetTables(spark, data_dir)
    return forecasts.forecast_from_responses(
        source, create_scratch_folder(spark), Warehouse.temporary(spark)
    )


def forecast_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast table after two runs: one before the latest load and one after it."""
    facts = read_table(spark, data_dir, "order_facts")
    warehouse = Warehouse.temporary(spark)
    earlier_loads, _ = split_latest_load(facts)
    forecasts.forecast_revenue(earlier_loads, warehouse, run_id=1)
    forecasts.forecast_revenue(facts, warehouse, run_id=2)
    return warehouse.read(FORECAST_TABLE)


def category_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = _CATEGORY_KEYS,
    horizon: int = model.HORIZON,
) -> DataFrame:
    """Return fitted and forecast monthly item revenue for each category.

    ``keys`` may name any columns of the fact table, in addition to or instead of ``categoria``.
    """
    revenue = series.item_revenue_series(
        read_table(spark, data_dir, "order_facts"), keys
    )
    return model.forecast(revenue, keys, horizon).select(
        *keys, "ds", *model.PREDICTION_COLUMNS
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's forecast into trend and yearly seasonality."""
    return _forecast_categories(spark, data_dir).select(
        "categoria", "ds", "trend", "yearly", "yhat"
    )


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's actual and predicted revenue, and flag anomalous months."""
    return diagnostics.add_residuals(_forecast_categories(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis bounds for plotting each category's history and forecast."""
    return diagnostics.compute_plot_bounds(
        _forecast_categories(spark, data_dir), _CATEGORY_KEYS
    )


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to score for each category, with future steps at month starts and at month ends."""
    histories = model.collect_histories(
        _load_category_series(spark, data_dir), _CATEGORY_KEYS
    )
    month_starts, month_ends = (
        model.build_calendar(histories, anchor=anchor).select(
            "categoria", lit(anchor).alias("anchor"), "ds", "step_no"
        )
        for anchor in (model.MONTH_START, model.MONTH_END)
    )
    return month_starts.unionByName(month_ends)


def forecast_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one model per category, then reload each and return its metadata and next-month prediction."""
    warehouse = Warehouse.temporary(spark)
    forecasts.store_models(
        _load_category_series(spark, data_dir), _CATEGORY_KEYS, warehouse
    )
    metadata_columns = (
        "start_month",
        "end_month",
        "span_days",
        "n_points",
        "y_scale",
        "noise_sd",
    )
    predictions = forecasts.score_stored_models(warehouse, horizon=1)
    return predictions.select(
        "categoria", *metadata_columns, col("yhat").alias("next_yhat")
    )


def trend_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month and slope change of each significant trend changepoint, per category."""
    histories = model.collect_histories(
        _load_category_series(spark, data_dir), _CATEGORY_KEYS
    )
    return diagnostics.find_significant_changepoints(
        model.fit(histories), _CATEGORY_KEYS
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest category forecasts from three cutoffs against actuals and a seasonal naive (prior-year) baseline."""
    return diagnostics.backtest(_load_category_series(spark, data_dir), _CATEGORY_KEYS)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise backtest accuracy per category to show which forecasts are reliable."""
    return diagnostics.summarize_backtest(
        forecast_backtest(spark, data_dir), _CATEGORY_KEYS
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit demand for every established product over the next six months."""
    return series.forecast_demand(read_table(spark, data_dir, "order_facts"))


def marketplace_state_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted and forecast monthly revenue from delivered marketplace orders, per state."""
    state_revenue = series.state_series(
        order_fact(read_table(spark, data_dir, "marketplace_lines"))
    )
    return model.forecast(state_revenue, ["estado"]).select(
        "estado", "ds", "y", *model.PREDICTION_COLUMNS
    )
