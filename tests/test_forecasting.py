"""Tests for forecast accuracy on synthetic series and for invariants that hold on any series."""

import math
import random
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, min_by, when

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    raw,
    collect_sorted_rows,
)
from vitrine.forecasting import diagnostics, model, series
from vitrine.plans import expected, forecasts
from vitrine.sources.raw import read_table


def month(index: int) -> date:
    return date(2020 + index // 12, index % 12 + 1, 1)


def seasonal(index: int) -> float:
    return 1000 + 10 * index + 100 * math.sin(2 * math.pi * index / 12)


def make_series_df(spark, values_by_key: dict):
    points = [
        (key, month(i), y)
        for key, values in values_by_key.items()
        for i, y in enumerate(values)
    ]
    return create_df(spark, "k string, ds date, y double", points)


def run_reference_sql(
    data_dir: str, query_name: str, outer_query: str = "SELECT * FROM ({})"
) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(outer_query.format(expected.statement(query_name)))
        .fetchall()
    )


def assert_forecast_invariants(forecast_pdf) -> None:
    """Assert forecast invariants on a pandas DataFrame with columns k, ds, y, yhat, yhat_lower and yhat_upper."""
    assert np.isfinite(forecast_pdf[list(model.PREDICTION_COLUMNS)]).all(axis=None)
    assert forecast_pdf.yhat.between(
        forecast_pdf.yhat_lower, forecast_pdf.yhat_upper
    ).all()
    within_interval = []
    for _, group in forecast_pdf.groupby("k", dropna=False):
        history = group.dropna(subset="y")
        assert len(group) == len(history) + 6
        if len(history) >= 36:
            days = np.array([day.toordinal() for day in history.ds])
            linear_mse = (
                (np.polynomial.Polynomial.fit(days, history.y, 1)(days) - history.y)
                ** 2
            ).mean()
            model_mse = ((history.yhat - history.y) ** 2).mean()
            assert model_mse <= 1.05 * linear_mse
            assert (group.yhat_upper - group.yhat_lower).mean() <= 5 * math.sqrt(
                model_mse
            )
            within_interval += list(
                history.y.between(history.yhat_lower, history.yhat_upper)
            )
    assert not within_interval or np.mean(within_interval) >= 0.6


def test_extrapolates_noise_free_series(spark):
    signals = {
        "seasonal": seasonal,
        "constant": lambda i: 7.0,
        "zero": lambda i: 0.0,
        None: lambda i: -50.0 * i,
    }
    history_df = make_series_df(
        spark, {key: map(signal, range(48)) for key, signal in signals.items()}
    )
    forecast_rows = model.forecast(history_df, ["k"]).collect()
    assert len(forecast_rows) == 4 * 54
    for row in forecast_rows:
        index = (row.ds.year - 2020) * 12 + row.ds.month - 1
        assert row.yhat == pytest.approx(
            signals[row.k](index), rel=0.02, abs=5 if row.k is None else 1e-9
        )
        assert row.is_future == (index >= 48)


def test_invariants_hold_for_noisy_short_and_sparse_series(spark):
    rng = random.Random(0)
    noisy_series = {
        f"{months} months, noise {noise}": [
            seasonal(i) + rng.gauss(0, noise) for i in range(months)
        ]
        for months in (2, 3, 5, 13, 24, 36, 37, 60, 200)
        for noise in (2, 40, 3000)
    }
    sparse_series = {
        "winters": [seasonal(i) if i % 12 < 2 else None for i in range(90)],
        "too short": [5.0],
    }
    forecast_pdf = model.forecast(
        make_series_df(spark, noisy_series | sparse_series), ["k"]
    ).toPandas()
    assert_forecast_invariants(forecast_pdf)
    assert set(forecast_pdf.k) == {*noisy_series, "winters"}
    assert forecast_pdf[forecast_pdf.k == "winters"].yhat.between(900, 2200).all()


def test_prediction_intervals_cover_about_80_percent_of_holdout(spark):
    rng = random.Random(1)
    noisy_series = {
        str(n): [seasonal(i) + rng.gauss(0, 60) for i in range(54)] for n in range(300)
    }
    metrics = diagnostics.summarize_backtest(
        diagnostics.backtest(make_series_df(spark, noisy_series), ["k"], cutoffs=[6]),
        [],
    ).first()
    assert (
        metrics.months_tested == 300 * 6
        and 0.75 <= metrics.coverage <= 0.87
        and metrics.relative_error < 0.6
    )


def test_forecast_is_independent_of_other_series_and_partitioning(spark):
    rng = random.Random(2)
    values_by_key = {
        str(n): [rng.uniform(0, 10**n) for _ in range(40)] for n in range(12)
    }
    isolated_df = model.forecast(
        make_series_df(spark, {"3": values_by_key["3"]}), ["k"]
    )
    batched_df = model.forecast(
        make_series_df(spark, values_by_key).repartition(7), ["k"]
    ).where("k = '3'")
    assert collect_sorted_rows(isolated_df) == collect_sorted_rows(batched_df)


def test_future_dates_follow_anchor_and_horizon(spark):
    history_df = model.collect_histories(
        make_series_df(spark, {"a": [None] * 51 + [1.0, 2.0]}), ["k"]
    )
    month_starts, month_ends = (
        collect_sorted_rows(model.build_calendar(history_df, 2, anchor), "ds")[2:]
        for anchor in ("month_start", "month_end")
    )
    assert month_starts == [(date(2024, 6, 1),), (date(2024, 7, 1),)]
    assert month_ends == [(date(2024, 5, 31),), (date(2024, 6, 30),)]
    with pytest.raises(ValueError):
        model.build_calendar(history_df, anchor="midmonth")


def test_detects_changepoint_at_slope_change(spark):
    rng = random.Random(3)
    piecewise_values = [
        seasonal(i) - 25 * max(i - 30, 0) + rng.gauss(0, 5) for i in range(60)
    ]
    histories_df = model.collect_histories(
        make_series_df(spark, {"turning": piecewise_values, "flat": [5.0] * 60}), ["k"]
    )
    changepoints = diagnostics.find_significant_changepoints(
        model.fit(histories_df), ["k"]
    ).collect()
    assert {row.k for row in changepoints} == {"turning"}
    nearby_slope_changes = [
        row.slope_change for row in changepoints if month(28) <= row.ds <= month(32)
    ]
    assert sum(nearby_slope_changes) == pytest.approx(-25, rel=0.1)
    assert all(
        row.slope_after - row.slope_before == pytest.approx(row.slope_change)
        for row in changepoints
    )


def test_backtest_does_not_leak_data_after_cutoff(spark):
    values = [None if i == 37 else seasonal(i) for i in range(54)]
    original_df, modified_df = (
        diagnostics.backtest(
            make_series_df(spark, {None: history, "young": history[:20]}), ["k"]
        )
        for history in (values, values[:48] + [0.0] * 6)
    )
    assert collect_sorted_rows(
        original_df, "cutoff", "ds", "yhat"
    ) == collect_sorted_rows(modified_df, "cutoff", "ds", "yhat")
    expected_rows = [
        (None, month(i // 6 * 6 - 1), month(i), values[i - 12])
        for i in range(36, 54)
        if i != 37
    ]
    assert (
        collect_sorted_rows(original_df, "k", "cutoff", "ds", "naive") == expected_rows
    )


def test_axis_max_is_strictly_above_peak(spark):
    points_df = create_df(
        spark,
        "k int, ds date, y double, yhat double",
        [(1, month(0), 2e4, 5.0), (2, month(0), -3.0, -1.0)],
    )
    assert collect_sorted_rows(
        diagnostics.compute_plot_bounds(points_df, ["k"]), "k", "peak", "axis_max"
    ) == [(1, 2e4, 3e4), (2, -1, 0)]


def test_demand_forecast_zero_fills_missing_months_and_is_non_negative(spark):
    units_by_product = {
        1: [4] * 48,
        2: [*range(40, 0, -1)],
        3: [None] * 25 + [9] * 23,
        4: map(seasonal, range(48)),
    }
    sales = [
        {
            "id_produto": product_id,
            "data_pedido": datetime(*month(i).timetuple()[:3]),
            "qtd_produto": round(Decimal(units), 4),
        }
        for product_id, monthly_units in units_by_product.items()
        for i, units in enumerate(monthly_units)
        if units
    ]
    demand_df = series.forecast_demand(raw(spark, "order_facts", sales))
    expected_months = [
        (product_id, month(i), 48) for product_id in (1, 2, 4) for i in range(48, 54)
    ]
    assert (
        collect_sorted_rows(demand_df, "id_produto", "ds", "n_months")
        == expected_months
    )
    expected_yhat = [4] * 6 + [0] * 6 + [seasonal(i) for i in range(48, 54)]
    assert [
        yhat for *_, yhat in collect_sorted_rows(demand_df, "id_produto", "ds", "yhat")
    ] == pytest.approx(expected_yhat, rel=0.02)
    assert demand_df.agg(F.min("yhat_lower")).first()[0] == 0


def test_total_demand_has_same_magnitude_as_recent_sales(spark, regular_dir):
    demand_pdf = forecasts.product_demand_forecast(spark, regular_dir).toPandas()
    recent_sales_pdf = (
        read_table(spark, regular_dir, "order_facts")
        .where("data_pedido >= '2023-06-01'")
        .toPandas()
    )
    recent_units = float(
        recent_sales_pdf[
            recent_sales_pdf.id_produto.isin(demand_pdf.id_produto)
        ].qtd_produto.sum()
    )
    assert recent_units / 4 <= demand_pdf.yhat.sum() <= recent_units


def test_category_forecast_reports_are_consistent(spark, data_dir):
    comparison_df = forecasts.forecast_vs_actual(spark, data_dir).cache()
    assert_forecast_invariants(
        comparison_df.withColumnRenamed("categoria", "k").toPandas()
    )
    min_history_sql = "SELECT categoria, ds, y::DOUBLE FROM ({}) QUALIFY count(*) OVER (PARTITION BY categoria) > 1"
    history = collect_sorted_rows(
        comparison_df.where(~col("is_future")), "categoria", "ds", "y"
    )
    assert_same_rows(
        history, run_reference_sql(data_dir, "category_series", min_history_sql)
    )

    forecast_df = forecasts.category_revenue_forecast(spark, data_dir)
    assert collect_sorted_rows(forecast_df) == collect_sorted_rows(
        comparison_df, *forecast_df.columns
    )

    category_stats_df = comparison_df.groupBy("categoria").agg(
        F.min("ds"),
        count("y"),
        F.max(F.abs("y")),
        min_by("yhat", when(col("is_future"), col("ds"))),
    )
    models_df = forecasts.forecast_model_store(spark, data_dir)
    assert collect_sorted_rows(
        models_df, "categoria", "start_month", "n_points", "y_scale", "next_yhat"
    ) == collect_sorted_rows(category_stats_df)

    bounds_df = comparison_df.groupBy("categoria").agg(
        F.min("ds"), F.max("ds"), F.max("y"), F.max(greatest("y", "yhat"))
    )
    assert collect_sorted_rows(
        forecasts.series_extent(spark, data_dir).drop("axis_max")
    ) == collect_sorted_rows(bounds_df)
    comparison_df.unpersist()


def test_components_sum_to_yhat_and_seasonality_repeats_every_four_years(
    spark, regular_dir
):
    components_pdf = forecasts.forecast_components(spark, regular_dir).toPandas()
    assert np.allclose(
        components_pdf.trend + components_pdf.yearly, components_pdf.yhat
    )
    for _, group in components_pdf.sort_values("ds").groupby("categoria", dropna=False):
        days = [day.toordinal() for day in group.ds]
        yearly_by_day = dict(zip(days, group.yearly))
        assert all(
            yearly_by_day.get(day + 1461, effect) == pytest.approx(effect)
            for day, effect in yearly_by_day.items()
        )
        slopes = np.diff(group.trend[-6:]) / np.diff(days[-6:])
        assert np.allclose(slopes, slopes[0])


def test_changepoint_slopes_match_trend_component(spark, regular_dir):
    changepoints = forecasts.trend_changepoints(spark, regular_dir).collect()
    trends = collect_sorted_rows(
        forecasts.forecast_components(spark, regular_dir), "categoria", "ds", "trend"
    )
    position_by_key = {point[:2]: position for position, point in enumerate(trends)}
    assert changepoints
    for changepoint in changepoints:
        position = position_by_key[changepoint.categoria, changepoint.ds]
        _, dates, levels = zip(*trends[position - 1 : position + 2])
        slopes = (
            np.diff(levels) / np.diff([day.toordinal() for day in dates]) * 365.25 / 12
        )
        assert slopes == pytest.approx(
            [changepoint.slope_before, changepoint.slope_after]
        )


@pytest.mark.parametrize("data_set", ["sf0.01", "sf0.1", "odd"])
def test_category_and_state_forecast_invariants_hold_on_all_datasets(
    spark, data_root, request, data_set
):
    dataset_dir = (
        request.getfixturevalue("odd_dir")
        if data_set == "odd"
        else str(data_root / data_set)
    )
    assert_forecast_invariants(
        forecasts.forecast_vs_actual(spark, dataset_dir)
        .withColumnRenamed("categoria", "k")
        .toPandas()
    )
    assert_forecast_invariants(
        forecasts.marketplace_state_forecast(spark, dataset_dir)
        .withColumnRenamed("estado", "k")
        .toPandas()
    )


def test_category_forecasts_beat_seasonal_naive_baseline(spark, regular_dir):
    assert (
        diagnostics.summarize_backtest(
            forecasts.forecast_backtest(spark, regular_dir), []
        )
        .first()
        .relative_error
        < 1
    )


def test_state_forecast_history_matches_delivered_orders(spark, data_dir):
    forecast_df = forecasts.marketplace_state_forecast(
        spark, data_dir
    ).withColumnRenamed("estado", "k")
    assert_forecast_invariants(forecast_df.toPandas())
    monthly_revenue_sql = """
        SELECT estado, date_trunc('month', data_pedido)::DATE AS ds, sum(valor_total)::DOUBLE FROM ({})
        WHERE data_pedido IS NOT NULL GROUP BY estado, ds QUALIFY count(*) OVER (PARTITION BY estado) > 1
    """
    history = collect_sorted_rows(forecast_df.dropna(subset="y"), "k", "ds", "y")
    assert_same_rows(
        history,
        run_reference_sql(data_dir, "fact_marketplace_orders", monthly_revenue_sql),
    )


@pytest.mark.parametrize(
    ("query", "statement", "value"),
    [
        (forecasts.revenue_forecast, "monthly_revenue", "y"),
        (
            forecasts.order_revenue_forecast,
            "monthly_revenue",
            "receita_pedidos::DOUBLE",
        ),
    ],
)
def test_revenue_forecasts_fit_actuals(spark, data_dir, query, statement, value):
    actuals_by_month = dict(
        run_reference_sql(data_dir, statement, f"SELECT ds, {value} FROM ({{}})")
    )
    forecast_pdf = (
        query(spark, data_dir).toDF("ds", *model.PREDICTION_COLUMNS).toPandas()
    )
    assert_forecast_invariants(
        forecast_pdf.assign(k="all", y=forecast_pdf.ds.map(actuals_by_month))
    )


def test_extract_to_forecast_history_matches_collected_orders(spark, data_dir):
    forecast_df = forecasts.extract_to_forecast(spark, data_dir).toDF(
        "ds", "y", *model.PREDICTION_COLUMNS
    )
    assert_forecast_invariants(forecast_df.toPandas().assign(k="all"))
    monthly_revenue_sql = f"""
        WITH documents AS ({expected.statement("collected_documents")})
        SELECT date_trunc('month', data_pedido)::DATE AS ds, sum(valor_subtotal_pedido)::DOUBLE / 10 AS y
        FROM ({expected.statement("sales_of_documents")}) GROUP BY ds HAVING ds IS NOT NULL AND y IS NOT NULL
    """
    assert_same_rows(
        collect_sorted_rows(forecast_df.dropna(), "ds", "y"),
        connect_duckdb(data_dir).sql(monthly_revenue_sql).fetchall(),
    )


def test_database_stores_one_copy_of_forecast_per_run(spark, data_dir):
    stored_df = forecasts.database_forecast(spark, data_dir)
    forecast_df = forecasts.revenue_forecast(spark, data_dir)
    assert stored_df.columns == [
        "data",
        "receita_liquida",
        *forecast_df.columns[1:],
        "stored_rows",
    ]
    assert_same_rows(
        stored_df.drop("receita_liquida").collect(),
        [(*row, 2) for row in forecast_df.collect()],
    )
    history = run_reference_sql(
        data_dir,
        "monthly_revenue",
        "SELECT ds, y FROM ({}) WHERE ds IS NOT NULL AND y IS NOT NULL",
    )
    assert_same_rows(
        collect_sorted_rows(stored_df.dropna(), "data", "receita_liquida"), history
    )


def test_month_end_anchor_shifts_future_dates_back_one_day(spark, regular_dir):
    month_start_rows = collect_sorted_rows(
        forecasts.revenue_forecast(spark, regular_dir)
    )
    month_end_rows = collect_sorted_rows(
        forecasts.month_end_revenue_forecast(spark, regular_dir)
    )
    assert month_start_rows[:-6] == month_end_rows[:-6]
    for start_row, end_row in zip(month_start_rows[-6:], month_end_rows[-6:]):
        assert (start_row[0] - end_row[0]).days == 1 and end_row[1] == pytest.approx(
            start_row[1], rel=0.02
        )
