"""Drift baseline and automatic ARIMA: closed forms and statistical checks."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from salesatlas.forecasting import arima, drift, models
from salesatlas.sources.tables import workspace

SERIES = [100, 110, 125, 130, 145, 150]


def _panel(spark, rows):
    return spark.createDataFrame([(dt.date(y, 1, 1), float(v), s) for s, y, v in rows],
                                 "year date, total double, sid string")


def test_random_walk_with_drift_closed_form():
    m = models.candidate(SERIES, 0, 0, True, 1)
    assert m["constant"] == pytest.approx(10.0)
    assert m["variance"] == pytest.approx(20.0)
    assert m["log_likelihood"] == pytest.approx(-14.584023, abs=1e-6)
    assert m["aic"] == pytest.approx(33.168047, abs=1e-6)
    assert arima.path(3, m["ar"], m["ma"], m["constant"], m["tail"], m["recent"], m["shocks"]) == pytest.approx([160, 170, 180])
    assert arima.spread(3, m["ar"], m["ma"], 1, m["variance"]) == pytest.approx([4.4721, 6.3246, 7.7460], abs=1e-4)


def test_drift_jobs_in_spark_match_the_closed_form(spark):
    rows = [("s", 2015 + i, v) for i, v in enumerate(SERIES)]
    panel = _panel(spark, list(reversed(rows))).repartition(3)
    fc = drift.drift_forecast(drift.drift_models(panel, "sid", "total"), "sid", 3, 0.99).orderBy("forecast_timestamp")
    got = fc.collect()
    assert [r.forecast_timestamp for r in got] == [dt.datetime(y, 1, 1) for y in (2021, 2022, 2023)]
    assert [r.forecast_value for r in got] == pytest.approx([160, 170, 180])
    assert [r.prediction_interval_lower_bound for r in got] == pytest.approx([148.4805, 153.7090, 160.0477], abs=1e-4)
    assert [r.prediction_interval_upper_bound for r in got] == pytest.approx([171.5195, 186.2910, 199.9523], abs=1e-4)


def test_forecast_for_year_rejects_past_targets(spark):
    with pytest.raises(ValueError):
        drift.horizon_for_year(2023, 2023)
    assert drift.horizon_for_year(2023, 2026) == 4


def test_arima_table_round_trip_and_order_independence(spark, scratch):
    rows = [("s", 2015 + i, v) for i, v in enumerate(SERIES)] + [("flat", 2015 + i, 5.0) for i in range(6)] + \
           [("short", 2019, 3.0), ("short", 2020, 4.0)] + [("gap", y, v) for y, v in ((2015, 1), (2016, 2), (2018, 4), (2019, 5))]
    panel = _panel(spark, rows)
    fitted = models.fit_models(panel, "sid", "total", order=(0, 1, 0), constant=True)
    fitted.write.parquet(f"{scratch}/models")
    stored = spark.read.parquet(f"{scratch}/models")
    shuffled = models.fit_models(_panel(spark, list(reversed(rows))).repartition(5), "sid", "total",
                                 order=(0, 1, 0), constant=True)
    assert sorted(map(str, stored.collect())) == sorted(map(str, shuffled.collect()))
    by_id = {r.sid: r for r in stored.collect()}
    assert by_id["short"].status == "too_short"
    assert by_id["flat"].status == "perfect_fit" and by_id["flat"].log_likelihood is None
    assert by_id["gap"].n_obs == 5  # 2017 is filled before fitting
    fc = models.forecast(stored, "sid", 3, 0.99).collect()
    s_rows = sorted((r.forecast_timestamp, r.forecast_value, r.standard_error) for r in fc if r.sid == "s")
    assert [v for _, v, _ in s_rows] == pytest.approx([160, 170, 180])
    assert [e for _, _, e in s_rows] == pytest.approx([math.sqrt(20 * h) for h in (1, 2, 3)])
    short = [r for r in fc if r.sid == "short"]
    assert all(r.forecast_value == 4.0 and r.standard_error is None for r in short)
    flat = [r for r in fc if r.sid == "flat"]
    assert all(r.forecast_value == 5.0 and r.standard_error == 0.0 for r in flat)


def test_standard_errors_grow_and_bounds_bracket(spark):
    rng = np.random.default_rng(7)
    rows = [(f"s{k}", 2000 + i, float(v)) for k in range(4)
            for i, v in enumerate(np.cumsum(rng.normal(10, 5, size=12)) + 100)]
    fc = models.forecast(models.fit_models(_panel(spark, rows), "sid", "total"), "sid", 5, 0.99).collect()
    for sid in {r.sid for r in fc}:
        steps = sorted((r.forecast_timestamp, r) for r in fc if r.sid == sid)
        errors = [r.standard_error for _, r in steps]
        assert all(b >= a - 1e-9 for a, b in zip(errors, errors[1:]))
        assert all(r.prediction_interval_lower_bound <= r.forecast_value <= r.prediction_interval_upper_bound
                   for _, r in steps)


def _simulate(seed, n=200):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 101)
    ar = np.zeros(n + 100)
    for i in range(1, n + 100):
        ar[i] = 0.7 * ar[i - 1] + e[i]
    ma = e[101:] + 0.5 * e[100:-1]
    z = np.zeros(n + 100)
    for i in range(1, n + 100):
        z[i] = 0.5 * z[i - 1] + e[i]
    return ar[100:], ma, np.cumsum(z[100:])


@pytest.mark.parametrize("seed", [0, 2, 3])
def test_pinned_orders_recover_coefficients(seed):
    ar, ma, ari = _simulate(seed)
    assert arima.fit(ar, 1, 0, 0, True)["ar"][0] == pytest.approx(0.7, abs=0.2)
    assert arima.fit(ma, 0, 0, 1, True)["ma"][0] == pytest.approx(0.5, abs=0.2)
    assert arima.fit(ari, 1, 1, 0, False)["ar"][0] == pytest.approx(0.5, abs=0.2)


def test_fit_has_the_least_squared_errors():
    x = (np.random.default_rng(3).normal(size=25) + np.arange(25) % 3).tolist()
    grid = np.linspace(-0.99, 0.99, 67)
    for p, q in [(1, 0), (0, 1), (1, 1)]:
        found = arima.fit(x, p, 0, q, False)
        least = min(
            (arima.errors(np.array(x)[:, None], np.full((p, 1), a), np.full((q, 1), m)) ** 2).sum() for a in (grid if p else [0]) for m in (grid if q else [0])
        )
        assert found["variance"] * len(x) <= least * (1 + 1e-6)


def test_path_and_spread_of_integrated_models():
    # (1 - B)(1 - 0.5 B) y = (1 + 0.4 B) e: weights by hand are 1, 1.9, 2.35
    assert arima.spread(3, [0.5], [0.4], 1, 4.0) == pytest.approx([2.0, 2 * math.sqrt(1 + 1.9**2), 2 * math.sqrt(1 + 1.9**2 + 2.35**2)])
    # Twice differenced without a mean: the last slope goes on.
    assert arima.path(3, [], [], 0.0, [10.0, 2.0], [], []) == pytest.approx([12, 14, 16])


def test_best_order_has_the_lowest_aicc_of_all(spark):
    rng = np.random.default_rng(1)
    rows = [(f"s{k}", 1990 + i, float(v)) for k in range(3) for i, v in enumerate(np.cumsum(rng.normal(2, 5, size=14 + k)))]
    fitted = {r.sid: r for r in models.fit_models(_panel(spark, rows), "sid", "total", most=3).collect()}
    for sid, row in fitted.items():
        y = [v for s, _, v in rows if s == sid]
        tried = [models.candidate(y, p, q, c) for p in range(4) for q in range(4 - p) for c in (True, False)]
        assert row.aicc == pytest.approx(min(m["aicc"] for m in tried if m and m["rank"] == 0))


def test_unknown_values_lie_between_their_neighbours(spark):
    rows = [("a", 2015, 1.0), ("a", 2016, None), ("a", 2018, 4.0), ("a", 2019, None), ("b", 2015, None), (None, 2015, 2.0)]
    panel = spark.createDataFrame([(dt.date(y, 1, 1), v, s) for s, y, v in rows], "year date, total double, sid string")
    found = {r.id: r.y for r in models.series_rows(panel, "sid", "total").collect()}
    assert found == {"a": [1.0, 2.0, 0.0, 4.0, 4.0], "b": None, None: [2.0]}
    fitted = models.fit_models(panel, "sid", "total")
    assert {r.sid: r.status for r in fitted.collect()} == {"a": "ok", "b": "no_values", None: "too_short"}
    steps = models.forecast(fitted, "sid", 2).collect()
    assert len(steps) == 6 and all((r.forecast_value is None) == (r.sid == "b") for r in steps)


def test_arima_backtest_with_drift_order_equals_the_drift_backtest(spark):
    rows = [("s", 2015 + i, v) for i, v in enumerate(SERIES + [170])] + [("t", 2015 + i, 3.0 * i) for i in range(7)] \
        + [("old", 2015, 1.0), ("old", 2016, 2.0), ("old", 2021, 9.0)]
    from salesatlas.operators.demand import fill_inner_years

    filled = fill_inner_years(_panel(spark, rows), "sid", "total")
    arima = models.backtest_one_step(filled, "sid", "total", 2021, order=(0, 1, 0), constant=True)
    closed = drift.backtest_one_step(filled, "sid", "total", 2021)
    a = {r.sid: (round(r.forecast, 6), round(r.abs_error, 6), r.inside) for r in arima.collect()}
    b = {r.sid: (round(r.forecast, 6), round(r.abs_error, 6), r.inside) for r in closed.collect()}
    assert a == b and set(a) == {"s", "t", "old"}


def test_target_year_forecast_is_a_slice_of_the_period_forecast(spark):
    rng = np.random.default_rng(11)
    rows = [(f"s{k}", 2015 + i, float(v)) for k in range(3) for i, v in
            enumerate(np.cumsum(rng.normal(5, 3, size=9 - k)) + 50)]
    fitted = models.fit_models(_panel(spark, rows), "sid", "total")
    period = models.forecast(fitted, "sid", 5, 0.99)
    target = drift.forecast_for_year(models.forecast(fitted, "sid", drift.horizon_for_year(2023, 2026), 0.99),
                                     2023, 2026)
    # Series ending in 2023 and 2022 reach 2026 within the horizon; one ending in 2021 does not.
    sliced = period.where("year(forecast_timestamp) = 2026 AND sid IN ('s0', 's1')")
    assert sorted(map(tuple, target.collect())) == sorted(map(tuple, sliced.collect()))
    assert sorted(r.sid for r in target.collect()) == ["s0", "s1"]


def test_accuracy_summary_aggregates_the_backtests(spark, small_dir):
    from salesatlas.plans import forecast_jobs

    summary = {(r.series_kind, r.method): r for r in forecast_jobs.forecast_accuracy_summary(spark, small_dir).collect()}
    rows = forecast_jobs.backtest_sales_arima(spark, small_dir).collect()
    arima = summary[("sales", "arima")]
    assert arima.series == len(rows)
    if rows:
        assert arima.mean_abs_error == pytest.approx(sum(r.abs_error for r in rows) / len(rows))
        assert arima.coverage == pytest.approx(sum(r.inside for r in rows) / len(rows))
        drift_errors = [r.drift_abs_error for r in rows if r.drift_abs_error is not None]
        assert summary[("sales", "drift")].mean_abs_error == pytest.approx(sum(drift_errors) / len(drift_errors))


# Made-up extracts: pumps sold in Peru, one more each year, each needing two bolts.
def _write_peru(spark, folder):
    import datetime
    from decimal import Decimal

    from salesatlas.sources.schemas import EXTRACTS

    at = datetime.datetime(2024, 1, 1)
    rows = {
        "customer_attr": [(1, "Lima", "PE10", "PE", "USD")], "product_text": [(5, "Pump")],
        "product_mat": [(5, "BOLT", 1, "2")],
        "sales_orders": [(y, 1, dt.date(y, 3, 1), at) for y in range(2012, 2021)],
        "order_items": [(y, 10, 5, y - 2002, Decimal("1.00"), at) for y in range(2012, 2021)],
    }
    for name, schema in EXTRACTS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_forecast_jobs_follow_their_plan(spark, scratch):
    from salesatlas.plans import forecast_jobs
    from salesatlas.plans.context import Plan

    _write_peru(spark, scratch)
    plan = Plan(countries=("PE",), start_year=2013, end_year=2019, period=2, forecast_year=2022)
    [model] = forecast_jobs.train_sales_forecast_model(spark, scratch, plan).collect()
    assert (model.prod_descr, model.first_year, model.last_year, model.n_obs) == ("Pump", 2013, 2019, 7)
    sales = {r.forecast_timestamp.year: r.forecast_value for r in
             forecast_jobs.forecast_sales_period(spark, scratch, plan).collect()}
    assert sales == pytest.approx({2020: 18.0, 2021: 19.0})
    files = forecast_jobs.evaluate_sales_model(spark, scratch, plan).inputFiles()
    assert files and all("/kept/Sales_Model/" in f for f in files)  # no order lines are read
    [target] = forecast_jobs.forecast_sales_for_year(spark, scratch, plan).collect()
    assert (target.forecast_timestamp.year, target.forecast_value) == (2022, pytest.approx(20.0))
    mats = forecast_jobs.forecast_materials_period(spark, scratch, plan).collect()
    assert [(r.prod_descr, r.mat_id, r.year.year, r.total_materials_required) for r in mats] == [
        ("Pump", "BOLT", 2020, 2.0), ("Pump", "BOLT", 2021, 2.0)]
    [bolts] = forecast_jobs.forecast_materials_for_year(spark, scratch, plan).collect()
    assert (bolts.year.year, bolts.total_materials_required) == (2022, 2.0)
    report = {(r.year, r.kind): r.total_sales for r in forecast_jobs.sales_report(spark, scratch, plan).collect()}
    assert report == pytest.approx({(y, "actual"): y - 2002 for y in range(2013, 2020)}
                                   | {(2020, "forecast"): 18.0, (2021, "forecast"): 19.0})
    needs = {(r.year, r.kind): r.total_materials_required for r in
             forecast_jobs.material_report(spark, scratch, plan).collect()}
    assert needs == {(y, "actual" if y < 2020 else "forecast"): 2.0 for y in range(2013, 2022)}


def test_workflow_registers_both_models_once(spark, scratch):
    from salesatlas.plans import forecast_jobs, workflows

    _write_peru(spark, scratch)
    for resume in (False, True):
        workflows.forecasting_run(spark, scratch, countries=["PE"], start_year=2013, end_year=2019, forecast_year=2022,
                                  out_dir=f"{scratch}/runs", resume=resume)
    for name, key in (("Sales_Model", "prod_descr"), ("Material_Model", "mat_id")):
        [row] = forecast_jobs.latest_models(spark, scratch, name).collect()
        assert row[key] in ("Pump", "BOLT") and row.model_name == name
        assert spark.read.parquet(f"{workspace(spark, scratch)}/registry/{name}").count() == 1
