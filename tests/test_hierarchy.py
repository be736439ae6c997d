"""Forecasts that add up, against a general least-squares solution."""

from __future__ import annotations

import datetime as dt

import numpy as np

from salesatlas.forecasting import hierarchy
from salesatlas.plans import forecast_jobs

BASE = "level string, country string, prod_descr string, year date, base_forecast double"


def _nearest(rows: list) -> dict:
    """All values that add up are sums of product values: project the forecasts on these."""
    products = [r for r in rows if r[0] == "product"]
    within = np.array([[float(r[0] == "total" or r[1] == p[1] and (r[0] == "country" or r[2] == p[2])) for p in products]
                       for r in rows])
    found, *_ = np.linalg.lstsq(within, np.array([r[4] for r in rows]), rcond=None)
    return {r[:4]: v for r, v in zip(rows, within @ found, strict=True)}


def test_forecasts_are_the_nearest_that_add_up(spark):
    want, rows = {}, []
    for year, shift in ((dt.date(2024, 1, 1), 0.0), (dt.date(2025, 1, 1), 7.5)):
        own = [("product", "DE", "Pump", year, 10.0 + shift), ("product", "DE", None, year, 4.0), ("product", None, "Pump", year, -3.0),
               ("product", "", "Pump", year, 0.0), ("product", "FR", "Axle", year, 8.0), ("product", "FR", "", year, 1.0 - shift),
               ("country", "DE", None, year, 20.0), ("country", None, None, year, 2.0), ("country", "", None, year, 1.0),
               ("country", "FR", None, year, 6.0), ("total", None, None, year, 50.0 + shift)]
        want |= _nearest(own)
        rows += own
    got = {tuple(r)[:4]: r.forecast for r in hierarchy.reconciled(spark.createDataFrame(rows, BASE)).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_series_of_all_levels_reach_the_last_year(spark):
    day = [dt.date(y, 1, 1) for y in (2020, 2021, 2023)]
    yearly = spark.createDataFrame([("DE", "Pump", day[0], 5), ("DE", None, day[1], 2), (None, 'A "b"', day[0], None)],
                                   "country string, prod_descr string, year date, total_sales long")
    got = {(r.series, r.year): r.total_sales for r in hierarchy.hierarchy_series(yearly, 2023).collect()}
    assert got == {
        ('{"level":"product","country":"DE","prod_descr":"Pump"}', day[0]): 5,
        ('{"level":"product","country":"DE","prod_descr":"Pump"}', day[2]): 0,
        ('{"level":"product","country":"DE"}', day[1]): 2, ('{"level":"product","country":"DE"}', day[2]): 0,
        ('{"level":"product","prod_descr":"A \\"b\\""}', day[0]): 0, ('{"level":"product","prod_descr":"A \\"b\\""}', day[2]): 0,
        ('{"level":"country","country":"DE"}', day[0]): 5, ('{"level":"country","country":"DE"}', day[1]): 2,
        ('{"level":"country","country":"DE"}', day[2]): 0, ('{"level":"country"}', day[0]): 0, ('{"level":"country"}', day[2]): 0,
        ('{"level":"total"}', day[0]): 5, ('{"level":"total"}', day[1]): 2, ('{"level":"total"}', day[2]): 0,
    }


def test_job_covers_each_series_and_year(spark, small_dir):
    rows = forecast_jobs.sales_forecast_hierarchy(spark, small_dir).collect()
    assert {r.level for r in rows} == {"product", "country", "total"}
    assert {r.year for r in rows} == {dt.date(y, 1, 1) for y in range(2024, 2029)}
    assert len(rows) == 5 * len({(r.level, r.country, r.prod_descr) for r in rows})
    assert all(r.base_forecast is not None for r in rows)
    want = _nearest([tuple(r)[:5] for r in rows if r.year.year == 2026])
    got = {tuple(r)[:4]: r.forecast for r in rows if r.year.year == 2026}
    assert all(abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k])) for k in want)
