"""Forecasts renewed month by month against the logs cut off at each month's end."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from salesatlas.forecasting import refresh
from salesatlas.plans import forecast_jobs, sql_equivalents as sql
from salesatlas.plans.context import Run

from helpers import assert_same_rows

START = dt.date(2024, 1, 1)


def _cut_off(source: str, statement: str, end: dt.date) -> list:
    """The statement's rows over the changes before ``end``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("customer_attr", "product_text"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    for name in ("sales_orders", "order_items"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet') WHERE changed_at < '{end} 00:00:00+00'")
    return con.execute(statement).fetchall()


def _moves(source: str, last: dt.date) -> list:
    """The expected result, from whole histories and forecasts at the end of each month."""
    rows, before = [], None
    month = refresh.next_month(START, -1)
    while month <= last:
        end = refresh.next_month(month)
        series: dict = {}
        for year, total, descr in _cut_off(source, sql.YEARLY_SALES_GAP_FILLED, end):
            series.setdefault(descr, set()).add((year, total))
        forecasts = {r[0]: r[2] for r in _cut_off(source, sql.SALES_DRIFT_FORECAST_FOR_YEAR, end)}
        if before:
            rows += [(month, d, before[1].get(d), forecasts.get(d)) for d in series.keys() | before[0].keys()
                     if series.get(d) != before[0].get(d)]
        before, month = (series, forecasts), end
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves_equal_those_between_month_ends(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = forecast_jobs.refresh_sales_forecasts(spark, source).collect()
    newest = max(spark.read.parquet(f"{source}/{n}.parquet").agg(F.max("changed_at")).first()[0] for n in ("sales_orders", "order_items"))
    assert got
    assert_same_rows(got, _moves(source, newest.date().replace(day=1)))
    stored = refresh.current_forecasts(forecast_jobs.refreshed_sales_forecasts(Run(spark, source), START))
    want = forecast_jobs.forecast_sales_drift(spark, source)
    assert stored.columns == want.columns
    assert_same_rows(stored.collect(), want.collect())


def test_new_months_are_applied_to_what_is_stored(spark, small_dir, scratch):
    cut = "changed_at < timestamp '2024-09-01 00:00:00'"
    for name in ("customer_attr", "product_text"):
        shutil.copy(f"{small_dir}/{name}.parquet", scratch)
    logs = {name: spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("sales_orders", "order_items")}
    for name, log in logs.items():
        log.where(cut).write.parquet(f"{scratch}/{name}.parquet")
    first = forecast_jobs.refresh_sales_forecasts(spark, scratch).collect()
    assert first and max(r.month for r in first) <= dt.date(2024, 8, 1)
    for name, log in logs.items():
        log.where(f"not {cut}").write.mode("append").parquet(f"{scratch}/{name}.parquet")
    second = forecast_jobs.refresh_sales_forecasts(spark, scratch).collect()
    assert_same_rows(second, forecast_jobs.refresh_sales_forecasts(spark, small_dir).collect())
    rows = forecast_jobs.refreshed_sales_forecasts(Run(spark, scratch), START)
    assert len({os.path.dirname(f) for f in rows.inputFiles()}) == 2
    assert_same_rows(forecast_jobs.refresh_sales_forecasts(spark, scratch).collect(), second)
