"""Sales forecasts brought up to date month by month as order changes arrive.

A version of a row holds from the month of its change until that of the next,
and an order line counts while both it and its header hold. So the history of
every product at the end of each month follows from what came and went in that
month, and all months are worked out side by side instead of one after another.

Results are stored as one row for each product and month whose history changed.
The last row of a product is its current state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesatlas.forecasting import drift
from salesatlas.functions.dates import in_years, utc_date, year_start
from salesatlas.operators.changelog import LINE_KEY, ORDER_KEY, newest_version
from salesatlas.operators.demand import fill_inner_years
from salesatlas.sources.tables import child_names, path_exists

FORECAST = ["forecast_timestamp", "forecast_value", "standard_error", "confidence_level", "prediction_interval_lower_bound",
            "prediction_interval_upper_bound", "confidence_interval_lower_bound", "confidence_interval_upper_bound"]
HISTORY = "array<struct<year: date, total_sales: bigint>>"


def change_month(log: DataFrame) -> DataFrame:
    """The log with the first day of the UTC month of each change."""
    return log.withColumn("month", F.trunc(utc_date(F.col("changed_at")), "month"))


def held_versions(log: DataFrame, keys: list[str], first: dt.date) -> DataFrame:
    """The version of each row at the end of each month, with the months ``since`` and ``until`` (excluded) it holds.

    Changes before ``first`` count as changes of that month.
    """
    monthly = change_month(log).withColumn("month", F.greatest("month", F.lit(first)))
    last = newest_version(monthly, [*keys, "month"], partition_on=["order_number"])
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    return last.withColumns({"since": F.col("month"), "until": following}).drop("month", "changed_at")


def sales_changes(orders: DataFrame, lines: DataFrame, customers: DataFrame, products: DataFrame, countries,
                  start_year: int, end_year: int, first: dt.date) -> DataFrame:
    """Lines and units that came and went by description, year and month of change."""
    sold = held_versions(lines, LINE_KEY, first).withColumnsRenamed({"since": "l_since", "until": "l_until"})
    headers = held_versions(orders, ORDER_KEY, first)
    together = sold.join(headers, "order_number").withColumns({
        "since": F.greatest("since", "l_since"), "until": F.least("until", "l_until")})
    together = together.where("until is null or since < until")
    known = customers.where(F.col("country").isin(list(countries))).select("customer_id")
    facts = together.where(in_years(F.col("order_date"), start_year, end_year)).join(known, "customer_id").join(products.select("product_id", "prod_descr"), "product_id")
    came_and_went = F.explode(F.array(
        F.struct(F.col("since").alias("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    return (
        facts.select("prod_descr", year_start(F.col("order_date")).alias("year"), "sales_quantity", came_and_went.alias("e"))
        .where("e.month is not null").groupBy("prod_descr", "year", "e.month")
        .agg(F.sum("e.sign").alias("lines"), F.sum(F.when(F.col("sales_quantity").isNotNull(), F.col("e.sign"))).alias("known"),
             F.sum(F.col("sales_quantity") * F.col("e.sign")).alias("units"))
    )


def histories(changes: DataFrame) -> DataFrame:
    """``(prod_descr, month, history)``: the yearly series at the end of each month with changes, NULL if nothing is left."""
    by_month = Window.partitionBy("prod_descr", "year").orderBy("month")
    so_far = {c: F.sum(F.coalesce(c, F.lit(0))).over(by_month) for c in ("lines", "known", "units")}
    held = changes.withColumns(so_far | {"until": F.lead("month").over(by_month)}).select(
        F.col("prod_descr").alias("_descr"), F.col("month").alias("since"), "until", "year", "lines",
        F.when(F.col("known") > 0, F.col("units")).alias("total_sales"))
    ends = changes.select("prod_descr", "month").distinct()
    at_end = F.col("prod_descr").eqNullSafe(F.col("_descr")) & (F.col("since") <= F.col("month")) & (
        F.col("until").isNull() | (F.col("month") < F.col("until")))
    yearly = ends.join(held.where("lines > 0"), at_end).select(F.struct("prod_descr", "month").alias("at"), "year", "total_sales")
    filled = fill_inner_years(yearly, "at", "total_sales").groupBy("at").agg(
        F.sort_array(F.collect_list(F.struct("year", "total_sales"))).cast(HISTORY).alias("history"))
    found = filled.select(F.col("at.prod_descr").alias("_descr"), F.col("at.month").alias("_month"), "history")
    return ends.join(found, F.col("prod_descr").eqNullSafe(F.col("_descr")) & (F.col("month") == F.col("_month")), "left").select(
        "prod_descr", "month", "history")


def refitted(found: DataFrame, stored: DataFrame | None, horizon: int, level: float) -> DataFrame:
    """Rows of ``histories`` that differ from the row before, with new forecasts; ``stored`` has the current states."""
    rows = found.withColumn("new", F.lit(True))
    if stored is not None:
        rows = rows.unionByName(stored.select("prod_descr", "month", "history", F.lit(False).alias("new")))
    before = F.lag("history").over(Window.partitionBy("prod_descr").orderBy("month"))
    changed = rows.withColumn("before", before).where(F.col("new") & ~F.col("history").eqNullSafe(F.col("before")))
    series = changed.select(F.struct("prod_descr", "month").alias("at"), F.explode("history").alias("h")).select("at", "h.*")
    ahead = drift.drift_forecast(drift.drift_models(series, "at", "total_sales"), "at", horizon, level)
    ahead = ahead.groupBy("at").agg(F.sort_array(F.collect_list(F.struct(*FORECAST))).alias("forecasts")).select(
        F.col("at.prod_descr").alias("_descr"), F.col("at.month").alias("_month"), "forecasts")
    return changed.join(ahead, F.col("prod_descr").eqNullSafe(F.col("_descr")) & (F.col("month") == F.col("_month")), "left").select(
        "prod_descr", "month", "history", "forecasts")


def applied_through(spark: SparkSession, root: str) -> dt.date | None:
    """The last month that is stored under ``root``."""
    names = [n for n in child_names(spark, root) if path_exists(spark, os.path.join(root, n, "_SUCCESS"))]
    return max((dt.date.fromisoformat(n.removeprefix("through=")) for n in names), default=None)


def stored_rows(spark: SparkSession, root: str, through: dt.date) -> DataFrame:
    """All rows stored by finished calls up to the month ``through``."""
    names = [n for n in child_names(spark, root) if n.removeprefix("through=") <= through.isoformat()]
    return spark.read.parquet(*(os.path.join(root, n) for n in names if path_exists(spark, os.path.join(root, n, "_SUCCESS"))))


def next_month(month: dt.date, step: int = 1) -> dt.date:
    count = 12 * month.year + month.month - 1 + step
    return dt.date(count // 12, count % 12 + 1, 1)


def current_states(rows: DataFrame) -> DataFrame:
    """The last row of each product."""
    return rows.groupBy("prod_descr").agg(F.max_by(F.struct("month", "history", "forecasts"), "month").alias("s")).select(
        "prod_descr", "s.*")


def current_forecasts(rows: DataFrame) -> DataFrame:
    """The current forecasts of all products, a row for each year."""
    return current_states(rows).select("prod_descr", F.explode("forecasts").alias("f")).select("prod_descr", "f.*")


def forecast_moves(rows: DataFrame, start_month: dt.date, forecast_year: int) -> DataFrame:
    """How the forecast for ``forecast_year`` moved with each change from ``start_month`` on."""
    of_year = F.filter("forecasts", lambda f: F.year(f["forecast_timestamp"]) == forecast_year)
    value = F.try_element_at(of_year, F.lit(1))["forecast_value"]
    before = F.lag("forecast").over(Window.partitionBy("prod_descr").orderBy("month"))
    return rows.select("month", "prod_descr", value.alias("forecast")).withColumn("previous_forecast", before).where(
        F.col("month") >= F.lit(start_month)).select("month", "prod_descr", "previous_forecast", "forecast")
