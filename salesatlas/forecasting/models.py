"""Automatic ARIMA per series on Spark: fit, evaluate, forecast, store.

A panel of yearly series becomes one row per series with its values, and then
one row per series and candidate order. Spark spreads these rows over all cores,
a small function fits each, and an aggregate keeps the best candidate of every
series. The result is a model table with one row per series and no pickled
objects, so it round-trips through Parquet. Evaluation is a projection of that
table; forecasts follow each row's path and add the intervals as columns.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesatlas.forecasting import arima
from salesatlas.forecasting.drift import with_intervals
from salesatlas.functions.dates import year_start_timestamp

# Executors import nothing from this package: the arithmetic travels with the
# task, whatever working directory the Python workers start in.
cloudpickle.register_pickle_by_value(arima)

# Layout of the model table; stored models of another layout are refitted.
MODEL_LAYOUT = "arima-table-v3"
# Status of a series whose values are all unknown.
NO_VALUES = "no_values"

# What the fit of a candidate tells. ``rank`` sorts candidates before their AICc.
FITTED = {
    "rank": "int", "d": "int", "constant": "double", "ar": "array<double>", "ma": "array<double>", "tail": "array<double>",
    "recent": "array<double>", "shocks": "array<double>", "variance": "double", "log_likelihood": "double",
    "aic": "double", "aicc": "double", "status": "string",
}


def series_rows(series: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """``(id, first_year, last_year, y)``: each series as one row with a value for every year.

    Inner years without a row count as zero. A NULL value is unknown and lies on
    the line between its known neighbours; a series with NULL values alone has no ``y``.
    """
    panel = series.where(F.col("year").isNotNull()).select(
        F.col(id_col).cast("string").alias("id"), F.year("year").alias("year"), F.col(value_col).cast("double").alias("v"))
    known = F.when(F.col("v").isNotNull(), F.struct("year", "v"))
    ordered = Window.partitionBy("id").orderBy("year")
    before = F.last(known, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first(known, ignorenulls=True).over(ordered.rowsBetween(0, Window.unboundedFollowing))
    share = (F.col("year") - F.col("b.year")) / (F.col("a.year") - F.col("b.year"))
    between = F.col("b.v") + (F.col("a.v") - F.col("b.v")) * share
    value = F.coalesce("v", between, "b.v", "a.v").alias("value")
    years = panel.withColumns({"b": before, "a": after}).select("id", "year", value).groupBy("id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("value").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("values"),
    )
    y = F.transform(F.sequence("first_year", "last_year"), lambda t: F.coalesce(F.element_at("values", t), F.lit(0.0)))
    return years.select("id", "first_year", "last_year", F.when(F.col("n") > 0, y).alias("y"))


def candidate(y: list[float], p: int, q: int, constant: bool, d: int | None = None) -> dict | None:
    """One row of ``FITTED``; None if the series is too short for the candidate or its level rules it out.

    ``d`` pins the order of differencing. Without it, a moving level is
    differenced away. A random walk ranks behind all others: it is left for series that nothing else fits.
    """
    if len(y) < 3:
        plain = {"rank": 0, "d": 0, "constant": 0.0, "ar": [], "ma": [], "tail": y[-1:], "recent": [], "shocks": []}
        return plain | {"status": "too_short"} if (p, q) == (0, 0) else None
    pinned, rank = d is not None, 0
    if not pinned:
        d = arima.differences_needed(np.array(y))
    n, k = len(y) - d, p + q + constant + 1
    if not pinned and (n - k - 1 <= 0 or constant and d == 2 or not constant and d == 0):
        if (p, q, constant) != (0, 0, False):
            return None
        d, rank, n = 1, 1, len(y) - 1
    found = arima.fit(y, p, d, q, constant)
    row = {"rank": rank, "d": d, **found, "status": "fallback_random_walk" if rank else "ok"}
    if found["variance"] <= 1e-12 * max(1.0, float(np.var(y))):
        return row | {"variance": 0.0, "aicc": -math.inf, "status": "perfect_fit"}
    log_likelihood = -n / 2 * (math.log(2 * math.pi * found["variance"]) + 1)
    aic = 2 * k - 2 * log_likelihood
    aicc = aic + 2 * k * (k + 1) / (n - k - 1) if n > k + 1 else math.inf
    return row | {"log_likelihood": log_likelihood, "aic": aic, "aicc": aicc}


def fit_models(series: DataFrame, id_col: str, value_col: str, order: tuple[int, int, int] | None = None,
               constant: bool | None = None, most: int = 3) -> DataFrame:
    """One ARIMA model per series id: of all orders with ``p + q <= most``, the one with the lowest AICc.

    ``order`` pins (p, d, q), and ``constant`` whether there is a mean or drift.
    Every series gets a row; see ``series_rows`` for missing years and values. A
    series with NULL values alone has the status ``no_values`` and NULL statistics.
    """
    orders = [(order[0], order[2])] if order else [(p, q) for p in range(most + 1) for q in range(most + 1 - p)]
    tried = [(p, q, c) for p, q in orders for c in ([constant] if constant is not None else [True, False])]
    d = order[1] if order else None

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in FITTED.items()))
    def fitted(y: pd.Series, p: pd.Series, q: pd.Series, c: pd.Series) -> pd.DataFrame:
        rows = [candidate([float(v) for v in own], *tried, d) or {} for own, *tried in zip(y, p, q, map(bool, c))]
        return pd.DataFrame(rows, columns=list(FITTED)).astype(object).where(lambda t: t.notna(), None)

    # Spark may evaluate a deterministic function again for each use of its result.
    fitted = fitted.asNondeterministic()
    # The rows are tiny but fitting them is not: a number of partitions of their own keeps them spread.
    spark = series.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    rows = series_rows(series, id_col, value_col)
    choices = F.explode(F.array(*(F.struct(F.lit(p).alias("p"), F.lit(q).alias("q"), F.lit(c).alias("c")) for p, q, c in tried)))
    spread = rows.where("y is not null").select("*", choices.alias("try")).select("*", "try.*").repartition(parts, "id", "p", "q", "c")
    best = (
        spread.withColumn("m", fitted("y", "p", "q", "c")).where("m.rank is not null")
        .groupBy("id", "first_year", "last_year")
        .agg(F.min_by(F.struct("p", "q", "c", "m", F.size("y").alias("n")),
                      F.struct("m.rank", "m.aicc", F.col("p") + F.col("q") + F.col("c").cast("int"), "p", "c")).alias("best"))
        .select("id", "first_year", "last_year", "best.*")
    )
    best = best.unionByName(rows.where("y is null").select(
        "id", "first_year", "last_year", F.lit(0).alias("n"), F.struct(F.lit(NO_VALUES).alias("status")).alias("none")
    ), allowMissingColumns=True)
    finite = F.when(F.abs("m.aicc") < float("inf"), F.col("m.aicc"))
    return best.select(
        F.col("id").alias(id_col), F.col("p").alias("non_seasonal_p"), F.col("m.d").alias("non_seasonal_d"),
        F.col("q").alias("non_seasonal_q"), F.col("c").alias("has_constant"),
        *(f"m.{name}" for name in ("constant", "ar", "ma", "tail", "recent", "shocks", "variance", "log_likelihood", "aic")),
        finite.alias("aicc"), F.col("n").alias("n_obs"), "first_year", "last_year",
        F.coalesce("m.status", "none.status").alias("status"),
    )


def evaluate(models: DataFrame, id_col: str) -> DataFrame:
    """Fit statistics per series: orders, drift flag, likelihood, AIC, variance."""
    return models.select(
        id_col, "non_seasonal_p", "non_seasonal_d", "non_seasonal_q",
        (F.col("has_constant") & (F.col("non_seasonal_d") == 1)).alias("has_drift"),
        "log_likelihood", F.col("aic").alias("AIC"), "variance", "status",
    )


def metric_means(evaluation: DataFrame, prefix: str) -> DataFrame:
    """Mean over series of each fit statistic, as (metric, value) rows.

    Missing statistics (NULL or NaN) are skipped, as is a column that is absent.
    """
    wanted = ["non_seasonal_p", "non_seasonal_d", "non_seasonal_q", "log_likelihood", "AIC", "variance"]
    present = [c for c in wanted if c in evaluation.columns]
    means = evaluation.agg(*[
        F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(f"{prefix}_mean_{c}")
        for c in present
    ])
    return means.unpivot([], [f"{prefix}_mean_{c}" for c in present], "metric", "value")


def forecast(models: DataFrame, id_col: str, horizon: int = 5, level: float = 0.99) -> DataFrame:
    """``horizon`` yearly forecasts per series with standard errors and intervals.

    A series that was too short for a model keeps its last value, without
    standard errors. The forecasts of a series without any value are NULL.
    """

    @F.pandas_udf("array<struct<forecast_value double, standard_error double>>")
    def ahead(constant: pd.Series, ar: pd.Series, ma: pd.Series, tail: pd.Series, recent: pd.Series, shocks: pd.Series,
              variance: pd.Series) -> pd.Series:
        steps = []
        for c, a, m, t, r, s, v in zip(constant, ar, ma, tail, recent, shocks, variance):
            if pd.isna(c):
                steps.append([(None, None)] * horizon)
            elif pd.isna(v):
                steps.append([(float(t[-1]), None)] * horizon)
            else:
                steps.append(list(zip(arima.path(horizon, a, m, c, t, r, s), arima.spread(horizon, a, m, len(t), v))))
        return pd.Series(steps)

    columns = ["constant", "ar", "ma", "tail", "recent", "shocks", "variance"]
    steps = models.select(id_col, "last_year", F.posexplode(ahead(*columns)).alias("_step", "_ahead"))
    out = steps.select(
        id_col, year_start_timestamp(F.col("last_year") + F.col("_step") + 1).alias("forecast_timestamp"), "_ahead.*")
    return with_intervals(out, "forecast_value", level)


def registry_version() -> str:
    """The version of a newly published model: a number that grows with time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")[:18]


def publish_model(registry: str, name: str, models: DataFrame) -> None:
    """Add a model table to the folder ``registry`` under ``name``, as its newest version."""
    models.write.mode("overwrite").parquet(os.path.join(registry, name, f"version={registry_version()}"))


def latest_model(spark: SparkSession, registry: str, name: str) -> DataFrame:
    """All series of the newest published version of model ``name``."""
    table = spark.read.parquet(os.path.join(registry, name))
    newest = table.agg(F.max("version").alias("version"))
    return table.join(newest, "version", "left_semi").withColumn("model_name", F.lit(name))


def backtest_one_step(series: DataFrame, id_col: str, value_col: str, holdout_year: int, level: float = 0.99,
                      order=None, constant=None) -> DataFrame:
    """Fit on the years before ``holdout_year`` and score the one-step forecast.

    Series qualify when their training part ends the year before and the
    holdout year has a value. One row per series: the actual value, the
    forecast, the absolute error and whether the actual lies inside the
    interval (bounds included).
    """
    hold = F.lit(f"{holdout_year:04d}-01-01").cast("date")
    fitted = fit_models(series.where(F.col("year") < hold), id_col, value_col, order, constant)
    usable = (F.col("last_year") == holdout_year - 1) & (F.col("status") != NO_VALUES)
    fc = forecast(fitted.where(usable), id_col, 1, level)
    actual = series.where((F.col("year") == hold) & F.col(value_col).isNotNull()).select(
        F.col(id_col).cast("string").alias("_id"), F.col(value_col).alias("actual")
    )
    joined = fc.join(actual, fc[id_col].eqNullSafe(actual["_id"]))
    return joined.select(
        id_col, "actual", F.col("forecast_value").alias("forecast"),
        F.abs(F.col("actual") - F.col("forecast_value")).alias("abs_error"),
        ((F.col("actual") >= F.col("prediction_interval_lower_bound"))
         & (F.col("actual") <= F.col("prediction_interval_upper_bound"))).alias("inside"),
    )
