"""Sales forecasts per product and country that add up to those of countries and of everything.

Each series is forecast by itself first. The forecasts of a year are then moved
as little as possible, by the sum of squares over all series, until they add up.
Since products belong to one country and countries to one total, the solution
has a closed form made of sums per country and per year: no matrix is needed,
however many products there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.forecasting import models

LEVELS = ("product", "country", "total")
KEYS = {"level": "string", "country": "string", "prod_descr": "string"}


def hierarchy_series(yearly: DataFrame, end_year: int) -> DataFrame:
    """Yearly sales ``(country, prod_descr, year, total_sales)`` as the series ``(series, year, total_sales)`` of all levels.

    ``series`` names a series by its level, country and description as JSON,
    where a missing field is NULL. A year without known sales counts as zero,
    and every series reaches ``end_year``.
    """
    end = F.lit(f"{end_year:04d}-01-01").cast("date")
    sold = yearly.select("country", "prod_descr", "year", F.coalesce("total_sales", F.lit(0)).alias("total_sales"))
    last = sold.select("country", "prod_descr", end.alias("year"), F.lit(0).alias("total_sales")).distinct()
    product = F.struct(F.lit("product").alias("level"), "country", "prod_descr")
    country = F.struct(F.lit("country").alias("level"), "country")
    total = F.struct(F.lit("total").alias("level"))
    series = F.explode(F.array(*map(F.to_json, (product, country, total)))).alias("series")
    rows = sold.unionByName(last).groupBy("country", "prod_descr", "year").agg(F.sum("total_sales").alias("total_sales"))
    return rows.select(series, "year", "total_sales").groupBy("series", "year").agg(F.sum("total_sales").alias("total_sales"))


def base_forecasts(series: DataFrame, horizon: int) -> DataFrame:
    """``(level, country, prod_descr, year, base_forecast)`` of each series by a model of its own."""
    found = models.forecast(models.fit_models(series, "series", "total_sales"), "series", horizon)
    key = F.from_json("series", ", ".join(f"{name} {kind}" for name, kind in KEYS.items()))
    return found.select(key.alias("key"), F.to_date("forecast_timestamp").alias("year"), F.col("forecast_value").alias("base_forecast")
                        ).select("key.*", "year", "base_forecast")


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def reconciled(base: DataFrame) -> DataFrame:
    """Add ``forecast``: of all values that add up, those nearest to ``base_forecast`` in each year.

    With n products in a country, whose forecasts sum to s, and its own forecast
    B, the country alone would settle at (s + n B) / (n + 1). A total that is too
    high by e moves it by e n / (n + 1) more, and each product takes the same
    part of what its country and the total are off.
    """
    products, countries, total = (base.where(F.col("level") == level) for level in LEVELS)
    sums = products.groupBy(F.col("country").alias("_country"), F.col("year").alias("_year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("base_forecast").alias("s"))
    alone = countries.join(sums, _same("country", "_country") & (F.col("year") == F.col("_year"))).select(
        "country", "year", F.col("base_forecast").alias("own"),
        ((F.col("s") + F.col("n") * F.col("base_forecast")) / (F.col("n") + 1)).alias("settled"),
        (F.col("n") / (F.col("n") + 1)).alias("share"))
    whole = alone.groupBy("year").agg(F.sum("settled").alias("settled"), F.sum("share").alias("share")).join(
        total.select("year", F.col("base_forecast").alias("own")), "year")
    top = ((F.col("settled") + F.col("share") * F.col("own")) / (1 + F.col("share")))
    excess = whole.select("year", (top - F.col("own")).alias("excess"))
    value = F.col("settled") - F.col("share") * F.col("excess")
    moved = alone.join(excess, "year").select(
        F.col("country").alias("_country"), F.col("year").alias("_year"), value.alias("country_value"),
        (value - F.col("own") + F.col("excess")).alias("off"))
    off = products.join(moved, _same("country", "_country") & (F.col("year") == F.col("_year")))
    settled = countries.join(moved, _same("country", "_country") & (F.col("year") == F.col("_year")))
    columns = [*KEYS, "year", "base_forecast"]
    return (
        off.select(*columns, (F.col("base_forecast") - F.col("off")).alias("forecast"))
        .unionByName(settled.select(*columns, F.col("country_value").alias("forecast")))
        .unionByName(total.join(excess, "year").select(*columns, (F.col("base_forecast") + F.col("excess")).alias("forecast")))
    )
