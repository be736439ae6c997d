"""Random walk with drift: the closed-form baseline forecast, all in Spark SQL.

For a series y1..yn (n >= 2, no NULL), with differences d_t = y_t - y_{t-1}:
drift is the mean of d, the variance their population variance, the h-step
forecast yn + h * drift and its standard error sqrt(h * variance). Both
interval pairs are forecast -/+ z * standard error, not clipped at zero.

Each series is a handful of yearly rows, so the window that takes the
differences only ever holds one short series.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesatlas.functions.dates import year_start_timestamp


def z_value(level: float) -> float:
    """Two-sided normal quantile for a confidence level (2.5758... at 0.99)."""
    return NormalDist().inv_cdf(0.5 + level / 2.0)


def drift_models(series: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """One row per eligible series: last year and value, drift, variance."""
    ordered = Window.partitionBy(id_col).orderBy("year")
    value = F.col(value_col).cast("double")
    steps = series.withColumn("_diff", value - F.lag(value).over(ordered))
    return (
        steps.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("n_obs"),
            F.count(F.col(value_col)).alias("_filled"),
            F.max("year").alias("last_year"),
            F.max_by(value, F.col("year")).alias("last_value"),
            F.avg("_diff").alias("drift"),
            F.var_pop("_diff").alias("variance"),
        )
        .where((F.col("n_obs") >= 2) & (F.col("n_obs") == F.col("_filled")))
        .drop("_filled")
    )


def with_intervals(df: DataFrame, value_col: str, level: float) -> DataFrame:
    """Add confidence level and both interval pairs from value and standard error."""
    z = F.lit(z_value(level))
    lower = F.col(value_col) - z * F.col("standard_error")
    upper = F.col(value_col) + z * F.col("standard_error")
    return df.select(
        "*",
        F.lit(float(level)).alias("confidence_level"),
        lower.alias("prediction_interval_lower_bound"),
        upper.alias("prediction_interval_upper_bound"),
        lower.alias("confidence_interval_lower_bound"),
        upper.alias("confidence_interval_upper_bound"),
    )


def drift_forecast(models: DataFrame, id_col: str, horizon: int = 5, level: float = 0.99,
                   time_col: str = "forecast_timestamp", value_col: str = "forecast_value") -> DataFrame:
    """``horizon`` yearly steps per series from its own last year."""
    h = F.col("_h")
    stepped = models.select(id_col, "last_year", "last_value", "drift", "variance",
                            F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    out = stepped.select(
        id_col,
        year_start_timestamp(F.year("last_year") + h).alias(time_col),
        (F.col("last_value") + h * F.col("drift")).alias(value_col),
        F.sqrt(h * F.col("variance")).alias("standard_error"),
    )
    return with_intervals(out, value_col, level)


def forecast_for_year(forecasts: DataFrame, end_year: int, forecast_year: int,
                      time_col: str = "forecast_timestamp") -> DataFrame:
    """Keep the steps that fall in ``forecast_year``.

    The caller forecasts ``forecast_year - end_year + 1`` steps from each
    series' own last year, so series ending before ``end_year - 1`` have no
    step in the target year.
    """
    if forecast_year <= end_year:
        raise ValueError(f"forecast_year {forecast_year} must be after end_year {end_year}")
    return forecasts.where(F.year(time_col) == F.lit(forecast_year))


def horizon_for_year(end_year: int, forecast_year: int) -> int:
    if forecast_year <= end_year:
        raise ValueError(f"forecast_year {forecast_year} must be after end_year {end_year}")
    return forecast_year - end_year + 1


def backtest_one_step(filled: DataFrame, id_col: str, value_col: str, holdout_year: int,
                      level: float = 0.99) -> DataFrame:
    """Fit the drift model on years before ``holdout_year`` and score h = 1.

    Series qualify with a non-NULL value in the holdout year and a training
    part of at least two rows, without NULLs, ending the year before.
    """
    hold = F.lit(f"{holdout_year:04d}-01-01").cast("date")
    train = filled.where(F.col("year") < hold)
    models = drift_models(train, id_col, value_col).where(F.year("last_year") == holdout_year - 1)
    actual = filled.where((F.col("year") == hold) & F.col(value_col).isNotNull()).select(
        id_col, F.col(value_col).alias("actual")
    )
    fc = drift_forecast(models, id_col, horizon=1, level=level)
    joined = fc.join(actual, fc[id_col].eqNullSafe(actual[id_col])).select(
        fc[id_col], "actual", F.col("forecast_value").alias("forecast"),
        "prediction_interval_lower_bound", "prediction_interval_upper_bound",
    )
    return joined.select(
        id_col, "actual", "forecast",
        F.abs(F.col("actual") - F.col("forecast")).alias("abs_error"),
        ((F.col("actual") >= F.col("prediction_interval_lower_bound"))
         & (F.col("actual") <= F.col("prediction_interval_upper_bound"))).alias("inside"),
    )
