"""Ready-to-run jobs: drift baselines, ARIMA models, forecasts and reports.

The ARIMA jobs follow the planning workflow: train one model per series and
store the model table, evaluate it, forecast a period or one calendar year,
and summarize the fit statistics. Models are also published to a registry
folder under a name and a version, and read back by name.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesatlas.forecasting import drift, hierarchy, models, refresh
from salesatlas.operators import demand
from salesatlas.plans.context import SALES_EXTRACTS, STANDARD_PLAN, Plan, Run
from salesatlas.sources.extracts import extracts_state
from salesatlas.sources.tables import path_exists

SALES_MODEL = "Sales_Model"
MATERIAL_MODEL = "Material_Model"

MATERIAL_FORECAST_COLUMNS = [
    "prod_descr", "mat_id", "year", "total_materials_required", "standard_error", "confidence_level",
    "prediction_interval_lower_bound", "prediction_interval_upper_bound",
    "confidence_interval_lower_bound", "confidence_interval_upper_bound",
]


# Drift baseline.
def _sales_drift(run: Run, horizon: int) -> DataFrame:
    filled = demand.fill_inner_years(run.yearly_sales(), "prod_descr", "total_sales")
    return drift.drift_forecast(drift.drift_models(filled, "prod_descr", "total_sales"), "prod_descr", horizon, run.plan.level)


def _materials_drift(run: Run, horizon: int) -> DataFrame:
    filled = demand.fill_inner_years(run.yearly_materials(), "mat_id", "total_materials_required")
    fitted = drift.drift_models(filled, "mat_id", "total_materials_required")
    return drift.drift_forecast(fitted, "mat_id", horizon, run.plan.level, time_col="year",
                                value_col="total_materials_required")


def forecast_sales_drift(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Five-year random-walk-with-drift sales forecast per product description."""
    return _sales_drift(Run(spark, source_dir, plan=plan), plan.period)


def forecast_materials_drift(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Five-year random-walk-with-drift demand forecast per material."""
    return _materials_drift(Run(spark, source_dir, plan=plan), plan.period)


def forecast_sales_drift_for_year(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Drift sales forecast for the target year per product description."""
    run = Run(spark, source_dir, plan=plan)
    horizon = drift.horizon_for_year(plan.end_year, plan.forecast_year)
    return drift.forecast_for_year(_sales_drift(run, horizon), plan.end_year, plan.forecast_year)


def forecast_materials_by_product_drift(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Drift material forecasts listed under each product description; exported."""
    run = Run(spark, source_dir, plan=plan)
    pairs = _material_products(run)
    out = (
        _materials_drift(run, plan.period).join(pairs, "mat_id")
        .select(*MATERIAL_FORECAST_COLUMNS)
        .orderBy(F.col("prod_descr").asc_nulls_first(), "mat_id", "year")
    )
    run.export_csv("forecast_materials_by_product_drift", out)
    return out


def backtest_sales_drift(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """One-year-ahead drift forecast of the last training year, scored."""
    run = Run(spark, source_dir, plan=plan)
    filled = demand.fill_inner_years(run.yearly_sales(), "prod_descr", "total_sales")
    return drift.backtest_one_step(filled, "prod_descr", "total_sales", plan.end_year, plan.level)


def _backtest_both(filled: DataFrame, id_col: str, value_col: str, plan: Plan) -> DataFrame:
    """ARIMA and drift one-step backtests of the last training year, side by side."""
    arima = models.backtest_one_step(filled, id_col, value_col, plan.end_year, plan.level)
    baseline = drift.backtest_one_step(filled, id_col, value_col, plan.end_year, plan.level).select(
        F.col(id_col).cast("string").alias("_id"), F.col("forecast").alias("drift_forecast"),
        F.col("abs_error").alias("drift_abs_error"),
    )
    return arima.join(baseline, arima[id_col].eqNullSafe(baseline["_id"]), "left").drop("_id")


def backtest_sales_arima(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Held-out accuracy of the automatic ARIMA sales model, beside the drift baseline.

    Both models are fitted on the training years before the last one and
    forecast that year; the table compares their errors per description.
    """
    run = Run(spark, source_dir, plan=plan)
    return _backtest_both(demand.fill_inner_years(run.yearly_sales(), "prod_descr", "total_sales"),
                          "prod_descr", "total_sales", plan)


def backtest_materials_arima(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Held-out accuracy of the automatic ARIMA material model, beside the drift baseline."""
    run = Run(spark, source_dir, plan=plan)
    filled = demand.fill_inner_years(run.yearly_materials(), "mat_id", "total_materials_required")
    return _backtest_both(filled, "mat_id", "total_materials_required", plan)


def forecast_accuracy_summary(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Mean absolute error and interval coverage of both forecasting methods.

    One row per series kind (sales, materials) and method (arima, drift)
    from the one-step backtests of the last training year: the number of
    series scored, their mean absolute error, and the share of actual
    values inside the 0.99 interval.
    """
    run = Run(spark, source_dir, plan=plan)
    inputs = [
        ("sales", demand.fill_inner_years(run.yearly_sales(), "prod_descr", "total_sales"),
         "prod_descr", "total_sales"),
        ("materials", demand.fill_inner_years(run.yearly_materials(), "mat_id", "total_materials_required"),
         "mat_id", "total_materials_required"),
    ]
    parts = []
    for kind, filled, id_col, value_col in inputs:
        for method, scored in (
            ("arima", models.backtest_one_step(filled, id_col, value_col, plan.end_year, plan.level)),
            ("drift", drift.backtest_one_step(filled, id_col, value_col, plan.end_year, plan.level)),
        ):
            parts.append(scored.agg(
                F.lit(kind).alias("series_kind"), F.lit(method).alias("method"),
                F.count(F.lit(1)).alias("series"),
                F.avg("abs_error").alias("mean_abs_error"),
                F.avg(F.col("inside").cast("double")).alias("coverage"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ARIMA models.
def _model(run: Run, name: str, refit: bool = False) -> DataFrame:
    """The stored model table ``name``, fitted when there is none for these extracts and plan."""
    plan = run.plan

    def fitted() -> DataFrame:
        if name == SALES_MODEL:
            return models.fit_models(run.yearly_sales(), "prod_descr", "total_sales")
        return models.fit_models(run.yearly_materials(), "mat_id", "total_materials_required")

    extracts = SALES_EXTRACTS if name == SALES_MODEL else [*SALES_EXTRACTS, "product_mat"]
    return run.kept(name, extracts, fitted, plan.countries, plan.start_year, plan.end_year, models.MODEL_LAYOUT,
                    renew=refit)


def _material_products(run: Run) -> DataFrame:
    """The stored pairs of material and product description."""
    return run.kept("material_products", [*SALES_EXTRACTS, "product_mat"], run.material_products, run.plan.countries)


def train_sales_forecast_model(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """One automatic ARIMA per product description; stored and published."""
    run = Run(spark, source_dir, plan=plan)
    stored = _model(run, SALES_MODEL, refit=True)
    models.publish_model(run.path("registry"), SALES_MODEL, stored)
    return stored


def train_material_forecast_model(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """One automatic ARIMA per material; stored and published."""
    run = Run(spark, source_dir, plan=plan)
    stored = _model(run, MATERIAL_MODEL, refit=True)
    models.publish_model(run.path("registry"), MATERIAL_MODEL, stored)
    return stored


def evaluate_sales_model(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Fit statistics of the stored sales model, exported as CSV."""
    run = Run(spark, source_dir, plan=plan)
    out = models.evaluate(_model(run, SALES_MODEL), "prod_descr")
    run.export_csv("sales_evaluation", out)
    return out


def evaluate_material_model(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Fit statistics of the stored material model, exported as CSV."""
    run = Run(spark, source_dir, plan=plan)
    out = models.evaluate(_model(run, MATERIAL_MODEL), "mat_id")
    run.export_csv("material_evaluation", out)
    return out


def sales_forecast(model_table: DataFrame, horizon: int, level: float) -> DataFrame:
    return models.forecast(model_table, "prod_descr", horizon, level)


def material_forecast_by_product(model_table: DataFrame, pairs: DataFrame, horizon: int, level: float) -> DataFrame:
    """Material forecasts repeated under every product description using the material."""
    fc = models.forecast(model_table, "mat_id", horizon, level).withColumnsRenamed(
        {"forecast_timestamp": "year", "forecast_value": "total_materials_required"}
    )
    return fc.join(pairs, "mat_id").select(*MATERIAL_FORECAST_COLUMNS).orderBy(
        F.col("prod_descr").asc_nulls_first(), "mat_id", "year"
    )


def forecast_sales_period(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Sales forecasts for the planning period from the stored sales model."""
    run = Run(spark, source_dir, plan=plan)
    return sales_forecast(_model(run, SALES_MODEL), plan.period, plan.level)


def forecast_materials_period(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Five-year material forecasts under each product description."""
    run = Run(spark, source_dir, plan=plan)
    pairs = _material_products(run)
    return material_forecast_by_product(_model(run, MATERIAL_MODEL), pairs, plan.period, plan.level)


def forecast_sales_for_year(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Sales forecast for the target calendar year per product description."""
    run = Run(spark, source_dir, plan=plan)
    horizon = drift.horizon_for_year(plan.end_year, plan.forecast_year)
    fc = sales_forecast(_model(run, SALES_MODEL), horizon, plan.level)
    return drift.forecast_for_year(fc, plan.end_year, plan.forecast_year)


def forecast_materials_for_year(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Material forecast for the target calendar year under each product description."""
    run = Run(spark, source_dir, plan=plan)
    horizon = drift.horizon_for_year(plan.end_year, plan.forecast_year)
    pairs = _material_products(run)
    fc = material_forecast_by_product(_model(run, MATERIAL_MODEL), pairs, horizon, plan.level)
    return drift.forecast_for_year(fc, plan.end_year, plan.forecast_year, time_col="year")


def material_needs_from_sales_forecast(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Material needs that follow from the sales forecasts, beside the forecasts of the materials themselves.

    One row per material and year of the period after its last year, for the
    drift baseline and for the stored models. A large gap between the two
    numbers of a method tells that sales and supply plans disagree.
    """
    run = Run(spark, source_dir, plan=plan)

    def values(forecasts: DataFrame, key: str, time: str, value: str, name: str) -> DataFrame:
        return forecasts.select(key, F.to_date(time).alias("year"), F.col(value).cast("double").alias(name))

    sales = values(_sales_drift(run, plan.period), "prod_descr", "forecast_timestamp", "forecast_value", "drift").unionByName(
        values(sales_forecast(_model(run, SALES_MODEL), plan.period, plan.level), "prod_descr", "forecast_timestamp",
               "forecast_value", "model"), allowMissingColumns=True)
    rates = demand.usage_rates(run.sales(), run.cleaned_bom, plan.start_year, plan.end_year)
    implied = demand.implied_needs(rates, sales, ["drift", "model"])
    found = [
        implied.withColumnsRenamed({"drift": "drift_implied_need", "model": "model_implied_need"}),
        values(_materials_drift(run, plan.period), "mat_id", "year", "total_materials_required", "drift_forecast"),
        values(models.forecast(_model(run, MATERIAL_MODEL), "mat_id", plan.period, plan.level), "mat_id",
               "forecast_timestamp", "forecast_value", "model_forecast"),
    ]
    columns = ["drift_implied_need", "drift_forecast", "model_implied_need", "model_forecast"]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    both = both.groupBy("mat_id", "year").agg(*(F.sum(c).alias(c) for c in columns))
    last = run.yearly_materials().groupBy("mat_id").agg(F.max("year").alias("last"))
    ahead = F.explode(F.sequence(F.lit(12), F.lit(12 * plan.period), F.lit(12)))
    years = last.select("mat_id", "last", ahead.alias("months")).select("mat_id", F.add_months("last", F.col("months")).alias("year"))
    return years.join(both, ["mat_id", "year"], "left").select("mat_id", "year", *columns)


def sales_forecast_hierarchy(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Sales forecasts per product and country that add up to those of each country and of everything.

    All countries are covered, whatever the plan's. The series' own forecasts
    are stored and used until an extract changes.
    """
    run = Run(spark, source_dir, plan=plan)

    def forecasts() -> DataFrame:
        sales = demand.sales_facts(run.extract("customer_attr"), run.current_orders, run.current_items,
                                   run.extract("product_text"), countries=None)
        yearly = demand.yearly_sales(sales, plan.start_year, plan.end_year, by=("country", "prod_descr"))
        return hierarchy.base_forecasts(hierarchy.hierarchy_series(yearly, plan.end_year), plan.period)

    base = run.kept("hierarchy_forecasts", SALES_EXTRACTS, forecasts, plan.start_year, plan.end_year, plan.period,
                    models.MODEL_LAYOUT)
    return hierarchy.reconciled(base)


def refreshed_sales_forecasts(run: Run, start_month: dt.date) -> DataFrame:
    """The stored states of ``refresh``, after the months of the change logs that aren't applied yet.

    A call that is stopped leaves nothing behind, and one without a new month
    reads what is stored. Rows that arrive late for an applied month count in
    the next one. Other customers, products or plans start afresh.
    """
    spark, plan = run.spark, run.plan
    fixed = repr((extracts_state(spark, run.source_dir, ["customer_attr", "product_text"]), plan, start_month))
    root = run.path("refreshed_forecasts", hashlib.sha1(fixed.encode()).hexdigest()[:16])
    logs = run.extract("sales_orders"), run.extract("order_items")
    both = logs[0].select("changed_at").unionByName(logs[1].select("changed_at"))
    newest = refresh.change_month(both.agg(F.max("changed_at").alias("changed_at"))).first().month
    last = refresh.applied_through(spark, root)
    first = refresh.next_month(last) if last else refresh.next_month(start_month, -1)
    through = max(newest or first, first)
    if last and (newest or last) <= last:
        return refresh.stored_rows(spark, root, last)
    changes = refresh.sales_changes(*logs, run.extract("customer_attr"), run.extract("product_text"), plan.countries,
                                    plan.start_year, plan.end_year, first)
    stored = refresh.current_states(refresh.stored_rows(spark, root, last)) if last else None
    rows = refresh.refitted(refresh.histories(changes), stored, plan.period, plan.level)
    rows.write.mode("overwrite").parquet(os.path.join(root, f"through={through}"))
    return refresh.stored_rows(spark, root, through)


def refresh_sales_forecasts(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN,
                            start_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """How each product's drift forecast for the target year moved, month by month, as order changes arrived."""
    rows = refreshed_sales_forecasts(Run(spark, source_dir, plan=plan), start_month)
    return refresh.forecast_moves(rows, start_month, plan.forecast_year)


def model_metric_means(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Mean fit statistics of both models, named by model and statistic."""
    run = Run(spark, source_dir, plan=plan)
    sales = models.metric_means(models.evaluate(_model(run, SALES_MODEL), "prod_descr"), "sales")
    mats = models.metric_means(models.evaluate(_model(run, MATERIAL_MODEL), "mat_id"), "materials")
    return sales.unionByName(mats)


def latest_models(spark: SparkSession, source_dir: str, name: str = SALES_MODEL) -> DataFrame:
    """The newest published version of model ``name``.

    Reading publishes nothing, unless no version exists yet: the stored model
    then becomes the first.
    """
    run = Run(spark, source_dir)
    if not path_exists(spark, run.path("registry", name)):
        models.publish_model(run.path("registry"), name, _model(run, name))
    return models.latest_model(spark, run.path("registry"), name)


def register_forecast_models(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Publish both stored models as new versions, and read them back by name."""
    run = Run(spark, source_dir, plan=plan)
    rows = []
    for name in (SALES_MODEL, MATERIAL_MODEL):
        models.publish_model(run.path("registry"), name, _model(run, name))
        newest = models.latest_model(spark, run.path("registry"), name)
        rows.append(newest.groupBy("model_name", F.col("version").cast("bigint").alias("version"))
                    .agg(F.count(F.lit(1)).alias("series")))
    return rows[0].unionByName(rows[1])


# Report tables.
def _report(actual: DataFrame, forecast: DataFrame, id_col: str, value_col: str) -> DataFrame:
    actual_rows = actual.select(
        id_col, F.year("year").alias("year"), F.lit("actual").alias("kind"),
        F.col(value_col).cast("double").alias(value_col),
    )
    forecast_rows = forecast.select(
        id_col, F.year("forecast_timestamp").alias("year"), F.lit("forecast").alias("kind"),
        F.col("forecast_value").alias(value_col), "standard_error",
        "prediction_interval_lower_bound", "prediction_interval_upper_bound",
    )
    return actual_rows.unionByName(forecast_rows, allowMissingColumns=True)


def sales_report(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Yearly actual sales and ARIMA forecasts with intervals per description."""
    run = Run(spark, source_dir, plan=plan)
    fc = sales_forecast(_model(run, SALES_MODEL), plan.period, plan.level)
    out = _report(run.yearly_sales(), fc, "prod_descr", "total_sales")
    return run.publish("sales_report", out)


def material_report(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Yearly actual material needs and ARIMA forecasts per material (summable)."""
    run = Run(spark, source_dir, plan=plan)
    fc = models.forecast(_model(run, MATERIAL_MODEL), "mat_id", plan.period, plan.level)
    out = _report(run.yearly_materials(), fc, "mat_id", "total_materials_required")
    return run.publish("material_report", out)

