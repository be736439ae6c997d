"""Entry points of the two planning workflows.

Both take every input as an argument, write each output table under one
folder, and keep a progress ledger: a restart after a stop skips the outputs
already written and resumes at the first unfinished one, while a fresh run
(``resume=False``) replaces all of them. Later steps read the stored tables
of earlier steps, so a resumed run continues from exactly what was written.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.forecasting import drift, models
from salesatlas.operators import cleaning, demand, geo, markets, segmentation
from salesatlas.plans.context import COUNTRIES, END_YEAR, FORECAST_YEAR, LEVEL, PERIOD, SEGMENTS, START_YEAR, Run
from salesatlas.plans.forecast_jobs import MATERIAL_MODEL, SALES_MODEL
from salesatlas.sources.extracts import read_extract
from salesatlas.sources.schemas import COORDINATES
from salesatlas.sources.tables import path_exists, read_csv, replace_table, workspace, write_csv

PROGRESS_SCHEMA = T.StructType([
    T.StructField("output_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


class Ledger:
    """Which outputs of a run are finished, stored next to them."""

    def __init__(self, spark: SparkSession, root: str, resume: bool):
        self.spark = spark
        self.path = os.path.join(root, "_progress")
        self.done: dict[str, int] = {}
        if resume and path_exists(spark, self.path):
            for r in spark.read.schema(PROGRESS_SCHEMA).parquet(self.path).collect():
                self.done[r.output_name] = r.row_count
        self.attempt = dt.datetime.now(dt.timezone.utc).isoformat()

    def record(self, name: str, rows: int) -> None:
        self.done[name] = rows
        row = self.spark.createDataFrame([(name, rows, self.attempt)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def reset(self) -> None:
        self.spark.createDataFrame([], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.path)


def _step(spark: SparkSession, ledger: Ledger, root: str, name: str, build: Callable[[], DataFrame],
          stop_before: str | None) -> DataFrame:
    path = os.path.join(root, name)
    if name in ledger.done:
        return spark.read.parquet(path)
    if stop_before == name:
        raise InterruptedError(f"stopped before {name}")
    # The row count is observed while the table is written: no second pass.
    rows = Observation(f"rows_{name}")
    stored = replace_table(build().observe(rows, F.count(F.lit(1)).alias("n")), path)
    ledger.record(name, int(rows.get["n"]))
    return stored


def _summary(spark: SparkSession, ledger: Ledger, names: list[str]) -> DataFrame:
    rows = [(n, int(ledger.done[n])) for n in names]
    return spark.createDataFrame(rows, "output_name string, row_count bigint")


SEGMENTATION_OUTPUTS = [
    "clean_material_amounts", "repair_city_names", "geocode_places", "enrich_customers",
    "segment_customers", "customers_per_region", "revenue_per_region", "primary_market",
]


def market_segmentation_run(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                            resume: bool = False, k: int = SEGMENTS, stop_before: str | None = None) -> DataFrame:
    """Clean, repair, geocode, enrich, segment and measure markets.

    Writes the eight tables and the segment model under ``out_dir`` and
    returns one row per table with its row count.
    """
    root = out_dir or os.path.join(workspace(spark, source_dir), "segmentation_run")
    ledger = Ledger(spark, root, resume)
    if not resume:
        ledger.reset()

    def extract(name):
        return read_extract(spark, source_dir, name)

    def step(name, build):
        return _step(spark, ledger, root, name, build, stop_before)

    step("clean_material_amounts", lambda: cleaning.clean_material_amounts(extract("product_mat")))
    repaired = step("repair_city_names", lambda: cleaning.repair_city_names(extract("customer_attr")))

    def coordinates():
        coords = geo.geocode_places(repaired, extract("gazetteer"))
        csv_path = os.path.join(root, "exports", "coordinates")
        write_csv(coords, csv_path)
        return read_csv(spark, csv_path, COORDINATES)

    coords = step("geocode_places", coordinates)
    enriched = step("enrich_customers", lambda: geo.enrich_customers(repaired, coords, extract("customer_text")))

    def segments():
        points = segmentation.located_points(enriched)
        model = segmentation.fit_segments(points, k=k)
        segmentation.save_model(spark, model, os.path.join(root, "models", "segments"))
        return segmentation.segment_customers(points, model)

    segs = step("segment_customers", segments)
    merged = Run(spark, source_dir)
    orders, items = merged.current_orders, merged.current_items
    customers = step("customers_per_region", lambda: markets.customers_per_region(segs, orders))
    revenue = step("revenue_per_region",
                   lambda: markets.revenue_per_region(segs, markets.customer_revenue(items, orders)))
    step("primary_market", lambda: markets.primary_market(revenue, customers))
    return _summary(spark, ledger, SEGMENTATION_OUTPUTS)


FORECASTING_OUTPUTS = [
    "sales_facts", "material_facts", "sales_evaluation", "material_evaluation",
    "sales_forecast_period", "material_forecast_period", "sales_forecast_year", "material_forecast_year",
]

MATERIAL_COLUMNS = [
    "prod_descr", "mat_id", "year", "total_materials_required", "standard_error", "confidence_level",
    "prediction_interval_lower_bound", "prediction_interval_upper_bound",
    "confidence_interval_lower_bound", "confidence_interval_upper_bound",
]


def forecasting_run(spark: SparkSession, source_dir: str, countries=COUNTRIES, start_year: int = START_YEAR,
                    end_year: int = END_YEAR, period: int = PERIOD, forecast_year: int = FORECAST_YEAR,
                    run_id: str = "standard", out_dir: str | None = None, resume: bool = False,
                    stop_before: str | None = None, material_period: int = PERIOD,
                    notes: dict[str, str] | None = None) -> DataFrame:
    """Prepare facts, train and evaluate both models, forecast, and record the run.

    ``period`` years of sales and ``material_period`` years of material needs
    are forecast. ``notes`` are recorded with the run's parameters.

    Everything goes under ``<out_dir>/run_id=<run_id>``: a rerun with the same
    id replaces only that run. The two model tables are trained once per run
    and stored; parameters, metric means and a description are recorded. Both
    models are published by name; ``latest_models`` reads them.
    """
    horizon_year = drift.horizon_for_year(end_year, forecast_year)
    base = out_dir or os.path.join(workspace(spark, source_dir), "forecasting_runs")
    root = os.path.join(base, f"run_id={run_id}")
    ledger = Ledger(spark, root, resume)
    if not resume:
        ledger.reset()

    def extract(name):
        return read_extract(spark, source_dir, name)

    def step(name, build):
        return _step(spark, ledger, root, name, build, stop_before)

    merged = Run(spark, source_dir)
    bom = merged.cleaned_bom
    sales = step("sales_facts", lambda: demand.sales_facts(
        extract("customer_attr"), merged.current_orders, merged.current_items, extract("product_text"), countries))
    write_csv(sales, os.path.join(root, "exports", "sales_facts"), "gzip")
    mats = step("material_facts", lambda: demand.material_facts(sales, bom))
    write_csv(mats, os.path.join(root, "exports", "material_facts"), "gzip")

    def model(name, build):
        path = os.path.join(root, "models", name)
        if name in ledger.done:
            return spark.read.parquet(path)
        rows = Observation(f"rows_{name}")
        stored = replace_table(build().observe(rows, F.count(F.lit(1)).alias("n")), path)
        ledger.record(name, int(rows.get["n"]))
        return stored

    sales_model = model("sales_model", lambda: models.fit_models(
        demand.yearly_sales(sales, start_year, end_year), "prod_descr", "total_sales"))
    material_model = model("material_model", lambda: models.fit_models(
        demand.yearly_material_needs(sales, bom, start_year, end_year), "mat_id", "total_materials_required"))
    sales_eval = step("sales_evaluation", lambda: models.evaluate(sales_model, "prod_descr"))
    mat_eval = step("material_evaluation", lambda: models.evaluate(material_model, "mat_id"))
    pairs = demand.sold_material_products(sales, bom)

    def material_forecast(h):
        fc = models.forecast(material_model, "mat_id", h, LEVEL).withColumnsRenamed(
            {"forecast_timestamp": "year", "forecast_value": "total_materials_required"})
        return fc.join(pairs, "mat_id").select(*MATERIAL_COLUMNS)

    step("sales_forecast_period", lambda: models.forecast(sales_model, "prod_descr", period, LEVEL))
    step("material_forecast_period", lambda: material_forecast(material_period))
    step("sales_forecast_year", lambda: drift.forecast_for_year(
        models.forecast(sales_model, "prod_descr", horizon_year, LEVEL), end_year, forecast_year))
    step("material_forecast_year", lambda: drift.forecast_for_year(
        material_forecast(horizon_year), end_year, forecast_year, time_col="year"))

    record = (
        models.metric_means(sales_eval, "sales").unionByName(models.metric_means(mat_eval, "materials"))
        .select(F.col("metric").alias("name"), F.col("value").cast("string").alias("value"),
                F.lit("metric").alias("kind"))
        .unionByName(spark.createDataFrame([
            ("model_type", "ARIMA", "param"), ("auto_arima", "True", "param"), ("time_series", "Year", "param"),
            ("countries", ",".join(countries), "param"), ("training_start_year", str(start_year), "param"),
            ("training_end_year", str(end_year), "param"),
            ("sales_period", str(period), "param"), ("material_period", str(material_period), "param"),
            ("forecast_year", str(forecast_year), "param"),
            *((name, value, "param") for name, value in (notes or {}).items()),
            ("description", "Forecasting workflow using automatic ARIMA models", "tag"),
        ], "name string, value string, kind string"))
    )
    replace_table(record, os.path.join(root, "_record"))
    registry = os.path.join(workspace(spark, source_dir), "registry")
    for name, fitted in ((SALES_MODEL, sales_model), (MATERIAL_MODEL, material_model)):
        if name not in ledger.done:
            models.publish_model(registry, name, fitted)
            ledger.record(name, 1)
    return _summary(spark, ledger, FORECASTING_OUTPUTS)


def countries_of_market(coordinates: DataFrame, model: segmentation.SegmentModel, region: str) -> list[str]:
    """Countries of the geocoded places that lie in a market, in ascending order.

    The place's own country counts, so a customer of a namesake city abroad adds none.
    """
    placed = coordinates.where(segmentation.assign_segments(coordinates, model) == region)
    return [r.country for r in placed.select("country").distinct().orderBy("country").collect()]


def market_planning_run(spark: SparkSession, source_dir: str, start_year: int = START_YEAR, end_year: int = END_YEAR,
                        period: int = 7, forecast_year: int = FORECAST_YEAR, run_id: str = "standard",
                        out_dir: str | None = None, resume: bool = False, stop_before: str | None = None) -> DataFrame:
    """Find the primary market, take its countries, and forecast their sales and material needs.

    Segmentation and forecasts write their outputs to one folder,
    ``<out_dir>/run_id=<run_id>``, with one ledger: a restart after a stop in
    either resumes at the first unfinished output, with the market that was
    found before. Market, countries and parameters are recorded with the run.
    Returns one row per forecasting output; without a primary market there are none.
    """
    base = out_dir or os.path.join(workspace(spark, source_dir), "planning_runs")
    root = os.path.join(base, f"run_id={run_id}")
    market_segmentation_run(spark, source_dir, root, resume=resume, stop_before=stop_before)
    best = spark.read.parquet(os.path.join(root, "primary_market")).first()
    if best is None:
        return spark.createDataFrame([], "region string, countries string, output_name string, row_count bigint")
    model = segmentation.load_model(spark, os.path.join(root, "models", "segments"))
    countries = countries_of_market(spark.read.parquet(os.path.join(root, "geocode_places")), model, best.region)
    # The segmentation has begun the ledger; its outputs are done in any case.
    outputs = forecasting_run(
        spark, source_dir, countries, start_year, end_year, period, forecast_year, run_id, base, resume=True,
        stop_before=stop_before, notes={"market": best.region},
    )
    named = [F.lit(best.region).alias("region"), F.lit(",".join(countries)).alias("countries")]
    return outputs.select(*named, "output_name", "row_count")
