"""Ready-to-run jobs: geocoding, customer enrichment and market segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators import geo, segmentation
from salesatlas.plans.context import Run


def parse_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """City and country parts of each stored geocoding request."""
    return geo.parse_places(Run(spark, source_dir).extract("geocode_replies"))


def flatten_geocode_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best candidate's coordinates from each stored geocoding reply."""
    return geo.flatten_geocode_replies(Run(spark, source_dir).extract("geocode_replies"))


def best_gazetteer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best gazetteer candidate per (city, country)."""
    return geo.best_gazetteer_match(Run(spark, source_dir).extract("gazetteer"))


def geocode_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coordinates of every customer place, written as CSV and read back."""
    return Run(spark, source_dir).coordinates_file()


def enrich_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extended customer table: repaired customers, coordinates and descriptions."""
    run = Run(spark, source_dir)
    return run.publish("enrich_customers", run.enriched)


def customers_without_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """City values that stay without coordinates, with customer counts."""
    return geo.customers_without_coordinates(Run(spark, source_dir).enriched)


def standardize_coordinates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Located customer points with z-scored coordinates."""
    return segmentation.standardize_coordinates(Run(spark, source_dir).points)


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four named geographic markets by k-means; stores model and table."""
    run = Run(spark, source_dir)
    return run.publish("segment_customers", run.segments)


def segment_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Centre and number of points of each market."""
    return segmentation.segment_centroids(Run(spark, source_dir).segments)


def segmentation_cost_by_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lowest k-means cost of the standardized points for k = 2..8."""
    run = Run(spark, source_dir)
    return segmentation.segmentation_cost_by_k(spark, run.points)


def score_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every extended-customer row scored with the stored segment model."""
    run = Run(spark, source_dir)
    run.segment_model  # fits and stores the model
    model = segmentation.load_model(spark, run.path("models", "segments"))
    return run.publish("score_customer_segments", segmentation.score_customer_segments(run.enriched, model))


def suggest_city_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closest known city for every customer city that stays without coordinates."""
    run = Run(spark, source_dir)
    return geo.suggest_city_repairs(geo.customers_without_coordinates(run.enriched), run.extract("gazetteer"))
