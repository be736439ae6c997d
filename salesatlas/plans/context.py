"""Shared inputs of the ready-to-run jobs.

A ``Run`` reads the raw extracts of one source folder and derives the common
intermediate tables once per job: current orders and lines, repaired
customers, coordinates, the extended customer table and the market segments.
Tables a job must keep are written under the workspace folder of that
source, replacing any earlier version whole. What many jobs share (the merged
change logs, forecast models) is written once for each state of the extracts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators import changelog, cleaning, demand, geo, segmentation
from salesatlas.sources.extracts import extracts_state, read_extract
from salesatlas.sources.schemas import COORDINATES
from salesatlas.functions.fingerprint import content_fingerprint
from salesatlas.sources.tables import (
    path_exists, read_csv, read_marker, replace_table, workspace, write_csv, write_marker,
)

# Standard parameters of the planning jobs.
COUNTRIES = ("DE", "FR")
START_YEAR = 2015
END_YEAR = 2023
PERIOD = 5
FORECAST_YEAR = 2026
LEVEL = 0.99
SEGMENTS = 4

# Extracts that the sales facts are made from.
SALES_EXTRACTS = ["customer_attr", "sales_orders", "order_items", "product_text"]


@dataclass(frozen=True)
class Plan:
    """What the demand and forecasting jobs cover."""

    countries: tuple[str, ...] = COUNTRIES
    start_year: int = START_YEAR
    end_year: int = END_YEAR
    period: int = PERIOD
    forecast_year: int = FORECAST_YEAR
    level: float = LEVEL


STANDARD_PLAN = Plan()


class Run:
    """Inputs and derived tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str | None = None,
                 plan: Plan = STANDARD_PLAN):
        self.spark = spark
        self.source_dir = source_dir
        self.plan = plan
        self.out_dir = out_dir or workspace(spark, source_dir)
        self._extracts: dict[str, DataFrame] = {}

    def extract(self, name: str) -> DataFrame:
        if name not in self._extracts:
            self._extracts[name] = read_extract(self.spark, self.source_dir, name)
        return self._extracts[name]

    def path(self, *parts: str) -> str:
        return os.path.join(self.out_dir, *parts)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` (replacing it) and read it back."""
        return replace_table(df, self.path("tables", name))

    def kept(self, name: str, extracts: list[str], build: Callable[[], DataFrame], *parameters: object,
             renew: bool = False) -> DataFrame:
        """Table ``name``, written once for each state of ``extracts`` and ``parameters``.

        A changed extract gives a new folder, so whoever reads the old table
        keeps it. Clear the folder ``kept`` as you would any cache.
        """
        state = repr((extracts_state(self.spark, self.source_dir, extracts), parameters))
        path = self.path("kept", name, hashlib.sha1(state.encode()).hexdigest()[:16])
        if renew or not path_exists(self.spark, os.path.join(path, "_SUCCESS")):
            return replace_table(build(), path)
        return self.spark.read.parquet(path)

    def export_csv(self, name: str, df: DataFrame, compression: str = "none") -> str:
        path = self.path("exports", name)
        write_csv(df, path, compression)
        return path

    # Change logs merged into current state.
    @cached_property
    def current_orders(self) -> DataFrame:
        """Sorted by date within files, so a range of years skips row groups."""
        return self.kept("current_orders", ["sales_orders"], lambda: changelog.current_orders(
            self.extract("sales_orders")).sortWithinPartitions("order_date"))

    @cached_property
    def current_items(self) -> DataFrame:
        return self.kept("current_order_items", ["order_items"], lambda: changelog.current_order_items(
            self.extract("order_items")))

    # Cleaning.
    @cached_property
    def repaired_customers(self) -> DataFrame:
        return cleaning.repair_city_names(self.extract("customer_attr"))

    @cached_property
    def cleaned_bom(self) -> DataFrame:
        return cleaning.clean_material_amounts(self.extract("product_mat"))

    # Geocoding and the extended customer table.
    @cached_property
    def coordinates(self) -> DataFrame:
        """Coordinates of customer places from the gazetteer's best candidates."""
        return geo.geocode_places(self.repaired_customers, self.extract("gazetteer"))

    def coordinates_file(self) -> DataFrame:
        """Write the coordinates as a CSV file and read that file back."""
        path = self.export_csv("coordinates", self.coordinates)
        return read_csv(self.spark, path, COORDINATES)

    @cached_property
    def enriched(self) -> DataFrame:
        return geo.enrich_customers(self.repaired_customers, self.coordinates, self.extract("customer_text"))

    @cached_property
    def points(self) -> DataFrame:
        return segmentation.located_points(self.enriched)

    # Segmentation.
    @cached_property
    def segment_model(self) -> segmentation.SegmentModel:
        """The stored segment model, fitted again only when its points change.

        The model is stored with a fingerprint of the located points and the
        number of markets; the reports that need segments read it back while
        the fingerprint still matches.
        """
        path = self.path("models", "segments")
        # Located points are customer-sized; keep them for the passes of the fit.
        points = self.points.persist()
        try:
            fingerprint = content_fingerprint(points, "k", SEGMENTS, segmentation.DEFAULT_SEEDS,
                                              segmentation.ANCHORS, segmentation.MODEL_LAYOUT)
            if read_marker(self.spark, path + "_fingerprint") == fingerprint:
                return segmentation.load_model(self.spark, path)
            model = segmentation.fit_segments(points, k=SEGMENTS)
            segmentation.save_model(self.spark, model, path)
            write_marker(self.spark, path + "_fingerprint", fingerprint)
            return model
        finally:
            points.unpersist()

    @cached_property
    def segments(self) -> DataFrame:
        """Located points with market names (the fitted model is stored)."""
        return segmentation.segment_customers(self.points, self.segment_model)

    # Demand.
    def sales(self) -> DataFrame:
        return demand.sales_facts(self.extract("customer_attr"), self.current_orders, self.current_items,
                                  self.extract("product_text"), self.plan.countries)

    def yearly_sales(self) -> DataFrame:
        return demand.yearly_sales(self.sales(), self.plan.start_year, self.plan.end_year)

    def materials(self) -> DataFrame:
        return demand.material_facts(self.sales(), self.cleaned_bom)

    def yearly_materials(self) -> DataFrame:
        return demand.yearly_material_needs(self.sales(), self.cleaned_bom, self.plan.start_year, self.plan.end_year)

    def material_products(self) -> DataFrame:
        return demand.sold_material_products(self.sales(), self.cleaned_bom)
