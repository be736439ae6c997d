"""Ready-to-run jobs: sales and material facts and their yearly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesatlas.operators import cleaning, demand
from salesatlas.plans.context import STANDARD_PLAN, Plan, Run


def sales_facts(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Order lines of customers in the chosen countries; stored and exported as CSV."""
    run = Run(spark, source_dir, plan=plan)
    stored = run.publish("sales_facts", run.sales())
    run.export_csv("sales_facts", stored, "gzip")
    return stored


def sales_reconciliation(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """What becomes of every current order line on its way into the yearly sales."""
    run = Run(spark, source_dir, plan=plan)
    return demand.line_outcomes(run.extract("customer_attr"), run.current_orders, run.current_items,
                                run.extract("product_text"), plan.countries, plan.start_year, plan.end_year)


def material_facts(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Sales facts exploded over the bill of materials; stored, exported, and
    bill rows that cannot be valued are quarantined."""
    run = Run(spark, source_dir, plan=plan)
    run.publish("unparseable_amounts", cleaning.unparseable_amounts(run.cleaned_bom))
    stored = run.publish("material_facts", run.materials())
    run.export_csv("material_facts", stored, "gzip")
    return stored


def yearly_sales(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Quantity sold per year and product description in the training years."""
    return Run(spark, source_dir, plan=plan).yearly_sales()


def yearly_materials(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Material demand per year and material in the training years."""
    return Run(spark, source_dir, plan=plan).yearly_materials()


def material_products(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Distinct (material, product description) pairs over all dates."""
    return Run(spark, source_dir, plan=plan).material_products()


def sales_series_profile(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Length and inner gaps of each yearly sales series."""
    yearly = Run(spark, source_dir, plan=plan).yearly_sales()
    return demand.series_profile(yearly, "prod_descr")


def yearly_sales_gap_filled(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Yearly sales with missing inner years as zero."""
    yearly = Run(spark, source_dir, plan=plan).yearly_sales()
    return demand.fill_inner_years(yearly, "prod_descr", "total_sales")


def yearly_materials_gap_filled(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Yearly material demand with missing inner years as zero."""
    yearly = Run(spark, source_dir, plan=plan).yearly_materials()
    return demand.fill_inner_years(yearly, "mat_id", "total_materials_required")
