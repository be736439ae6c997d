"""Ready-to-run jobs: loading, cleaning, change-log merge and data quality.

Each job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
extracts as ``<name>.parquet``, and returns a DataFrame. Jobs that keep a
table write it under the workspace of that source folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesatlas.functions.dates import utc_date
from salesatlas.operators import changelog, cleaning
from salesatlas.plans.context import Run
from salesatlas.sources.extracts import read_extract
from salesatlas.sources.schemas import EXTRACTS
from salesatlas.sources.tables import replace_table


def ingest_raw_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each raw extract unchanged as a table; fail on a schema mismatch.

    Returns one row per extract with the number of rows stored.
    """
    run = Run(spark, source_dir)
    counts = []
    # All schemas are checked before the first table is replaced.
    extracts = {name: read_extract(spark, source_dir, name) for name in EXTRACTS}
    for name, extract in extracts.items():
        stored = replace_table(extract, run.path("raw", name))
        counts.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_loaded")))
    return reduce(DataFrame.unionByName, counts)


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total, distinct and repeated rows of each raw extract."""
    run = Run(spark, source_dir)
    parts = []
    for name in EXTRACTS:
        df = run.extract(name)
        # Grouping on every column treats NULLs as equal, as a distinct does.
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


def repair_city_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer master with mis-encoded city names repaired, stored as a table."""
    run = Run(spark, source_dir)
    return run.publish("repair_city_names", run.repaired_customers)


def dirty_amount_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill rows whose amount mixes digits and letters."""
    return cleaning.dirty_amount_rows(Run(spark, source_dir).extract("product_mat"))


def parse_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill rows with their amount read as a number (NULL if not numeric)."""
    return cleaning.parse_amounts(Run(spark, source_dir).extract("product_mat"))


def mean_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean numeric amount with numeric and dirty row counts."""
    return cleaning.mean_amount(Run(spark, source_dir).extract("product_mat"))


def clean_material_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bill of materials with dirty amounts replaced by the mean, stored as a table."""
    run = Run(spark, source_dir)
    return run.publish("clean_material_amounts", run.cleaned_bom)


def unparseable_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned bill rows whose amount still is no number, quarantined."""
    run = Run(spark, source_dir)
    return run.publish("unparseable_amounts", cleaning.unparseable_amounts(run.cleaned_bom))


def products_sharing_description(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions used by two or more products (they merge into one series)."""
    products = Run(spark, source_dir).extract("product_text")
    return (
        products.where(F.col("prod_descr").isNotNull())
        .groupBy("prod_descr").agg(F.count_distinct("product_id").alias("products"))
        .where(F.col("products") >= 2)
    )


def material_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where-used summary per material: products using it and bill rows naming it."""
    bom = Run(spark, source_dir).extract("product_mat")
    return bom.groupBy("mat_id").agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("bom_rows")
    )


def conflicting_customer_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with two or more description rows and how many differ."""
    texts = Run(spark, source_dir).extract("customer_text")
    distinct_texts = F.count_distinct("cust_descr") + F.max(F.col("cust_descr").isNull().cast("int"))
    return (
        texts.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("text_rows"), distinct_texts.cast("bigint").alias("distinct_texts"))
        .where(F.col("text_rows") >= 2)
    )


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every order header, stored as a table."""
    return Run(spark, source_dir).current_orders


def current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every order line, stored as a table."""
    return Run(spark, source_dir).current_items


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines whose order number has no header at all, quarantined."""
    run = Run(spark, source_dir)
    headers = run.extract("sales_orders").select("order_number").distinct()
    return run.publish("orphan_order_lines", run.current_items.join(headers, "order_number", "left_anti"))


def orders_with_unknown_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current orders whose customer is missing or unknown, quarantined."""
    run = Run(spark, source_dir)
    orders = run.current_orders
    missing = orders.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("missing"))
    known = run.extract("customer_attr").select("customer_id")
    unknown = (
        orders.where(F.col("customer_id").isNotNull())
        .join(known, "customer_id", "left_anti")
        .select(*orders.columns)
        .withColumn("reason", F.lit("unknown"))
    )
    return run.publish("orders_with_unknown_customer", missing.unionByName(unknown))


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order-line changes arrive after the order date, per order year."""
    run = Run(spark, source_dir)
    dated = run.current_orders.where(F.col("order_date").isNotNull()).select("order_number", "order_date")
    delay = F.datediff(utc_date(F.col("changed_at")), F.col("order_date"))
    return (
        run.extract("order_items").select("order_number", "changed_at")
        .join(dated, "order_number")
        .withColumn("_delay", delay)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.count(F.when(F.col("_delay") > 7, F.lit(1))).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def incremental_order_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the order-line changes day by day into a stored current-lines table."""
    from salesatlas.streaming.merge import merge_daily_batches

    run = Run(spark, source_dir)
    return merge_daily_batches(spark, run.extract("order_items"), run.path("merge", "current_lines"),
                               changelog.LINE_KEY)
