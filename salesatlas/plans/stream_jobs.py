"""Ready-to-run streaming jobs over the change logs.

Each job reads what is new in a change log and renews its result from the parts
of the current rows that changed. All reports on a log share one stream, so
every file is read once; run them one after another.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.functions.dates import in_years, year_start
from salesatlas.operators import demand, markets
from salesatlas.operators.changelog import LINE_KEY, ORDER_KEY
from salesatlas.plans.context import STANDARD_PLAN, Plan, Run
from salesatlas.sources.extracts import extracts_state
from salesatlas.streaming.changes import follow_changes
from salesatlas.streaming.parts import PartTable, kept_totals

# Part of the streams' folder name: a new layout of the stored rows starts
# from a fresh checkpoint instead of failing on an old one.
STATE_LAYOUT = "state-v4"
LINES, HEADERS = {"order_items": LINE_KEY}, {"sales_orders": ORDER_KEY}

SALES_FACTS = (
    T.StructType().add("customer_id", "long").add("country", "string").add("order_number", "long").add("order_date", "date")
    .add("product_id", "long").add("sales_quantity", "long").add("prod_descr", "string")
)


def _followed(run: Run, logs: dict[str, list[str]]) -> dict[str, PartTable]:
    return follow_changes(run.spark, run.source_dir, run.path("streams", STATE_LAYOUT, "+".join(logs)), logs)


def _report(run: Run, name: str, fixed: list[str], *parameters: object) -> str:
    """Folder of what a report keeps: a new one for each state of its fixed inputs, since all depends on them."""
    state = repr((extracts_state(run.spark, run.source_dir, fixed), parameters))
    return run.path("streams", STATE_LAYOUT, name, hashlib.sha1(state.encode()).hexdigest()[:16])


def stream_current_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current order lines maintained from the order-line change stream."""
    return _followed(Run(spark, source_dir), LINES)["order_items"].read()


def stream_yearly_sales(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN) -> DataFrame:
    """Yearly sales per description kept current from the order-line stream.

    Late corrections to closed years count like any other.
    """
    run = Run(spark, source_dir, plan=plan)

    def sold(lines: DataFrame) -> DataFrame:
        sales = demand.sales_facts(run.extract("customer_attr"), run.current_orders, lines, run.extract("product_text"),
                                   plan.countries)
        return (
            sales.where(in_years(F.col("order_date"), plan.start_year, plan.end_year))
            .groupBy(year_start(F.col("order_date")).alias("year"), "prod_descr")
            .agg(F.count(F.lit(1)).alias("lines"), F.count("sales_quantity").alias("known"),
                 F.coalesce(F.sum("sales_quantity"), F.lit(0)).alias("units"))
        )

    kept = _report(run, "yearly_sales", ["customer_attr", "sales_orders", "product_text"], plan.countries,
                   plan.start_year, plan.end_year)
    totals = kept_totals(_followed(run, LINES)["order_items"], kept, sold, ["year", "prod_descr"])
    units = F.when(F.col("known") > 0, F.col("units")).alias("total_sales")
    return run.publish("streamed_yearly_sales", totals.select("year", units, "prod_descr"))


def stream_revenue_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market revenue kept current from the order-line stream; corrections replace."""
    run = Run(spark, source_dir)

    def earned(lines: DataFrame) -> DataFrame:
        orders = lines.groupBy("order_number").agg(
            F.count(F.lit(1)).alias("lines"), F.count("revenue_usd").alias("known"), F.sum("revenue_usd").alias("revenue"))
        customers = run.current_orders.where("customer_id is not null").select("order_number", "customer_id")
        return orders.join(customers, "order_number").groupBy("customer_id").agg(
            F.sum("lines").alias("lines"), F.sum("known").alias("known"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))

    totals = kept_totals(_followed(run, LINES)["order_items"], _report(run, "customer_revenue", ["sales_orders"]), earned,
                         ["customer_id"])
    revenue = totals.select("customer_id", F.when(F.col("known") > 0, F.col("revenue")).alias("revenue"), "lines")
    return run.publish("streamed_revenue_per_region", markets.revenue_per_region(run.segments, revenue))


def stream_customers_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordering customers per market kept current from the order-header stream.

    An order counts for the customer of its newest version.
    """
    run = Run(spark, source_dir)

    def ordering(orders: DataFrame) -> DataFrame:
        return orders.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))

    totals = kept_totals(_followed(run, HEADERS)["sales_orders"], run.path("streams", STATE_LAYOUT, "orders_per_customer"),
                         ordering, ["customer_id"])
    return run.publish("streamed_customers_per_region", markets.customers_per_region(run.segments, totals))


def stream_sales_facts(spark: SparkSession, source_dir: str, plan: Plan = STANDARD_PLAN,
                       max_files_per_trigger: int | None = None, block: int | None = None) -> DataFrame:
    """Sales facts kept current from the streams of order headers and order lines together.

    Both logs are merged into tables cut at the same order numbers, so a line
    waits there for its header, however long, and a corrected header finds all
    lines of its order. Facts are made again for the parts that either stream
    changed. A header that moves an order to another customer changes, adds or
    removes the facts of all its lines.
    """
    run = Run(spark, source_dir, plan=plan)
    root = run.path("streams", STATE_LAYOUT, "orders_and_lines" + (f"-{block}" if block else ""))
    sizes = {"block": block} if block else {}
    tables = follow_changes(spark, source_dir, root, HEADERS | LINES, max_files_per_trigger, **sizes)
    orders, lines = tables["sales_orders"], tables["order_items"]
    kept = _report(run, "sales_facts", ["customer_attr", "product_text"], plan.countries, block)
    facts = PartTable(spark, kept, SALES_FACTS, orders.block)
    before, newest = facts.newest(), orders.newest()
    if before < newest:
        old, new = ({"o": t.parts(v), "l": u.parts(v)} for t, u, v in ((orders, lines, before), (orders, lines, newest)))
        parts = {p for log in new.values() for p in log}
        touched = [p for p in parts if any(old[log].get(p) != new[log].get(p) for log in new)]
        rows = [t.rows({p: v for p, v in now.items() if p in touched}) for t, now in ((orders, new["o"]), (lines, new["l"]))]
        made = demand.sales_facts(run.extract("customer_attr"), *rows, run.extract("product_text"), plan.countries)
        facts.replace(made, touched, newest, before)
    return facts.read()
