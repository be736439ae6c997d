"""Reconciliation, repair suggestions and the model registry on hand-made rows and sample folders."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesatlas.operators import demand, geo
from salesatlas.plans import cleaning_jobs, demand_jobs, forecast_jobs


def test_every_line_has_one_outcome(spark):
    customers = spark.createDataFrame([(1, "DE"), (2, "US"), (3, None)], "customer_id long, country string")
    day = dt.date(2020, 1, 1)
    orders = [(10, 1, day), (11, None, day), (12, 99, day), (13, 2, day), (14, 3, day), (15, 1, None), (16, 1, dt.date(2024, 1, 1))]
    lines = [(n, 5, 2, Decimal("1.50")) for n in range(9, 17)] + [(10, None, 1, None), (10, 77, 1, None), (10, 5, -1, None)]
    out = demand.line_outcomes(
        customers, spark.createDataFrame(orders, "order_number long, customer_id long, order_date date"),
        spark.createDataFrame(lines, "order_number long, product_id long, sales_quantity long, revenue_usd decimal(18,2)"),
        spark.createDataFrame([(5, None)], "product_id long, prod_descr string"), ("DE", "FR"), 2015, 2023,
    )
    assert {r.outcome: (r.lines, r.sales_quantity, r.revenue_usd) for r in out.collect()} == {
        "unknown order": (1, 2, Decimal("1.50")), "unknown customer": (2, 4, Decimal("3.00")),
        "unknown product": (2, 2, None), "other country": (2, 4, Decimal("3.00")), "no date": (1, 2, Decimal("1.50")),
        "other year": (1, 2, Decimal("1.50")), "used": (2, 1, Decimal("1.50")),
    }


def test_reconciliation_adds_up(spark, odd_dir):
    rows = {r.outcome: r for r in demand_jobs.sales_reconciliation(spark, odd_dir).collect()}
    assert sum(r.lines for r in rows.values()) == cleaning_jobs.current_order_items(spark, odd_dir).count()
    total = demand_jobs.yearly_sales(spark, odd_dir).agg(F.sum("total_sales")).first()[0]
    assert rows["used"].sales_quantity == total


def test_closest_city_of_the_country(spark):
    lost = [("GÖTTRUP", "DE", 3), ("Göttrup ", "DE", 1), ("Bad Aue", "DE", 2), ("Rome", "IT", 1), (None, "DE", 5)]
    known = [("Göttrup", "DE"), ("Aue", "DE"), ("Bad Auz", "DE"), ("Bad Aux", "DE"), ("Bad Aue", "FR")]
    out = geo.suggest_city_repairs(
        spark.createDataFrame(lost, "city string, country string, customers long"),
        spark.createDataFrame(known, "city string, country string"),
    )
    assert {(r.city, r.suggested_city, r.distance) for r in out.collect()} == {
        ("GÖTTRUP", "Göttrup", 0), ("Göttrup ", "Göttrup", 0), ("Bad Aue", "Bad Aux", 1), ("Rome", None, None)
    }


def test_index_of_city_names_gives_the_answers_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aäbc𝔸 ") for _ in range(rng.randint(0, 9)))  # noise made up for the test
    known = [(word(), rng.choice(["DE", "FR"])) for _ in range(150)] + [(None, "DE")]
    lost = [(c, k, i) for i, (c, k) in enumerate({(word(), rng.choice(["DE", "FR", "IT"])) for _ in range(80)})]
    tables = (spark.createDataFrame(lost, "city string, country string, customers long"),
              spark.createDataFrame(known, "city string, country string"))
    results = [sorted(map(repr, geo.suggest_city_repairs(*tables, radius=radius, index_from=index_from).collect()))
               for radius, index_from in ((1, 0), (3, 0), (3, 10_000))]
    assert len(results[0]) == len(lost)
    assert results[0] == results[1] == results[2]


def test_models_are_registered_as_new_versions_and_reading_adds_none(spark, small_dir):
    first = {r.model_name: r for r in forecast_jobs.register_forecast_models(spark, small_dir).collect()}
    second = {r.model_name: r for r in forecast_jobs.register_forecast_models(spark, small_dir).collect()}
    assert set(first) == {"Sales_Model", "Material_Model"}
    assert all(second[n].version > first[n].version and second[n].series == first[n].series for n in first)
    assert first["Material_Model"].series == demand_jobs.yearly_materials(spark, small_dir).select("mat_id").distinct().count()
    versions = [forecast_jobs.latest_models(spark, small_dir).agg(F.max("version")).first()[0] for _ in range(2)]
    assert versions[0] == versions[1]
