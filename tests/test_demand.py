"""Sales and material facts and yearly series on hand-built rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from salesatlas.operators import demand
from salesatlas.sources.schemas import PRODUCT_MAT


def _sales(spark):
    rows = [(1, "DE", 100, dt.date(2020, 1, 1), 1, 1, "Bike"),
            (1, "DE", 101, dt.date(2020, 12, 31), 2, 500, "Bike"),
            (1, "DE", 102, dt.date(2021, 1, 1), 3, 7, "Cart")]
    return spark.createDataFrame(rows, "customer_id bigint, country string, order_number bigint, order_date date, "
                                       "product_id bigint, sales_quantity bigint, prod_descr string")


def test_material_demand_ignores_quantity(spark):
    bom = spark.createDataFrame([(p, "M1", 10, "2.5") for p in (1, 2, 3)], PRODUCT_MAT)
    facts = demand.material_facts(_sales(spark), bom)
    assert sorted(r.total_materials_required for r in facts.collect()) == [25.0, 25.0, 25.0]
    sales = demand.yearly_sales(_sales(spark), 2020, 2020).collect()
    assert [(r.prod_descr, r.total_sales) for r in sales] == [("Bike", 501)]
    mats = demand.yearly_materials(facts, 2020, 2020).collect()
    assert [(r.mat_id, r.total_materials_required) for r in mats] == [("M1", 50.0)]
    pairs = sorted((r.mat_id, r.prod_descr) for r in demand.material_products(facts).collect())
    assert pairs == [("M1", "Bike"), ("M1", "Cart")]


def test_gap_filling_adds_only_inner_years(spark):
    rows = [(dt.date(y, 1, 1), v, s) for y, v, s in
            [(2015, 5, "a"), (2018, 7, "a"), (2016, None, None), (2018, 1, None), (2020, 3, "b")]]
    yearly = spark.createDataFrame(rows, "year date, total_sales bigint, prod_descr string")
    out = sorted((r.prod_descr or "", r.year.year, r.total_sales) for r in
                 demand.fill_inner_years(yearly, "prod_descr", "total_sales").collect())
    assert out == [("", 2016, None), ("", 2017, 0), ("", 2018, 1),
                   ("a", 2015, 5), ("a", 2016, 0), ("a", 2017, 0), ("a", 2018, 7), ("b", 2020, 3)]
    profile = {r.prod_descr: (r.first_year, r.last_year, r.years_present, r.years_missing)
               for r in demand.series_profile(yearly, "prod_descr").collect()}
    assert profile == {"a": (2015, 2018, 2, 2), None: (2016, 2018, 2, 1), "b": (2020, 2020, 1, 0)}


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_country_filter_and_pruning_reach_the_scans(spark, small_dir):
    from salesatlas.plans.context import Run

    plan = _formatted_plan(demand.yearly_sales(Run(spark, small_dir).sales(), 2015, 2023))
    assert "PushedFilters: [In(country, [DE,FR])" in plan
    # Only the needed columns of the order lines are read.
    assert "ReadSchema: struct<order_number:bigint,product_id:bigint,sales_quantity:bigint>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
