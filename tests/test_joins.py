"""Reports with a hot customer and a hot product, when nothing is small enough to broadcast."""

from __future__ import annotations

import pytest

from salesatlas.plans import demand_jobs, market_jobs, sql_equivalents

from helpers import as_multiset, duckdb_rows


@pytest.mark.parametrize("job, sql", [
    (demand_jobs.sales_facts, sql_equivalents.SALES_FACTS),
    (demand_jobs.yearly_materials, sql_equivalents.YEARLY_MATERIALS),
    (demand_jobs.material_products, sql_equivalents.MATERIAL_PRODUCTS),
    (market_jobs.revenue_per_region, sql_equivalents.REVENUE_PER_REGION),
])
def test_jobs_agree_without_broadcasts(spark, odd_dir, job, sql):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert as_multiset(job(spark, odd_dir).collect()) == as_multiset(duckdb_rows(odd_dir, sql))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
