"""Every relational job equals its plain-SQL statement on the sample folders.

The SQL is written without the Spark jobs' pre-aggregation and partitioning,
so agreement on the small folder and on the folder of odd rows (NULLs,
repeated rows, repeated keys) checks the distributed plans.
"""

from __future__ import annotations

import pytest

from salesatlas.plans import (
    cleaning_jobs,
    demand_jobs,
    forecast_jobs,
    geo_jobs,
    market_jobs,
    stream_jobs,
    sql_equivalents as sql,
)

from helpers import assert_same_rows, duckdb_rows

CASES = [
    (cleaning_jobs.clean_material_amounts, sql.CLEANED_BILL_OF_MATERIALS),
    (cleaning_jobs.repair_city_names, sql.REPAIRED_CUSTOMERS),
    (cleaning_jobs.dirty_amount_rows, sql.DIRTY_AMOUNT_ROWS),
    (cleaning_jobs.parse_amounts, sql.PARSED_AMOUNTS),
    (cleaning_jobs.mean_amount, sql.MEAN_AMOUNT),
    (cleaning_jobs.unparseable_amounts, sql.UNPARSEABLE_AMOUNTS),
    (cleaning_jobs.products_sharing_description, sql.SHARED_DESCRIPTIONS),
    (cleaning_jobs.material_usage, sql.MATERIAL_USAGE),
    (cleaning_jobs.conflicting_customer_texts, sql.CONFLICTING_CUSTOMER_TEXTS),
    (cleaning_jobs.ingest_raw_extracts, sql.EXTRACT_ROW_COUNTS),
    (cleaning_jobs.duplicate_rows_report, sql.DUPLICATE_ROWS),
    (cleaning_jobs.current_orders, sql.CURRENT_ORDERS),
    (cleaning_jobs.current_order_items, sql.CURRENT_ORDER_ITEMS),
    (cleaning_jobs.orphan_order_lines, sql.ORPHAN_ORDER_LINES),
    (cleaning_jobs.orders_with_unknown_customer, sql.ORDERS_WITH_UNKNOWN_CUSTOMER),
    (cleaning_jobs.late_order_lines, sql.LATE_ORDER_LINES),
    (geo_jobs.parse_places, sql.PARSED_PLACES),
    (geo_jobs.flatten_geocode_replies, sql.FLATTENED_REPLIES),
    (geo_jobs.best_gazetteer_match, sql.BEST_GAZETTEER_MATCH),
    (geo_jobs.geocode_places, sql.GEOCODED_PLACES),
    (geo_jobs.enrich_customers, sql.ENRICHED_CUSTOMERS),
    (geo_jobs.customers_without_coordinates, sql.CUSTOMERS_WITHOUT_COORDINATES),
    (geo_jobs.standardize_coordinates, sql.STANDARDIZED_POINTS),
    (geo_jobs.segment_customers, sql.SEGMENTED_POINTS),
    (geo_jobs.segment_centroids, sql.SEGMENT_CENTROIDS),
    (market_jobs.customers_per_region, sql.CUSTOMERS_PER_REGION),
    (market_jobs.revenue_per_region, sql.REVENUE_PER_REGION),
    (market_jobs.primary_market, sql.PRIMARY_MARKET),
    (market_jobs.market_summary, sql.MARKET_SUMMARY),
    (market_jobs.segment_report, sql.SEGMENT_REPORT),
    (market_jobs.revenue_per_region_year, sql.REVENUE_PER_REGION_YEAR),
    (market_jobs.revenue_per_country_year, sql.REVENUE_PER_COUNTRY_YEAR),
    (market_jobs.top_products_per_region, sql.TOP_PRODUCTS_PER_REGION),
    (market_jobs.revenue_depending_on_materials, sql.REVENUE_DEPENDING_ON_MATERIALS),
    (market_jobs.top_customers_in_primary_market, sql.TOP_CUSTOMERS_IN_PRIMARY_MARKET),
    (demand_jobs.sales_facts, sql.SALES_FACTS),
    (demand_jobs.material_facts, sql.MATERIAL_FACTS),
    (demand_jobs.yearly_sales, sql.YEARLY_SALES),
    (demand_jobs.yearly_materials, sql.YEARLY_MATERIALS),
    (demand_jobs.material_products, sql.MATERIAL_PRODUCTS),
    (demand_jobs.sales_series_profile, sql.SALES_SERIES_PROFILE),
    (demand_jobs.yearly_sales_gap_filled, sql.YEARLY_SALES_GAP_FILLED),
    (demand_jobs.yearly_materials_gap_filled, sql.YEARLY_MATERIALS_GAP_FILLED),
    (forecast_jobs.forecast_sales_drift, sql.SALES_DRIFT_FORECAST),
    (forecast_jobs.forecast_materials_drift, sql.MATERIAL_DRIFT_FORECAST),
    (forecast_jobs.forecast_sales_drift_for_year, sql.SALES_DRIFT_FORECAST_FOR_YEAR),
    (forecast_jobs.forecast_materials_by_product_drift, sql.MATERIAL_DRIFT_FORECAST_BY_PRODUCT),
    (forecast_jobs.backtest_sales_drift, sql.SALES_DRIFT_BACKTEST),
    (stream_jobs.stream_sales_facts, sql.SALES_FACTS),
    (stream_jobs.stream_current_order_items, sql.CURRENT_ORDER_ITEMS),
    (stream_jobs.stream_yearly_sales, sql.YEARLY_SALES),
    (stream_jobs.stream_revenue_per_region, sql.REVENUE_PER_REGION),
    (stream_jobs.stream_customers_per_region, sql.CUSTOMERS_PER_REGION),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, statement):
    source = f"{data_root}/{folder}"
    assert_same_rows(job(spark, source).collect(), duckdb_rows(source, statement))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_implied_needs_of_the_baseline_equal_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = forecast_jobs.material_needs_from_sales_forecast(spark, source).select(
        "mat_id", "year", "drift_implied_need", "drift_forecast").collect()
    assert got
    assert_same_rows(got, duckdb_rows(source, sql.MATERIAL_NEEDS_BY_DRIFT))
