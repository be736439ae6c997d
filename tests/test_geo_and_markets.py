"""Geocoding, enrichment and market measures on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesatlas.operators import geo, markets
from salesatlas.operators.changelog import current_order_items, current_orders
from salesatlas.sources.schemas import (
    CUSTOMER_ATTR,
    CUSTOMER_TEXT,
    GAZETTEER,
    GEOCODE_REPLIES,
    ORDER_ITEMS,
    SALES_ORDERS,
)

TS = dt.datetime(2024, 1, 1, 12, 0)


def test_best_candidate_and_exact_matching(spark):
    gaz = spark.createDataFrame([
        ("Frankfurt", "DE", 50.1, 8.7, 1), ("Frankfurt", "DE", 52.3, 14.6, 2),
        ("Paris", "FR", 48.9, 2.4, 1), ("Paris", "US", 33.7, -95.6, 1),
    ], GAZETTEER)
    # Made-up customers for the test.
    customers = spark.createDataFrame([
        (1, "Frankfurt", "DE20", "DE", "EUR"), (2, "Paris", "FR10", "FR", "EUR"),
        (3, "Nowhere", "XX10", "XX", "USD"), (4, "PARIS", "FR10", "FR", "EUR"), (5, None, "DE20", "DE", "EUR"),
    ], CUSTOMER_ATTR)
    coords = {(r.city, r.country): (r.latitude, r.longitude) for r in geo.geocode_places(customers, gaz).collect()}
    assert coords == {("Frankfurt", "DE"): (50.1, 8.7), ("Paris", "FR"): (48.9, 2.4)}


def test_enrichment_keeps_unmatched_and_repeats_namesakes(spark):
    customers = spark.createDataFrame([(1, "Paris", "FR10", "FR", "EUR"), (2, "Atlantis", "XX", "XX", None)],
                                      CUSTOMER_ATTR)
    coords = spark.createDataFrame([("Paris", "FR", 48.9, 2.4), ("Paris", "US", 33.7, -95.6)],
                                   "city string, country string, latitude double, longitude double")
    texts = spark.createDataFrame([(1, "Alpha SA")], CUSTOMER_TEXT)
    by_city = geo.enrich_customers(customers, coords, texts).collect()
    assert sorted((r.customer_id, r.latitude, r.cust_descr) for r in by_city if r.customer_id == 1) == [
        (1, 33.7, "Alpha SA"), (1, 48.9, "Alpha SA")]
    assert [(r.latitude, r.cust_descr) for r in by_city if r.customer_id == 2] == [(None, None)]
    by_place = geo.enrich_customers(customers, coords, texts, on=("city", "country")).collect()
    assert sorted(r.latitude for r in by_place if r.customer_id == 1) == [48.9]


def test_stored_replies_tolerate_bad_json(spark):
    # Made-up geocoding replies, some deliberately broken, for the test.
    good = '[{"geometry": {"location": {"lat": 51.9, "lng": 10.4}}}, {"geometry": {"location": {"lat": 1, "lng": 2}}}]'
    replies = spark.createDataFrame([
        ("Rabenstedt, DE", good, TS), ("Tarvoss, US", "[]", TS), ("Göttrup ,DE", '{"status": "OVER', TS),
        ("X, DE", None, TS), ("Y, DE", '{"geometry": {"location": {"lat": 1.0, "lng": 2.0}}}', TS),
        ("Z, DE", '[{"geometry": {"location": {"lat": "n/a", "lng": 2.0}}}]', TS),
    ], GEOCODE_REPLIES)
    out = [(r.place, r.latitude, r.longitude) for r in geo.flatten_geocode_replies(replies).collect()]
    assert out == [("Rabenstedt, DE", 51.9, 10.4)]
    parts = {r.place: (r.city, r.country) for r in geo.parse_places(replies).collect()}
    assert parts["Göttrup ,DE"] == ("Göttrup ", "DE")
    assert parts["Rabenstedt, DE"] == ("Rabenstedt", "DE")


def _market_fixture(spark):
    segments = spark.createDataFrame(
        [(1, 50.0, 10.0, "Europe"), (2, 50.0, 10.0, "Europe"), (3, 50.0, 10.0, "Europe"),
         (4, 35.0, 105.0, "Asia"), (5, -15.0, -60.0, "South America")],
        "customer_id bigint, latitude double, longitude double, cluster_name string")
    orders = spark.createDataFrame([(10, 1, dt.date(2020, 1, 1), TS), (11, 1, dt.date(2021, 1, 1), TS),
                                    (12, 2, dt.date(2021, 1, 1), TS), (13, 4, None, TS)], SALES_ORDERS)
    lines = spark.createDataFrame([(10, 10, 7, 1, Decimal("100.00"), TS), (10, 20, 7, 1, Decimal("100.00"), TS),
                                   (11, 10, 8, 1, Decimal("50.00"), TS), (13, 10, 9, 1, Decimal("300.00"), TS),
                                   (99, 10, 7, 1, Decimal("7.00"), TS)], ORDER_ITEMS)
    return segments, current_orders(orders), current_order_items(lines)


def test_customers_revenue_and_primary_market(spark):
    segments, orders, items = _market_fixture(spark)
    cust = {r.region: r.total_customers for r in markets.customers_per_region(segments, orders).collect()}
    assert cust == {"Europe": 2, "Asia": 1}
    rev_df = markets.revenue_per_region(segments, markets.customer_revenue(items, orders))
    assert {r.region: r.total_revenue for r in rev_df.collect()} == {"Europe": Decimal("250.00"), "Asia": Decimal("300.00")}
    top = markets.primary_market(rev_df, markets.customers_per_region(segments, orders)).collect()
    assert [(r.region, r.total_customers) for r in top] == [("Asia", 1)]


def test_top_n_is_exact_with_many_buckets(spark):
    rows = [("A", i, float(i % 37)) for i in range(500)] + [("B", 1, 5.0)]
    df = spark.createDataFrame(rows, "g string, k bigint, v double")
    from pyspark.sql import functions as F

    got = markets.top_n(df, "g", [F.col("v").desc(), F.col("k").asc()], 10, bucket_key="k", buckets=8).collect()
    want_a = sorted([r for r in rows if r[0] == "A"], key=lambda r: (-r[2], r[1]))[:10]
    assert [(r.k, r.rank) for r in got if r.g == "A"] == [(r[1], i + 1) for i, r in enumerate(want_a)]
    assert [(r.k, r.rank) for r in got if r.g == "B"] == [(1, 1)]


def test_geocode_a_list_of_places(spark):
    gaz = spark.createDataFrame([("Frankfurt", "DE", 50.1, 8.7, 1), ("Frankfurt", "DE", 52.3, 14.6, 2),
                                 ("Berlin", "DE", 52.5, 13.4, 1)], GAZETTEER)
    places = geo.places_from_list(spark, ["Frankfurt, DE", "Berlin", "Nowhere, XX", "Frankfurt,  DE"])
    got = sorted((r.city, r.country, r.latitude) for r in geo.geocode(places, gaz).collect())
    # The country token is trimmed; 'Berlin' has no comma and no country.
    assert got == [("Frankfurt", "DE", 50.1), ("Frankfurt", "DE", 50.1)]


def test_market_summary_and_segment_report(spark):
    segments, orders, items = _market_fixture(spark)
    cust_revenue = markets.customer_revenue(items, orders)
    summary = {r.region: r for r in markets.market_summary(
        segments, markets.customers_per_region(segments, orders),
        markets.revenue_per_region(segments, cust_revenue)).collect()}
    assert summary["Europe"].located_customers == 3 and summary["Europe"].ordering_customers == 2
    assert summary["South America"].total_revenue == Decimal("0.00")
    assert summary["South America"].ordering_customers == 0
    assert summary["Asia"].revenue_share == pytest.approx(300 / 550)
    # Made-up customer master rows for the test.
    customers = spark.createDataFrame([(i, f"City{i}", "X10", "XX", "USD") for i in range(1, 6)], CUSTOMER_ATTR)
    report = {(r.region, r.city): (r.customers, r.revenue)
              for r in markets.segment_report(segments, customers, cust_revenue).collect()}
    assert report[("Europe", "City1")] == (1, Decimal("250.00"))
    assert report[("Europe", "City3")] == (1, Decimal("0.00"))
    assert report[("South America", "City5")] == (1, Decimal("0.00"))


def test_revenue_by_year_leaves_undated_orders_out(spark):
    segments, orders, items = _market_fixture(spark)
    by_year = {(r.region, r.order_year): r.total_revenue
               for r in markets.revenue_per_region_year(segments, items, orders).collect()}
    # Order 13 (Asia) has no date, so Asia has no yearly row.
    assert by_year == {("Europe", 2020): Decimal("200.00"), ("Europe", 2021): Decimal("50.00")}
    customers = spark.createDataFrame([(1, "A", "DE20", "DE", "EUR"), (2, "B", "DE20", "DE", "EUR"),
                                       (4, "C", "CN10", None, "USD")], CUSTOMER_ATTR)
    by_country = {(r.country, r.order_year): (r.total_revenue, r.lines)
                  for r in markets.revenue_per_country_year(customers, items, orders).collect()}
    assert by_country == {("DE", 2020): (Decimal("200.00"), 2), ("DE", 2021): (Decimal("50.00"), 1),
                          (None, None): (Decimal("300.00"), 1)}
