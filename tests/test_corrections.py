"""Hand-made cases with expected values: odd text, odd numbers, late files and unknown years."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from salesatlas.forecasting.models import evaluate, fit_models, forecast
from salesatlas.operators import cleaning, demand, geo, markets
from salesatlas.operators.changelog import LINE_KEY
from salesatlas.sources.extracts import SchemaMismatch, read_extract
from salesatlas.sources.schemas import ORDER_ITEMS
from salesatlas.sources.tables import read_csv, workspace, write_csv
from salesatlas.streaming.changes import read_change_stream
from salesatlas.streaming.merge import merge_daily_batches


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


def line(order: int, day: int, units: int = 1) -> tuple:
    return (order, 10, 5, units, Decimal("2.50"), at(day))


def test_export_keeps_text_unchanged(spark, scratch):
    texts = [" edges ", "\ttab", 'say "so"', "back\\slash", "two\nlines", "", None, "a,b", "plain"]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    write_csv(df, os.path.join(scratch, "out"))
    assert sorted(map(tuple, read_csv(spark, os.path.join(scratch, "out"), df.schema).collect())) == list(enumerate(texts))


def test_mean_counts_every_numeric_amount(spark):
    rows = [("1e30",), ("2.25",), ("3kg",), (None,), ("abc",)]
    bom = spark.createDataFrame(rows, "amount_required string")
    assert cleaning.exact_mean_text(bom) == "500000000000000000000000000001.13"
    with pytest.raises(Exception, match="too many digits"):
        cleaning.exact_mean_text(spark.createDataFrame([("1e40",)], "amount_required string"))


def test_only_valid_replies_give_coordinates(spark):
    def reply(lat: str) -> str:
        return '[{"geometry": {"location": {"lat": %s, "lng": 2}}}' % lat

    rows = {
        "good": reply("1.5") + "]", "line break first": "\n" + reply("1") + "]", "text later": reply("1") + ', "x"]',
        "trailing": reply("1") + "] x", "two values": reply("1") + "], []", "single quotes": (reply("1") + "]").replace('"', "'"),
        "text number": reply('"Infinity"') + "]", "cut": reply("1"), "empty": "[]", "null": None, "object": "{}",
    }
    replies = spark.createDataFrame([(k, v, at(1)) for k, v in rows.items()], "place string, reply string, fetched_at timestamp")
    out = {r.place: (r.latitude, r.longitude) for r in geo.flatten_geocode_replies(replies).collect()}
    assert out == {"good": (1.5, 2.0), "line break first": (1.0, 2.0), "text later": (1.0, 2.0)}


def test_timestamp_without_zone_is_refused(spark, scratch):
    path = os.path.join(scratch, "geocode_replies.parquet")
    spark.sql("select 'a' place, '[]' reply, timestamp_ntz'2024-01-01 00:00:00' fetched_at").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_extract(spark, scratch, "geocode_replies")


def test_order_with_two_points_in_a_market_counts_once(spark):
    segments = spark.createDataFrame([(1, "Europe"), (1, "Europe"), (2, "Europe")], "customer_id long, cluster_name string")
    items = spark.createDataFrame([(n, Decimal(n)) for n in range(1, 12)], "order_number long, revenue_usd decimal(18,2)")
    orders = spark.createDataFrame([(n, 1 if n > 9 else 2) for n in range(1, 12)], "order_number long, customer_id long")
    assert markets.approx_order_value_percentiles(segments, items, orders).first().p50 == 6.0


def test_revenue_share_has_full_precision(spark):
    names = ["A", "B", "C"]
    segments = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "customer_id long, cluster_name string")
    customers = spark.createDataFrame([(n, 1) for n in names], "region string, total_customers long")
    revenue = spark.createDataFrame([(n, Decimal(1)) for n in names], "region string, total_revenue decimal(38,2)")
    assert {r.revenue_share for r in markets.market_summary(segments, customers, revenue).collect()} == {1 / 3}


def test_materials_summed_before_and_after_the_join_agree(spark):
    day = dt.date(2020, 5, 1)
    sales = spark.createDataFrame([(day, 1, "P"), (day, 1, "P"), (day, 2, "Q"), (dt.date(2030, 1, 1), 1, "P")],
                                  "order_date date, product_id long, prod_descr string")
    bom = spark.createDataFrame([(1, "M", 10, "2"), (1, "M", 1, "1"), (2, "M", None, "3"), (2, "N", 5, "abc")],
                                "product_id long, mat_id string, lot_size long, amount_required string")
    out = {(r.year, r.mat_id): r.total_materials_required for r in demand.yearly_material_needs(sales, bom, 2020, 2021).collect()}
    assert out == {(dt.date(2020, 1, 1), "M"): 42.0, (dt.date(2020, 1, 1), "N"): None}
    assert {tuple(r) for r in demand.sold_material_products(sales, bom).collect()} == {("M", "P"), ("M", "Q"), ("N", "Q")}


def test_rows_added_to_a_merged_day_arrive(spark, scratch):
    def merged(rows: list) -> dict:
        table = merge_daily_batches(spark, spark.createDataFrame(rows, ORDER_ITEMS), scratch, LINE_KEY, batches_per_write=1)
        return {r.order_number: r.sales_quantity for r in table.collect()}

    rows = [line(1, 5), line(2, 6)]
    assert merged(rows) == {1: 1, 2: 1}
    rows += [line(3, 5), line(4, 2), line(1, 4, 9), line(2, 7, 8)]
    assert merged(rows) == {1: 1, 2: 8, 3: 1, 4: 1}
    versions = [d for d in os.listdir(os.path.join(scratch, "table")) if d.startswith("version=")]
    assert len(versions) == 2  # the last of each call


def test_stream_reads_folders_and_old_files(spark, scratch):
    items = spark.createDataFrame([line(n, 1) for n in range(6)], ORDER_ITEMS)
    items.repartition(3).write.parquet(os.path.join(scratch, "order_items.parquet"))
    items.limit(1).coalesce(1).write.parquet(os.path.join(scratch, "order_items_2.parquet"))
    for name in os.listdir(os.path.join(scratch, "order_items_2.parquet")):
        os.utime(os.path.join(scratch, "order_items_2.parquet", name), (1_600_000_000, 1_600_000_000))
    stream = read_change_stream(spark, scratch, "order_items", ORDER_ITEMS, max_files_per_trigger=1)
    query = stream.writeStream.format("memory").queryName("lines").option("checkpointLocation", os.path.join(scratch, "c"))
    query = query.trigger(availableNow=True).start()
    query.awaitTermination(120)
    assert spark.table("lines").count() == 7


def test_series_with_unknown_years_keep_their_end(spark):
    years = [dt.date(y, 1, 1) for y in range(2015, 2024)]
    rows = [("a", y, None if y.year in (2018, 2023) else 10.0) for y in years] + [("b", years[0], None)]
    models = fit_models(spark.createDataFrame(rows, "id string, year date, v double"), "id", "v").cache()
    found = {r["id"]: r for r in models.collect()}
    assert found["a"].last_year == 2023 and found["a"].n_obs == 9 and found["b"].status == "no_values"
    assert evaluate(models, "id").count() == 2
    values = {(r["id"], r.forecast_timestamp.year): r.forecast_value for r in forecast(models, "id", 2).collect()}
    assert abs(values["a", 2024] - 10) < 1e-6 and values["b", 2016] is None and len(values) == 4


def test_workspace_of_an_address_does_not_depend_on_the_folder(spark, scratch, monkeypatch):
    before = workspace(spark, "s3a://made-up-store/extracts")
    monkeypatch.chdir(scratch)
    assert workspace(spark, "s3a://made-up-store/extracts/") == before
