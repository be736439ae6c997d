"""Market segmentation on planted groups, and workflow restarts."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from salesatlas.operators import segmentation
from salesatlas.plans import sql_equivalents as sql, workflows
from salesatlas.sources.tables import read_csv

from helpers import as_multiset, duckdb_rows


def _planted_points(spark, seed=1):
    rng = np.random.default_rng(seed)
    centres = {"Europe": (50, 10), "North America": (40, -100), "South America": (-15, -60), "Asia": (35, 105)}
    rows, truth = [], {}
    cid = 0
    for name, (la, lo) in centres.items():
        for _ in range(25 if name != "Europe" else 80):  # one heavy group
            cid += 1
            rows.append((cid, float(la + rng.normal(0, 2)), float(lo + rng.normal(0, 2))))
            truth[cid] = name
    return spark.createDataFrame(rows, "customer_id bigint, latitude double, longitude double"), truth


def test_kmeans_finds_planted_markets_independent_of_order(spark):
    points, truth = _planted_points(spark)
    model = segmentation.fit_segments(points, k=4)
    got = {r.customer_id: r.cluster_name for r in segmentation.segment_customers(points, model).collect()}
    assert got == truth
    shuffled = points.orderBy("latitude").repartition(7)
    model2 = segmentation.fit_segments(shuffled, k=4, seeds=(11, 12, 13))
    got2 = {r.customer_id: r.cluster_name for r in segmentation.segment_customers(shuffled, model2).collect()}
    assert got2 == truth


def test_model_round_trip_and_scoring(spark, scratch):
    points, truth = _planted_points(spark)
    model = segmentation.fit_segments(points, k=4)
    path = os.path.join(scratch, "model")
    segmentation.save_model(spark, model, path)
    loaded = segmentation.load_model(spark, path)
    assert loaded == model
    enriched = points.selectExpr("customer_id", "latitude", "longitude", "'x' AS cust_descr").unionByName(
        spark.createDataFrame([(999, None, None, "y")], "customer_id bigint, latitude double, longitude double, "
                                                        "cust_descr string"))
    scored = {r.customer_id: r.cluster_name for r in segmentation.score_customer_segments(enriched, loaded).collect()}
    assert scored.pop(999) is None
    assert scored == truth


def test_fewer_locations_than_markets(spark):
    points = spark.createDataFrame([(1, 50.0, 10.0), (2, 50.0, 10.0), (3, 35.0, 105.0)],
                                   "customer_id bigint, latitude double, longitude double")
    model = segmentation.fit_segments(points, k=4)
    names = {r.customer_id: r.cluster_name for r in segmentation.segment_customers(points, model).collect()}
    assert names == {1: "Europe", 2: "Europe", 3: "Asia"}


def test_cost_by_k_decreases(spark):
    points, _ = _planted_points(spark)
    costs = [r.total_cost for r in segmentation.segmentation_cost_by_k(spark, points, ks=range(2, 6)).orderBy("k").collect()]
    assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))


def test_costs_are_the_lowest_of_all_partitions(spark):
    rng = np.random.default_rng(3)
    places = rng.uniform(-60, 60, (7, 2)).round(2)
    rows = [(i, *map(float, places[i % 7])) for i in range(11)]  # four places hold two customers
    points = spark.createDataFrame(rows, "customer_id bigint, latitude double, longitude double")
    z = np.array([r[1:] for r in rows])
    z = (z - z.mean(axis=0)) / z.std(axis=0, ddof=1)

    def cost(groups):
        labels = np.array([groups[i % 7] for i in range(11)])
        return sum(((z[labels == g] - z[labels == g].mean(axis=0)) ** 2).sum() for g in set(groups))

    got = {r.k: r.total_cost for r in segmentation.segmentation_cost_by_k(spark, points, ks=[2, 3, 7, 9]).collect()}
    for k in (2, 3):
        assert got[k] == pytest.approx(min(cost(groups) for groups in itertools.product(range(k), repeat=7)))
    assert got[7] == got[9] == 0


def test_segmentation_run_resumes_after_a_stop(spark, small_dir, scratch):
    out = os.path.join(scratch, "seg")
    with pytest.raises(InterruptedError):
        workflows.market_segmentation_run(spark, small_dir, out_dir=out, stop_before="segment_customers")
    resumed = workflows.market_segmentation_run(spark, small_dir, out_dir=out, resume=True)
    fresh = workflows.market_segmentation_run(spark, small_dir, out_dir=os.path.join(scratch, "seg2"))
    assert as_multiset(resumed.collect()) == as_multiset(fresh.collect())
    assert len(resumed.collect()) == 8


def assert_facts_exported(spark, root):
    """The exports of a run hold all its facts, and are compressed."""
    for name in ("sales_facts", "material_facts"):
        facts, path = spark.read.parquet(os.path.join(root, name)), os.path.join(root, "exports", name)
        assert as_multiset(read_csv(spark, path, facts.schema).collect()) == as_multiset(facts.collect())
        assert {f[-7:] for f in os.listdir(path) if f.startswith("part-")} == {".csv.gz"}


def test_forecasting_run_replaces_only_its_run(spark, small_dir, scratch):
    out = os.path.join(scratch, "fc")
    first = workflows.forecasting_run(spark, small_dir, run_id="a", out_dir=out).collect()
    workflows.forecasting_run(spark, small_dir, run_id="b", out_dir=out).collect()
    with pytest.raises(InterruptedError):
        workflows.forecasting_run(spark, small_dir, run_id="a", out_dir=out, stop_before="sales_forecast_period")
    again = workflows.forecasting_run(spark, small_dir, run_id="a", out_dir=out, resume=True).collect()
    assert as_multiset(again) == as_multiset(first)
    assert sorted(os.listdir(out)) == ["run_id=a", "run_id=b"]
    assert_facts_exported(spark, os.path.join(out, "run_id=a"))
    counts = {r.output_name: r.row_count for r in first}
    assert counts["sales_forecast_period"] == 5 * counts["sales_evaluation"]
    with pytest.raises(ValueError):
        workflows.forecasting_run(spark, small_dir, run_id="c", out_dir=out, end_year=2023, forecast_year=2023)


def test_planning_run_forecasts_for_the_best_market(spark, small_dir, scratch):
    out = os.path.join(scratch, "plan")
    with pytest.raises(InterruptedError):
        workflows.market_planning_run(spark, small_dir, out_dir=out, stop_before="revenue_per_region")
    with pytest.raises(InterruptedError):
        workflows.market_planning_run(spark, small_dir, out_dir=out, resume=True, stop_before="material_forecast_period")
    rows = workflows.market_planning_run(spark, small_dir, out_dir=out, resume=True).collect()
    best = duckdb_rows(small_dir, sql.PRIMARY_MARKET)[0][0]
    countries = duckdb_rows(small_dir, f"""
        SELECT string_agg(DISTINCT p.country, ',' ORDER BY p.country) FROM ({sql.GEOCODED_PLACES}) p
        JOIN ({sql.SEGMENTED_POINTS}) s USING (latitude, longitude) WHERE s.cluster_name = '{best}'""")[0][0]
    assert {(r.region, r.countries) for r in rows} == {(best, countries)}
    counts = {r.output_name: r.row_count for r in rows}
    assert list(counts) == workflows.FORECASTING_OUTPUTS
    assert counts["sales_forecast_period"] == 7 * counts["sales_evaluation"] > 0
    root = os.path.join(out, "run_id=standard")
    pairs = spark.read.parquet(os.path.join(root, "material_forecast_period")).groupBy("mat_id", "prod_descr").count()
    assert {r["count"] for r in pairs.collect()} == {5}
    record = {r.name: r.value for r in spark.read.parquet(os.path.join(root, "_record")).collect()}
    assert (record["market"], record["countries"], record["sales_period"]) == (best, countries, "7")
    assert_facts_exported(spark, root)
    # Both workflows keep one ledger, and no output was made twice.
    progress = [r.output_name for r in spark.read.parquet(os.path.join(root, "_progress")).collect()]
    assert len(progress) == len(set(progress)) and set(workflows.SEGMENTATION_OUTPUTS) | set(counts) <= set(progress)


def test_z_scores_without_spread_are_null(spark):
    one = spark.createDataFrame([(1, 50.0, 10.0)], "customer_id bigint, latitude double, longitude double")
    same = spark.createDataFrame([(1, 50.0, 10.0), (2, 50.0, 11.0)], "customer_id bigint, latitude double, longitude double")
    assert [(r.z_latitude, r.z_longitude) for r in segmentation.standardize_coordinates(one).collect()] == [(None, None)]
    got = sorted((r.z_latitude, r.z_longitude) for r in segmentation.standardize_coordinates(same).collect())
    assert [g[0] for g in got] == [None, None] and [round(g[1], 6) for g in got] == [-0.707107, 0.707107]


def test_clusters_sharing_an_anchor_keep_separate_names():
    names = segmentation._name_clusters([(0, 52.0, 12.0), (1, 45.0, 2.0), (2, -20.0, -50.0)])
    assert sorted(names.values()) == ["Europe", "Europe 2", "South America"]
    assert names[0] == "Europe"  # the closer of the two keeps the plain name


def test_ingest_reruns_give_the_same_tables(spark, small_dir):
    from salesatlas.plans import cleaning_jobs

    first = sorted(map(tuple, cleaning_jobs.ingest_raw_extracts(spark, small_dir).collect()))
    second = sorted(map(tuple, cleaning_jobs.ingest_raw_extracts(spark, small_dir).collect()))
    assert first == second and len(first) == 8
