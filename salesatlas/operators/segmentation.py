"""Geographic market segmentation with k-means on standardized coordinates.

Customer points are z-scored (sample standard deviation), collapsed to their
distinct locations with a weight, and clustered. Collapsing keeps the objective
unchanged (each customer point still counts once) while the training set
shrinks to the number of distinct places. Several seeds are fitted and the
lowest cost wins, so the result does not hang on one initialization. All seeds,
and all numbers of markets compared, advance together: each step is one job
over the locations. Clusters are named after the nearest anchor point.

The fitted model is small: the coordinate means and deviations and one centre
per market. It is stored as a Parquet table and applied with plain column
expressions, so scoring needs no Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Anchor points that give markets their names: (name, latitude, longitude).
ANCHORS = [
    ("Europe", 50.0, 10.0),
    ("North America", 40.0, -100.0),
    ("South America", -15.0, -60.0),
    ("Asia", 35.0, 105.0),
]

DEFAULT_SEEDS = (0, 1, 2, 3, 4)

# Layout of the stored segment model; a model of another layout is refitted.
MODEL_LAYOUT = "segments-v1"


@dataclass(frozen=True)
class SegmentModel:
    """Standardization and one centre (in degrees) per named market."""

    mean_lat: float
    sd_lat: float
    mean_lon: float
    sd_lon: float
    centres: tuple[tuple[str, float, float], ...]

    def z_lat(self, lat):
        return (lat - self.mean_lat) / self.sd_lat

    def z_lon(self, lon):
        return (lon - self.mean_lon) / self.sd_lon


MODEL_SCHEMA = T.StructType([
    T.StructField("cluster_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("mean_lat", T.DoubleType()),
    T.StructField("sd_lat", T.DoubleType()),
    T.StructField("mean_lon", T.DoubleType()),
    T.StructField("sd_lon", T.DoubleType()),
])


def save_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    rows = [(n, la, lo, model.mean_lat, model.sd_lat, model.mean_lon, model.sd_lon)
            for n, la, lo in model.centres]
    spark.createDataFrame(rows, MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).orderBy("cluster_name").collect()
    if not rows:
        raise ValueError(f"no segment model at {path}")
    r = rows[0]
    return SegmentModel(r.mean_lat, r.sd_lat, r.mean_lon, r.sd_lon,
                        tuple((x.cluster_name, x.latitude, x.longitude) for x in rows))


def located_points(enriched: DataFrame) -> DataFrame:
    """Distinct (customer_id, latitude, longitude) with both coordinates known."""
    return (
        enriched.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("customer_id", "latitude", "longitude")
        .distinct()
    )


def coordinate_stats(points: DataFrame) -> tuple[float, float, float, float]:
    """Mean and sample standard deviation of latitude and longitude (one row)."""
    r = points.agg(
        F.avg("latitude"), F.stddev_samp("latitude"), F.avg("longitude"), F.stddev_samp("longitude")
    ).first()
    return tuple(float("nan") if v is None else float(v) for v in r)


def standardize_coordinates(points: DataFrame, stats: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Points with z-scores of latitude and longitude (degrees as plain numbers)."""
    mean_lat, sd_lat, mean_lon, sd_lon = coordinate_stats(points) if stats is None else stats

    def z(col: str, mean: float, sd: float) -> Column:
        # A coordinate without spread (or a single point) has no z-score: NULL.
        if not (math.isfinite(sd) and sd > 0):
            return F.lit(None).cast("double")
        return (F.col(col) - F.lit(mean)) / F.lit(sd)

    return points.select(
        "customer_id", "latitude", "longitude",
        z("latitude", mean_lat, sd_lat).alias("z_latitude"),
        z("longitude", mean_lon, sd_lon).alias("z_longitude"),
    )


def _scale(sd: float) -> float:
    # A coordinate without spread carries no information; keep it at zero.
    return sd if sd and math.isfinite(sd) and sd > 0 else 1.0


def _weighted_locations(points: DataFrame, stats) -> DataFrame:
    mean_lat, sd_lat, mean_lon, sd_lon = stats
    return (
        points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .withColumn("z_lat", (F.col("latitude") - mean_lat) / _scale(sd_lat))
        .withColumn("z_lon", (F.col("longitude") - mean_lon) / _scale(sd_lon))
    )


#: Locations that starting centres are drawn from; every step then runs over all locations.
START_SAMPLE = 10_000
#: Candidates for each starting centre.
START_TRIALS = 8
MAX_STEPS = 100


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _starting_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the points, one after another.

    Candidates are drawn in proportion to their squared distance from the points
    chosen before, and the one that leaves the lowest cost is taken.
    """
    rng = np.random.default_rng(seed)
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    nearest_yet = _squared_distances(points, points[chosen])[:, 0]
    while len(chosen) < k:
        mass = weights * nearest_yet
        if not mass.sum() > 0:  # the sample has fewer distinct points than centres
            chosen.append(chosen[0])
            continue
        drawn = rng.choice(len(points), size=START_TRIALS, p=mass / mass.sum())
        left = np.minimum(nearest_yet[:, None], _squared_distances(points, points[drawn]))
        lowest = (weights @ left).argmin()
        chosen.append(drawn[lowest])
        nearest_yet = left[:, lowest]
    return points[chosen]


def _step(locations: DataFrame, runs: dict[tuple[int, int], np.ndarray]) -> dict[tuple[int, int], tuple]:
    """Each run's (cost, weighted means by cluster), from one job over the locations.

    A partition sends one row for each run and cluster, whatever its size.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points, weights = batch[["z_lat", "z_lon"]].to_numpy(), batch["weight"].to_numpy()
            for (k, seed), centres in runs.items():
                distances = _squared_distances(points, centres)
                cluster = distances.argmin(axis=1)

                def total(values: np.ndarray) -> np.ndarray:
                    return np.bincount(cluster, weights * values, minlength=len(centres))

                yield pd.DataFrame({
                    "k": k, "seed": seed, "cluster": range(len(centres)), "weight": total(np.ones(len(points))),
                    "lat": total(points[:, 0]), "lon": total(points[:, 1]), "cost": total(distances.min(axis=1)),
                })

    measures = ["weight", "lat", "lon", "cost"]
    partial = locations.select("z_lat", "z_lon", "weight").mapInPandas(
        sums, "k int, seed int, cluster int, weight double, lat double, lon double, cost double")
    rows = partial.groupBy("k", "seed", "cluster").agg(*[F.sum(c).alias(c) for c in measures]).collect()
    moved = {run: centres.copy() for run, centres in runs.items()}
    costs = dict.fromkeys(runs, 0.0)
    for r in rows:
        costs[r.k, r.seed] += r.cost
        if r.weight:  # a cluster without points keeps its centre
            moved[r.k, r.seed][r.cluster] = r.lat / r.weight, r.lon / r.weight
    return {run: (costs[run], moved[run]) for run in runs}


def _fit_kmeans(locations: DataFrame, ks: Iterable[int], seeds: Sequence[int]) -> dict[int, tuple[float, np.ndarray]]:
    """Lowest-cost weighted k-means over the seeds for each k: (cost, centres in z-space).

    A run leaves the common steps when its centres stop moving.
    """
    sample = locations.orderBy(F.xxhash64("latitude", "longitude")).limit(START_SAMPLE).select(
        "z_lat", "z_lon", "weight").toPandas()
    points, weights = sample[["z_lat", "z_lon"]].to_numpy(), sample["weight"].to_numpy()
    runs = {(k, seed): _starting_centres(points, weights, k, seed) for k in ks for seed in seeds}
    best: dict[int, tuple[float, np.ndarray]] = {}
    for step in range(MAX_STEPS):
        still = {}
        for (k, seed), (cost, centres) in _step(locations, runs).items():
            if step < MAX_STEPS - 1 and np.abs(centres - runs[k, seed]).max() > 1e-7:
                still[k, seed] = centres
            elif k not in best or cost < best[k][0] * (1 - 1e-9):
                best[k] = cost, centres
        runs = still
        if not runs:
            break
    return best


def nearest(names_and_points: list[tuple[str, float, float]], x: Column, y: Column) -> Column:
    """Name of the nearest point to (x, y); ties go to the name first in order.

    Built as one column expression over a short, fixed list of points.
    """
    ordered = sorted(names_and_points)
    dists = [(n, (x - F.lit(px)) ** 2 + (y - F.lit(py)) ** 2) for n, px, py in ordered]
    closest = F.least(*[d for _, d in dists]) if len(dists) > 1 else dists[0][1]
    expr = None
    for n, d in dists:
        expr = F.when(d == closest, F.lit(n)) if expr is None else expr.when(d == closest, F.lit(n))
    return expr


def _name_clusters(means: list[tuple[int, float, float]]) -> dict[int, str]:
    """Name each cluster after the anchor nearest its mean position (degrees).

    Clusters sharing an anchor get a numeric suffix in order of distance, so
    later per-market aggregates never merge two clusters.
    """
    picks = []
    for cid, lat, lon in means:
        d, name = min(((lat - a_lat) ** 2 + (lon - a_lon) ** 2, a) for a, a_lat, a_lon in ANCHORS)
        picks.append((name, d, cid))
    names, seen = {}, {}
    for name, _, cid in sorted(picks):
        seen[name] = seen.get(name, 0) + 1
        names[cid] = name if seen[name] == 1 else f"{name} {seen[name]}"
    return names


def fit_segments(points: DataFrame, k: int = 4, seeds=DEFAULT_SEEDS) -> SegmentModel:
    """Fit the market model on located customer points."""
    stats = coordinate_stats(points)
    locations = _weighted_locations(points, stats).persist()
    try:
        n_locations = locations.count()
        if n_locations == 0:
            raise ValueError("no located customers to segment")
        kk = min(k, n_locations)
        _, centres = _fit_kmeans(locations, [kk], seeds)[kk]
        z_centres = [(f"{i:04d}", cx, cy) for i, (cx, cy) in enumerate(centres.tolist())]
        assigned = locations.withColumn("cid", nearest(z_centres, F.col("z_lat"), F.col("z_lon")).cast("int"))
        means = [
            (r.cid, r.lat, r.lon)
            for r in assigned.groupBy("cid").agg(
                (F.sum(F.col("latitude") * F.col("weight")) / F.sum("weight")).alias("lat"),
                (F.sum(F.col("longitude") * F.col("weight")) / F.sum("weight")).alias("lon"),
            ).collect()
        ]
    finally:
        locations.unpersist()
    names = _name_clusters(means)
    centres_deg = tuple(sorted((names[cid], lat, lon) for cid, lat, lon in means))
    return SegmentModel(stats[0], _scale(stats[1]), stats[2], _scale(stats[3]), centres_deg)


def assign_segments(df: DataFrame, model: SegmentModel) -> Column:
    """Market name of each row by the nearest centre in standardized space.

    NULL when either coordinate is NULL.
    """
    z_centres = [(n, model.z_lat(la), model.z_lon(lo)) for n, la, lo in model.centres]
    lat, lon = F.col("latitude"), F.col("longitude")
    name = nearest(z_centres, (lat - model.mean_lat) / model.sd_lat, (lon - model.mean_lon) / model.sd_lon)
    return F.when(lat.isNotNull() & lon.isNotNull(), name)


def segment_customers(points: DataFrame, model: SegmentModel) -> DataFrame:
    """One row per located point with its market name."""
    return points.select("customer_id", "latitude", "longitude", assign_segments(points, model).alias("cluster_name"))


def segment_centroids(segments: DataFrame) -> DataFrame:
    """Mean position (degrees) and number of points of each market."""
    return segments.groupBy("cluster_name").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("points"),
    )


def score_customer_segments(enriched: DataFrame, model: SegmentModel) -> DataFrame:
    """Every extended-customer row with the market of the stored model."""
    return enriched.select(
        "customer_id", "latitude", "longitude", "cust_descr",
        assign_segments(enriched, model).alias("cluster_name"),
    )


def segmentation_cost_by_k(spark: SparkSession, points: DataFrame, ks=range(2, 9), seeds=range(20)) -> DataFrame:
    """Lowest weighted within-cluster squared distance for each k.

    k values above the number of distinct locations give cost 0 with that
    many clusters, since every location can be a centre of its own.
    """
    stats = coordinate_stats(points)
    locations = _weighted_locations(points, stats).persist()
    try:
        n_locations = locations.count()
        fitted = _fit_kmeans(locations, [k for k in ks if k < n_locations], seeds)
        rows = [(int(k), float(fitted[k][0]) if k in fitted else 0.0) for k in ks]
    finally:
        locations.unpersist()
    return spark.createDataFrame(rows, "k int, total_cost double")
