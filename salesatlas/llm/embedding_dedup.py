"""Near-equal vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots). Inverted
lists hold the vectors of each pivot; vectors that share pivots are candidates,
and their cosine is then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.components import smallest_ids
from salesatlas.llm.shared import written
from salesatlas.llm.simhash_dedup import runs
from salesatlas.llm.tiles import tiled

#: Vectors that are compared in one tile at most.
TILE = 2048


def well_apart(points: np.ndarray, limit: float) -> np.ndarray:
    """The points without those whose cosine to one kept before is ``limit`` or more; those in crowds come first."""
    kept = points[:0]
    for at in range(0, len(points), 512):
        some = points[at : at + 512]
        some = some[(some @ kept.T < limit).all(axis=1)]
        near, free = some @ some.T >= limit, np.ones(len(some), bool)
        for i in range(len(some)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        kept = np.concatenate([kept, some[free]])
    crowd = np.zeros(len(kept), np.int64)
    for at in range(0, len(points), 512):
        crowd += (points[at : at + 512] @ kept.T >= limit).sum(axis=0)
    return kept[np.argsort(-crowd, kind="stable")]


def pivots_of(vectors: DataFrame, most: int, threshold: float) -> np.ndarray:
    """Reference points: vectors chosen by hash, about eight times the root of their number, at most ``most``.

    Points within twice the angle of ``threshold`` of another are left out.
    Else a crowd of near-equal vectors would have so many pivots that its
    members seldom share one; now they share the same few.
    """
    n = vectors.count()
    wanted = min(most, math.ceil(8 * math.sqrt(n)))
    rows = vectors.orderBy(F.xxhash64("label", "unit"), "unit", "label").limit(wanted).select("unit").collect()
    points = np.array([np.frombuffer(r.unit, np.float64) for r in rows], np.float32)
    return well_apart(points, 2 * max(threshold, 0.0) ** 2 - 1)


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, nearest: int = 8, shared: int = 1, most_pivots: int = 1 << 16,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every vector.

    Vectors with equal labels are linked if the cosine of their whole vectors,
    in double precision, is ``threshold`` or more. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by
    links, ``kept`` marks the vector that has it.

    A vector is listed under its ``nearest`` pivots; pairs that share at least
    ``shared`` of them are verified, in the list of the first pivot they share,
    so that none counts twice. Pivots are a bounded sample of the vectors
    (``most_pivots``) that lie well apart, the lists hold every vector. So a
    group of near-equal vectors is compared whole, whatever its size. Equal
    vectors are compared once; a long list is compared in tiles, which return counts and one link a
    vector, never all pairs.

    Vectors that are null, zero or hold null or non-finite components, and
    those without a label, link with nothing. Vectors of different lengths
    aren't linked either. Rows without an id count as links of others, and have
    the smallest id they reach or null. Repeated rows count as vectors of their own.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    fine = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for vector in batch.column("vector").to_pylist():
                x = np.array(vector)
                x = x / np.abs(x).max()
                units.append((x / np.linalg.norm(x)).tobytes())
            columns = [batch.column("id"), batch.column("label"), pa.array(units, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "unit"])

    units = written(usable.mapInArrow(scaled, "id long, label string, unit binary"))
    # Rows with equal vectors are one node.
    nodes = units.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = written(nodes.withColumn("node", F.monotonically_increasing_id()))
    by_length = {}
    for (size,) in nodes.select(F.length("unit")).distinct().collect():  # as a rule one length
        by_length[size] = pivots_of(nodes.where(F.length("unit") == size), most_pivots, threshold)
    shipped = vectors.sparkSession.sparkContext.broadcast(by_length)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("unit").to_pylist()
            lists: list = [None] * len(data)
            for size, pivots in shipped.value.items():
                own = [i for i, x in enumerate(data) if len(x) == size]
                count = min(nearest, len(pivots))
                for at in range(0, len(own), 1024):
                    some = own[at : at + 1024]
                    x = np.frombuffer(b"".join(data[i] for i in some)).reshape(len(some), -1).astype(np.float32)
                    near = np.argpartition(-(x @ pivots.T), count - 1, axis=1)[:, :count].astype(np.int32)
                    for i, pivot in zip(some, np.sort(near, axis=1), strict=True):
                        lists[i] = pivot
            lists = pa.array(lists, pa.list_(pa.int32()))
            yield batch.select(["label", "unit", "node", "copies"]).append_column("pivots", lists)

    index = nodes.mapInArrow(listed, "label string, unit binary, node long, copies long, pivots array<int>")
    lists = index.select("*", F.explode("pivots").alias("pivot"), F.xxhash64("label", F.length("unit")).alias("kind"))
    compared = tiled(lists, ["kind", "pivot"], "node", TILE)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["node", "copies", "unit", "pivots", "part"]
        for keys, found in runs(batches, ["kind", "pivot", "tile_a", "tile_b"], columns):
            yield tile_pairs(keys, found, threshold, shared)

    pairs = written(compared.mapInArrow(verified, "node long, links long, other long"))
    totals = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    groups = smallest_ids(nodes.select("node", "id"), pairs.select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = nodes.join(totals, "node", "left").join(groups, "node").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    linked = units.join(nodes, ["label", "unit"]).select("id", "n_links", "component_id")
    alone = rows.where(F.col("label").isNull() | ~F.coalesce(fine, F.lit(False)))
    alone = alone.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    return linked.union(alone).select(F.col("id").alias(id_column), "n_links", "component_id", kept)


def tile_pairs(keys: tuple, rows: dict[str, np.ndarray], threshold: float, shared: int) -> pa.RecordBatch:
    """Verify the pairs of a tile that share enough pivots, this list's pivot first of all.

    Returns for each linked row the number of vectors it links with, and one
    other row of the tile that it reaches.
    """
    node, copies, part = rows["node"], rows["copies"], rows["part"]
    x = np.frombuffer(b"".join(rows["unit"].tolist())).reshape(len(node), -1)
    described = np.stack(rows["pivots"].tolist())
    lowest = described[:, 0]  # the pivots are sorted
    left, right = np.flatnonzero(part == keys[2]), np.flatnonzero(part == keys[3])
    left = left[np.argsort(lowest[left], kind="stable")]
    found = []
    for at in range(0, len(left), 128):
        some, others = left[at : at + 128], right
        if lowest[some[0]] == lowest[some[-1]] != keys[1]:  # rows with the same lowest pivot meet in its list
            others = right[lowest[right] != lowest[some[0]]]
        cosine = x[some] @ x[others].T
        i, j = np.nonzero(cosine >= threshold - 1e-9)
        a, b, cosine = some[i], others[j], cosine[i, j]
        if keys[2] == keys[3]:
            once = a < b
            a, b, cosine = a[once], b[once], cosine[once]
        counted = np.ones(len(a), bool)
        close = np.flatnonzero(cosine < threshold + 1e-9)
        counted[close] = np.einsum("ij,ij->i", x[a[close]], x[b[close]]) >= threshold
        open_ = np.flatnonzero((lowest[a] != keys[1]) | (lowest[b] != keys[1]) | (shared > 1))
        common = described[a[open_]][:, :, None] == described[b[open_]][:, None, :]
        first = np.where(common.any(axis=2), described[a[open_]], np.iinfo(np.int32).max).min(axis=1)
        counted[open_] &= (first == keys[1]) & (common.sum(axis=(1, 2)) >= shared)
        found.append((a[counted], b[counted]))
    a, b = (np.concatenate([np.zeros(0, np.int64), *(pair[i] for pair in found)]) for i in (0, 1))
    links = np.zeros(len(node), np.int64)
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    reached, before = np.arange(len(node)), None
    while before is None or (reached != before).any():
        before = reached.copy()
        least = np.minimum(reached[a], reached[b])
        np.minimum.at(reached, a, least)
        np.minimum.at(reached, b, least)
        reached = reached[reached]
    some = np.flatnonzero(links)
    columns = [pa.array(node[some]), pa.array(links[some]), pa.array(node[reached[some]])]
    return pa.RecordBatch.from_arrays(columns, names=["node", "links", "other"])
