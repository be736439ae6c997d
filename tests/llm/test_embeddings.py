"""Vector groups and link counts against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from salesatlas.llm import embedding_dedup
from salesatlas.llm.embedding_dedup import similar_vectors


def brute_force(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    def linked(a, b):
        if a[2] is None or a[2] != b[2] or any(v is None or None in v or not np.isfinite(v).all() or not any(v) for v in (a[1], b[1])):
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return len(x) == len(y) and float(x @ y / np.linalg.norm(x) / np.linalg.norm(y)) >= threshold

    links = {a[0]: {b[0] for b in rows if a[0] != b[0] and linked(a, b)} for a in rows}
    group = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            group[i] = min([group[i], *(group[j] for j in others)])
    return {i: (len(links[i]), group[i]) for i in links}


def test_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(60):
        base = rng.normal(size=16)
        for _ in range(int(rng.choice([1, 1, 2, 5]))):
            noise = rng.normal(size=16) * rng.choice([0, 0.1, 0.25, 0.4])
            rows.append((len(rows) * 3, (base + noise).astype(np.float32).tolist(), int(i % 3)))
    rows += [(1001, None, 1), (1002, [0.0] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, [None] * 16, 1)]
    rows += [(1005, rows[0][1], None), (1006, rows[0][1], 0), (1007, rows[0][1], 0), (1008, [1.0, 2.0], 0), (1009, [], 0)]
    far = 2**62 - 90  # ids on both sides of zero and far beyond it
    rows = [(i - 90 if i % 2 else i + far, *rest) for i, *rest in rows]
    expected = brute_force(rows, 0.93)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    for tile in (2048, 5):
        monkeypatch.setattr(embedding_dedup, "TILE", tile)
        out = similar_vectors(vectors).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in out} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in out)


def test_recall_of_links_at_the_threshold(spark):
    rng = np.random.default_rng(6)
    n, size = 1500, 64
    first = rng.normal(size=(n, size))
    other = rng.normal(size=(n, size))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.935 * first + np.sqrt(1 - 0.935**2) * other
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([first, second]))]
    out = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert out.where("n_links > 0").count() / (2 * n) >= 0.98


def test_recall_of_links_in_a_large_group(spark):
    rng = np.random.default_rng(7)
    noise = rng.normal(size=(3000, 64))
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    vectors = noise.copy()
    vectors[::3] = np.sqrt(0.94) * noise[1] + np.sqrt(0.06) * noise[::3]  # a third lies around one point
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = int((vectors @ vectors.T >= 0.93).sum()) - len(vectors)
    assert links > 500_000
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = similar_vectors(rows).agg({"n_links": "sum"}).first()[0]
    assert 0.98 * links <= found <= links


def test_odd_rows(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.01], 1), (4, [1.0, 0.01], 1), (None, [0.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    out = sorted(((r.vec_id, r.n_links, r.component_id) for r in similar_vectors(vectors).collect()), key=str)
    assert out == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 0, None)], key=str)
    assert similar_vectors(vectors.limit(0)).count() == 0
