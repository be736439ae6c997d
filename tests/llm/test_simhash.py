"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from salesatlas.llm import simhash_dedup
from salesatlas.llm.simhash_dedup import fingerprint, near_copies, without_near_copies


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in values}
    for _ in values:
        for i, x in values.items():
            for j, y in values.items():
                if (x ^ y).bit_count() <= radius:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one TWO"), (905, "Ä b c d e")]
    for i in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for j in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(j % 3):
                copy[rng.randrange(120)] = "changed"
            rows.append((i * 10 + j, " ".join(copy)))
    return rows


def test_groups_equal_brute_force(spark, monkeypatch):
    far = 2**62 - 60  # ids on both sides of zero and far beyond it
    rows = [(i - 30 if i % 2 else i + far, t) for i, t in texts()]
    values = {i: plain_fingerprint(t) for i, t in rows}
    expected = smallest_reachable(values, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    for tile in (2048, 3):  # also with groups that are cut into tiles
        monkeypatch.setattr(simhash_dedup, "TILE", tile)
        out = near_copies(docs).collect()
        assert {r.doc_id: int(r.fingerprint, 16) for r in out} == values
        assert {r.doc_id: r.component_id for r in out} == expected
    kept = {r.doc_id for r in without_near_copies(docs).collect()}
    assert kept == set(expected.values())


def test_fingerprint_uses_sparks_hash(spark):
    text = "just four short words"
    assert fingerprint(text.encode(), 4) == spark.range(1).select(F.xxhash64(F.lit(text))).first()[0] % 2**64


def test_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "quite another short text"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted(((r.doc_id, r.component_id) for r in near_copies(docs).collect()), key=str)
    assert out == sorted([(1, 1), (1, 1), (None, 1), (None, None), (7, 7)], key=str)
    assert near_copies(docs.limit(0)).count() == 0
