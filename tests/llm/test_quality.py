"""Statistics against plain Python, trees against their constraints, scores on held-out documents."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesatlas.llm import jobs
from salesatlas.llm.boosting import fit
from salesatlas.llm.quality_network import CHUNK, accepted, chunks, score
from salesatlas.llm.quality_rules import COUNTS, judge, statistics


def plain_statistics(text: str) -> list[int]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = text.split("\n")
    duplicates = sum(bool(re.search("[^\x20\x09-\x0d]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated)]


@settings(max_examples=400, deadline=None)
@given(st.text("ab \n\t\r\x0b\x1c\x85\xa0é𐍈#|<", max_size=60))
def test_statistics_equal_plain_ones(text):
    assert statistics(text.encode())[0] == plain_statistics(text)


def test_trees_learn_and_keep_their_directions():
    rng = np.random.default_rng(1)
    rows = rng.uniform(size=(3000, 3))
    labels = ((rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) + 0.1 * rng.normal(size=3000)) > 0.5).astype(float)
    forest = fit(rows[:2000], labels[:2000], [1, 0, -1])
    assert ((forest.probability(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.85
    for feature, direction in ((0, 1), (2, -1)):
        for row in rows[:50]:
            line = np.repeat(row[None], 40, axis=0)
            line[:, feature] = np.linspace(0, 1, 40)
            assert (np.diff(forest.margin(line)) * direction >= -1e-12).all()
    assert fit(rows, np.ones(3000), [0, 0, 0]).probability(rows[:1])[0] > 0.99


def test_chunks_cover_every_byte():
    for size in (0, 1, CHUNK, CHUNK + 1, 5000):
        data = bytes(np.random.default_rng(size).integers(1, 256, size, dtype=np.uint8))
        raw, run = chunks(data)
        assert raw.shape == run.shape and raw.shape[1] == CHUNK
        assert b"".join(bytes(x[: CHUNK - 64]) for x in raw[:-1]) + bytes(raw[-1]) == data.ljust(len(raw) * (CHUNK - 64) + 64, b"\0")
    assert chunks(b"say it again, " * 60)[1][1:-1].min() > 0


ODD = [(1, None), (2, ""), (3, "a " * 100_000), (None, "word"), (4, "é𐍈 \0"), (4, "é𐍈 \0")]


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = jobs.quality_scores(spark, folder)
    right = scores.where("held_out").join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert right.first()[0] > 0.95
    docs, rules = spark.read.parquet(f"{folder}/documents.parquet"), jobs.rule_verdicts(spark, folder)
    assert rules.count() == docs.count()
    good = rules.where("not base_failed").join(labels, "doc_id")
    assert good.select(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, score string")
    assert score(docs, None).where("score = 0.5 and predicted = 1").count() == len(ODD)
    network = jobs.quality_network.train(docs, spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int"))
    assert score(docs, network).where("score between 0 and 1").count() == len(ODD)
    assert accepted(docs, None).columns == docs.columns and accepted(docs, None).count() == len(ODD)
    forest = fit(np.zeros((0, 10)), np.zeros(0), [0] * 10)
    out = {r.doc_id: r for r in judge(docs, forest).collect()}
    assert all(r.base_failed and not r.kept for r in out.values())
    assert [out[3][c] for c in COUNTS] == [100_000, 100_000, 0, 0, 100_000] and out[1].n_words == 0
    assert judge(docs.limit(0), forest).count() == 0 and score(docs.limit(0), network).count() == 0
