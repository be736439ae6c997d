"""URL verdicts, source mixing and sharding."""

from __future__ import annotations

import math
import struct
from bisect import bisect_left
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from salesatlas.llm.sharding import lookup_table, sharded
from salesatlas.llm.source_mixing import cumulative_poisson, mix
from salesatlas.llm.url_templates import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_and_templates(spark):
    rows = [
        (1, "http://a.Example.NET/en/1?x", "example.net/en/", "allow"),
        (2, "https://example.net/fr/1", "net/", "block"),
        (3, "https://net", None, "allow"),
        (4, "https://www.example.com/de/", "example.com/de/", "block"),
        (5, "https://www.example.com/DE/", None, "allow"),
        (6, "https://badexample.com/de/", None, "allow"),
        (7, None, None, "allow"),
        (8, "no address", None, "allow"),
        (9, "x://site.org/fr/a://b.net/c", "org/fr/", "allow"),
        (None, "https://planet/en", None, "allow"),
    ]
    rows += [(100 + i, f"https://shop.test/offers/{i}.html", None, "block") for i in range(60)]
    rows += [(200 + i, f"https://shop.test/articles/a{i}/text", None, "allow") for i in range(60)]
    rows += [(300 + i, f"https://shop.test/news/title-{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}", None, "allow") for i in range(60)]
    labels = [(i, 0) for i in range(100, 150)] + [(i, 1) for i in range(200, 250)] + [(i, 1) for i in range(300, 330)] + [(1, None)]
    pages = spark.createDataFrame([(i, u, "x") for i, u, *_ in rows], "page_id long, url string, host string")
    out = {r.page_id: r for r in judge_urls(pages, RULES, spark.createDataFrame(labels, "id long, good int")).collect()}
    assert {i: (r.rule, r.verdict) for i, r in out.items()} == {i: (rule, verdict) for i, _, rule, verdict in rows}
    assert (out[1].host, out[1].path) == ("a.example.net", "/en/1") and (out[7].host, out[8].path) == ("", "")
    assert (out[9].host, out[9].path) == ("site.org", "/fr/a://b.net/c")
    assert {out[i].template for i in range(300, 360)} == {"/news/*"} and out[100].template == "/offers/#.html"
    empty = judge_urls(pages.limit(0), {}, spark.createDataFrame([], "id long, good int"))
    assert empty.count() == 0


@pytest.mark.parametrize("users", [20, 80])
def test_bad_pages_of_many_users_are_judged_together(spark, users):
    names = ["".join("abcdefghij"[int(c)] for c in f"{i:03d}") for i in range(users)]
    urls = [f"https://host.test/{name}/post/{i}" for name in names for i in range(25)]
    bad = len(urls)
    urls += [f"https://host.test/docs/{i}" for i in range(4 * bad)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = [(i, int(i >= bad)) for i in range(len(urls)) if i >= bad or i % 25 < 14]
    out = judge_urls(pages, {}, spark.createDataFrame(labels, "id long, good int"))
    assert {(r.bad, r.verdict) for r in out.selectExpr(f"page_id < {bad} as bad", "verdict").distinct().collect()} == {
        (True, "block"), (False, "allow")
    }


def test_deep_branches_have_verdicts_of_their_own(spark):
    names = ["".join("abcdefghij"[int(c)] for c in f"{i:03d}") for i in range(60)]
    urls = [f"https://host.test/a/b/c/d/e/f/{kind}/{name}" for kind in ("good", "bad") for name in names]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "id long, good int")
    out = judge_urls(pages, {}, labels).select("template", "verdict").distinct().collect()
    assert {tuple(r) for r in out} == {("/a/b/c/d/e/f/good/*", "allow"), ("/a/b/c/d/e/f/bad/*", "block")}


@pytest.mark.parametrize("mean", [0.0, 0.2, 3.0, 900.0])
def test_cumulative_poisson(mean):
    steps = cumulative_poisson(mean)
    assert math.isclose(steps[-1], 1, abs_tol=1e-9) and steps == sorted(steps)
    assert math.isclose(sum(1 - x for x in steps), mean, rel_tol=1e-6, abs_tol=1e-9)


def test_sources_get_their_shares(spark):
    docs = spark.range(20000).selectExpr(
        "id as doc_id", "case when id % 10 < 7 then 'large' when id % 10 < 9 then 'small' when id % 20 = 9 then 'rest' end as source", "'x' as _copy"
    )
    out = mix(docs, {"large": 1.0, "small": 2.0, "absent": 5.0, "other": 1.0})
    assert out.columns == docs.columns
    counts = {r["source"]: r["count"] for r in out.groupBy("source").count().collect()}
    assert abs(counts["large"] - 5000) < 350 and abs(counts["small"] - 10000) < 500
    assert abs(counts["rest"] + counts[None] - 5000) < 500
    copies = Counter(r["count"] for r in out.where("source = 'small'").groupBy("doc_id").count().collect())
    for n in range(1, 5):  # 4,000 documents with a mean of 2.5
        expected = 4000 * math.exp(-2.5) * 2.5**n / math.factorial(n)
        assert abs(copies[n] - expected) < 5 * math.sqrt(expected)
    again = mix(docs.repartition(3), {"large": 1.0, "small": 2.0, "absent": 5.0, "other": 1.0})
    assert again.exceptAll(out).count() == 0 and again.count() == out.count()
    first = [r.doc_id for r in out.limit(50).collect()]
    assert first != sorted(first)
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id long, source string")
    assert mix(odd, {"a": 1.0}).where("source is null").count() == 0 and mix(odd.limit(0), {"a": 1.0}).count() == 0


def _hash(*values: tuple[str, int]) -> int:
    """The chained 64-bit hash of numbers given with their binary formats."""
    found = 42
    for kind, value in values:
        found = xxhash.xxh64_intdigest(struct.pack(f"<{kind}", value), seed=found)
    return found


def test_each_document_comes_as_often_as_its_number_says(spark):
    docs = spark.range(900).selectExpr("id as doc_id", "case when id < 3 then 'rare' when id < 100 then 'few' else 'many' end as source")
    want = Counter()
    for i in range(900):
        rate = 300 / (3 if i < 3 else 97 if i < 100 else 800)
        parts = math.ceil(rate / 64)
        for part in range(1, parts + 1):
            u = ((_hash(("i", 5), ("q", i), ("i", part)) >> 12) + 0.5) * 2.0**-52
            want[i] += bisect_left(cumulative_poisson(rate / parts), u)
    assert Counter(r.doc_id for r in mix(docs, seed=5).collect()) == +want


def test_one_document_stands_for_a_source(spark):
    docs = spark.range(200_001).selectExpr("id as doc_id", "if(id = 0, 'single', 'large') as source")
    counts = {r["source"]: r["count"] for r in mix(docs).groupBy("source").count().collect()}
    assert all(abs(n - 100_000) < 2000 for n in counts.values()) and len(counts) == 2


def test_all_sources_get_equal_shares_without_weights(spark):
    docs = spark.range(30000).selectExpr("id as doc_id", "case when id % 2 = 0 then 'large' when id % 30 > 1 then concat('site', id % 30) end as source")
    counts = [r["count"] for r in mix(docs).groupBy("source").count().collect()]
    assert len(counts) == 16 and all(abs(n - 30000 / 16) < 250 for n in counts)


def test_shards_are_even_and_stay(spark):
    names = [f"s{i}" for i in range(12)]
    table = lookup_table(names)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = lookup_table(names[:-1])
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 11)
    assert moved / len(table) < 0.1
    docs = spark.range(5000).selectExpr("id as doc_id", "'old' as shard", "1 as _other")
    docs = docs.union(docs.limit(1)).union(spark.sql("select null, 'x', 2"))
    out = sharded(docs, names, files_per_shard=2)
    assert out.count() == docs.count() and sorted(out.columns) == sorted(docs.columns)
    counts = [r["count"] for r in out.groupBy("shard").count().collect()]
    assert len(counts) == 12 and max(counts) < 1.3 * min(counts)
    assert sharded(docs.limit(0), names).count() == 0
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])


def test_shards_follow_the_lookup_table(spark):
    names = [f"s{i}" for i in range(5)]
    table = lookup_table(names)
    docs = spark.range(-1000, 1000).selectExpr("id as doc_id", "'a' as _slot", "array(1) as _part", "id as `a.b`")
    out = sharded(docs, names, rows_per_file=100)
    assert sorted(out.columns) == sorted([*docs.columns, "shard"])
    for row in out.collect():
        hashed = _hash(("q", row.doc_id))
        assert row.shard == names[table[(hashed - (hashed >> 63 << 64)) % len(table)]]


def test_no_partition_holds_a_whole_shard(spark):
    docs = spark.range(4000).selectExpr("if(id % 3 = 0, null, id) as doc_id", "concat('text ', id) as text")
    out = sharded(docs, ["a", "b"], rows_per_file=200).withColumn("part", F.spark_partition_id())
    assert out.count() == 4000
    assert all(1700 < r["count"] < 2300 for r in out.groupBy("shard").count().collect())
    assert max(r["count"] for r in out.groupBy("shard", "part").count().collect()) < 1200
