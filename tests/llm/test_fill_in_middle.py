"""Fill-in-the-middle rearrangement against units found one by one, and the round trip."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from salesatlas.llm.fill_in_middle import fill_in_middle, restored

LETTERS = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")


def units(text):
    found = []
    for i, c in enumerate(text):
        if found and c in LETTERS and text[i - 1] in LETTERS:
            found[-1] += c
        else:
            found.append(c)
    return found


def expected(key, text, plain, suffix_first):
    text = text or ""
    own = units(text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 100 - plain:
        return len(own), "plain", None, None, text
    a, b = sorted((h[0] % (len(own) + 1), h[1] % (len(own) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (own[:a], own[a:b], own[b:]))
    if h[3] % 100 < suffix_first:
        return len(own), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(own), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_as_units_one_by_one(spark):
    texts = [
        None, "", "a", "  ", "two words", "é中\r\n\t\x00 x", "<P>", "a<M>b", "<<P", "P><S", ">S>M>", "a1b2 C3",
        "𝒳 and 𝒴 next", "x" * 5000, "long text, " * 3000,
    ]
    rows = [(i, texts[i % len(texts)], "old", "d") for i in range(300)] + [(None, "no id", "x", "y")] + [(7, "twice", "", "")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, digest string")
    out = fill_in_middle(docs, plain=20, suffix_first=50)
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted(((i, *expected(i, t, 20, 50)) for i, t, *_ in rows), key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = out.select("doc_id", restored(F.col("output"), F.col("form")).alias("text")).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(((i, t or "") for i, t, *_ in rows), key=repr)
    assert fill_in_middle(docs.limit(0)).count() == 0
