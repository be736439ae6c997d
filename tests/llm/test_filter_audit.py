"""The filters' interactions against every order applied to every document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from salesatlas.llm.filter_audit import audit, positional_counts


def fails(text, texts_before):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = "A" if len(words) < 200 else ""
    found += "B" if 100 * len(set(words)) < 50 * len(words) else ""
    found += "C" if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else ""
    found += "D" if re.search(r"[#$%&*|]", text) else ""
    return found + ("E" if text in texts_before else "")


def brute_force(docs, labels):
    """Rows of the audit by (part, order, step)."""
    ids = {}
    for key, text, _ in docs:
        ids.setdefault(text or "", []).append(key)
    rows = []
    for key, text, source in docs:
        text = text or ""
        smaller = [k for k in ids[text] if k is not None and (key is None or k < key)]
        rows.append((source or "", fails(text, [text] if smaller else []), *labels.get(key, (None, None))))
    out, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {r[0] for r in rows}:
            left = [r for r in rows if r[0] == part]
            own = left
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shares[part, f] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), sum(f in r[1] for r in own) - len(gone), sum(r[1] == f for r in own),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone),
                ]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_same_as_applying_every_order(spark):
    rng = random.Random(5)
    words = ["alpha", "beta", "GAMMA", "δέλτα", "x#y", "Zeta", "eta", "theta", "iota", "kappa"]
    texts = [None, "", " \n", "\x1cone word"]
    texts += [" ".join(f"{rng.choice(words[: rng.randint(1, 10)])}{rng.randint(0, n)}" for _ in range(rng.choice([150, 199, 200, 260]))) for n in [1, 50, 900] * 12]
    docs = [(i, rng.choice(texts), rng.choice([None, "", "a", "b", "中"])) for i in range(-20, 280)]
    docs += [(None, texts[5], "a"), (None, "only here", "b")] + [(-20, docs[0][1], docs[0][2])] * 2
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(-20, 200)}
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, source string, digest string, fails int")
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    out = audit(frame, known)
    assert dict(out.dtypes)["shapley"] == "bigint" and dict(out.dtypes)["step"] == "int"
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in out.collect()}
    assert got == brute_force(docs, labels)
    assert audit(frame.limit(0), known).count() == 0


def test_positional_counts():
    rng = np.random.default_rng(3)
    group = np.sort(rng.integers(0, 9, 5000) ** 2 % 11)
    word = rng.integers(0, 1 << 32, 5000, dtype=np.uint64).astype(np.uint32)
    want = np.zeros((12, 32), np.int64)
    for g, w in zip(group.tolist(), word.tolist(), strict=True):
        want[g] += [w >> i & 1 for i in range(32)]
    assert (positional_counts(group, word.copy(), 12) == want).all()
    assert not positional_counts(group[:0], word[:0], 2).any()
