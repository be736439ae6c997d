"""Token lattices against the tokenizer itself and against brute force."""

from __future__ import annotations

import math
import os
import struct
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from salesatlas.llm.pieces import UNIGRAM_TYPE, by_automaton, by_tree, edges, unigram_model, vocabulary
from salesatlas.llm.sampled_encoding import Choices, copies_encoded, decode, mixed, sample_encodings, sampled_paths
from salesatlas.llm.token_counts import best_segmentations, count_tokens

with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    MODEL = unigram_model(file.read())
TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL)


def counted(texts: list[str], model: bytes = MODEL) -> list[int]:
    vocab = vocabulary(model)
    sizes, places, units = vocab.units(texts)
    _, count = best_segmentations(vocab, units)
    return np.bincount(np.repeat(np.arange(len(sizes)), sizes), count[places], len(sizes)).astype(int).tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abcdefthions ,.ABéüß\n▁19", min_size=1, max_size=60), min_size=1, max_size=5))
def test_counts_equal_the_tokenizers(texts):
    assert counted(texts) == [len(x) for x in TOKENIZER.encode(texts)]


def tiny_model(pieces: dict[str, float]) -> bytes:
    """A unigram model file with a few pieces, made up for the test."""
    rows = [("<unk>", 0.0, b"\x18\x02"), ("<s>", 0.0, b"\x18\x03"), ("</s>", 0.0, b"\x18\x03"), *((p, s, b"") for p, s in pieces.items())]
    out = b""
    for piece, score, kind in rows:
        field = bytes([10, len(piece.encode())]) + piece.encode() + b"\x15" + struct.pack("<f", score) + kind
        out += bytes([10, len(field)]) + field
    return out + UNIGRAM_TYPE + b"\x1a\x0a\x0a\x08identity"


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(-6, -1), max_size=12),
    st.lists(st.text("ab ", min_size=1, max_size=14), min_size=1, max_size=6),
)
def test_ties_are_settled_as_in_the_tokenizer(longer, texts):
    model = tiny_model({"▁": -3.0, "a": -2.0, "b": -2.0} | {k: float(v) for k, v in longer.items()})
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert counted(texts, model) == [len(x) for x in tokenizer.encode(texts)]


def test_unknown_characters_count_their_bytes():
    assert counted(["𐍈", "a 𐍈𐍈 b"]) == [len(x) for x in TOKENIZER.encode(["𐍈", "a 𐍈𐍈 b"])]


def all_paths(choices: Choices, unit: int) -> dict[tuple, float]:
    """Every path through one unit with its log-probability."""
    found, open_ = {}, [((), choices.first[unit], 0.0)]
    while open_:
        path, node, log_p = open_.pop()
        if node == choices.last[unit]:
            found[path] = log_p
            continue
        for e in range(choices.at[node], choices.at[node] + choices.size[node]):
            open_.append(((*path, e), choices.end[e], log_p + choices.log_p[e]))
    return found


def test_samples_are_distinct_and_follow_sampling_without_replacement():
    vocab = vocabulary(MODEL)
    sizes, places, units = vocab.units(["in on"])
    choices = Choices(vocab, 0.3)
    choices.places(["other", "on"])
    places = choices.places(units)[places]
    whole = {a + b: p + q for a, p in all_paths(choices, places[0]).items() for b, q in all_paths(choices, places[1]).items()}
    assert math.isclose(sum(map(math.exp, whole.values())), 1, rel_tol=1e-9)
    n, k = 20000, 3
    keys = mixed(np.arange(n, dtype=np.uint64))
    drawn: dict[int, list] = {}
    included = Counter()
    for text, _, own, log_p, inclusion in sampled_paths(choices, np.repeat(sizes, n), np.tile(places, n), keys, [k] * n):
        path = tuple(own.tolist())
        assert math.isclose(log_p, whole[path], abs_tol=1e-9)
        drawn.setdefault(text, []).append(path)
        included[path] += math.exp(-inclusion) / n
    assert all(len(set(x)) == k for x in drawn.values())
    p = {path: math.exp(x) for path, x in whole.items()}
    first, second = Counter(x[0] for x in drawn.values()), Counter(x[1] for x in drawn.values())
    for path, x in p.items():
        expected = sum(y * x / (1 - y) for other, y in p.items() if other != path)
        assert abs(first[path] / n - x) < 5 * math.sqrt(x / n) + 1e-3
        assert abs(second[path] / n - expected) < 5 * math.sqrt(expected / n) + 1e-3
        if x > 0.02:  # dividing by the inclusion probability gives an unbiased count
            assert abs(included[path] - 1) < 0.15


ODD = [
    (1, "The cat sat on the mat."), (1, "The cat sat on the mat."), (2, ""), (3, None), (None, "no id"),
    (4, "  two  spaces \n and 𐍈 byte pieces\t"), (5, "word " * 3000), (6, "x" * 5000),
]


def test_sampled_encodings_decode_to_the_text(spark):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in ODD], "doc_id long, text string, ids string, sample int")
    out = decode(sample_encodings(docs, MODEL, k=2), MODEL).collect()
    by_id: dict = {}
    for row in out:
        by_id.setdefault(row.doc_id, []).append(row)
    texts = dict(ODD)
    assert set(by_id) == set(texts)
    for key, rows in by_id.items():
        assert all(row.text == (texts[key] or "") for row in rows)
        assert all(row.log_prob <= 0 and row.log_inclusion <= 0 for row in rows)
    assert len(by_id[2]) == len(by_id[3]) == 1 and by_id[2][0].ids == []
    assert len({tuple(row.ids) for row in by_id[5]}) == 2
    assert len({tuple(row.ids) for row in by_id[1]}) == 2 and len(by_id[1]) == 4
    again = {(r.doc_id, r.sample, tuple(r.ids)) for r in sample_encodings(docs.repartition(5), MODEL, k=2).collect()}
    assert again == {(r.doc_id, r.sample, tuple(r.ids)) for r in out}


def test_forgotten_lattices_change_nothing():
    vocab = vocabulary(MODEL)
    sizes, places, units = vocab.units(["The cat sat on the mat.", "on the other hand"])
    keys = mixed(np.arange(2, dtype=np.uint64))
    found = []
    for limit in (10, 10**6):
        choices = Choices(vocab, 1.0, limit)
        for some in (["▁cat", "▁dog"], ["▁sat", "▁mat."], units):
            at = choices.places(some)
        paths = sampled_paths(choices, sizes, at[places], keys, [3, 2])
        found.append([(t, rank, choices.ids(own).tolist(), total) for t, rank, own, total, _ in paths])
        assert len(choices.known) == (len(units) if limit == 10 else len({"▁dog", *units}))
    assert found[0] == found[1] and len(found[0]) == 5


def test_copies_of_a_document_get_different_samples(spark):
    rows = [(1, "The cat sat on the mat.")] * 7 + [(2, "a")] * 5 + [(3, "once")] + [(None, None)] * 2 + [(4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = decode(copies_encoded(docs, MODEL, most=4), MODEL).collect()
    assert Counter((r.doc_id, r.text) for r in out) == Counter((i, t or "") for i, t in rows)
    assert len({tuple(r.ids) for r in out if r.doc_id == 1}) >= 4
    assert copies_encoded(docs.limit(0), MODEL).count() == 0


def test_counts_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in ODD], "doc_id long, text string, score double")
    out = [(r.doc_id, r.n_tokens) for r in count_tokens(docs, MODEL).collect()]
    assert sorted(out, key=str) == sorted([(i, len(TOKENIZER.encode(t or ""))) for i, t in ODD], key=str)
    assert count_tokens(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("texts", [[], [""], ["", "a"]])
def test_few_texts(texts):
    assert counted(texts) == [len(TOKENIZER.encode(t)) for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abcdefthions ,.ABéüß\n▁19𐍈\x01", max_size=60), max_size=5))
def test_tree_and_automaton_find_the_same_pieces(texts):
    vocab = vocabulary(MODEL)
    sizes, places, units = vocab.units(texts)
    normalized = vocab.processor.normalize(texts) if texts else []
    assert "".join(units[i] for i in places) == "".join(normalized) and len(sizes) == len(texts)
    if units:
        one, other = edges(vocab, units, by_tree), edges(vocab, units, by_automaton)
        assert all(np.array_equal(getattr(one, x), getattr(other, x)) for x in ("start", "end", "piece", "n_ids"))


def test_common_words_stay_when_room_is_short():
    choices = Choices(vocabulary(MODEL), 1.0, limit=10)
    solved = []
    add = choices.add
    choices.add = lambda units: (solved.append(list(units)), add(units))
    choices.places(["▁the", "▁cat"])
    choices.places(["▁dog", "▁the"])
    assert solved == [["▁the", "▁cat"], ["▁dog"]] and list(choices.known) == ["▁the", "▁dog"]
