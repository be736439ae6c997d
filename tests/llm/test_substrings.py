"""Removal of repeated passages: what is cut stands elsewhere, the rest is untouched."""

from __future__ import annotations

import random

from salesatlas.llm.substring_dedup import cuts, without_repeated_passages


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghijklmnopäß") for _ in range(rng.randint(2, 9))) for _ in range(n))


def test_chunks_resist_insertions():
    rng = random.Random(1)
    passage = words(rng, 400).encode()

    def chunks(data: bytes) -> set[bytes]:
        ends = [0, *cuts(data).tolist()]
        return {data[a:b] for a, b in zip(ends, ends[1:], strict=False)}

    whole = chunks(passage)
    assert len(whole - chunks(b"something new " + passage)) <= 4
    middle = passage.index(b" ", len(passage) // 2)
    assert len(whole - chunks(passage[:middle] + b" inserted" + passage[middle:])) <= 4
    long_word = bytes(rng.choices(range(97, 123), k=20000))
    assert len(cuts(long_word)) > 50 and cuts(long_word)[-1] == 20000
    assert cuts(b"a").tolist() == [1] and len(cuts(b"same " * 500)) < 5


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(2)
    passages = [words(rng, 60) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [words(rng, 40)]
        if i % 3:
            parts += [passages[i % 6], words(rng, 30)]
        rows.append((i, " ".join(parts), "made up", i))
    rows += [(100, rows[0][1], "copy", 1), (101, None, None, 2), (102, "", "x", 3), (102, "", "x", 3), (103, "short", "x", 4)]
    rows += [(104, words(rng, 50) + " " + passages[1] + " " + passages[1], "twice", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, removed_bytes int")
    out = without_repeated_passages(docs).collect()
    assert len(out) == len(rows)
    before = {r[0]: r[1] for r in rows}
    for row in out:
        text = before[row.doc_id]
        data = (text or "").encode()
        cut = b"".join(data[s.start : s.end] for s in row.removed_spans)
        assert row.removed_bytes == len(cut) == len(data) - len((row.text or "").encode())
        assert not cut or any(cut[:60].decode(errors="ignore") in (t or "") for i, t in before.items() if i < row.doc_id or i == 104)
    after = {r.doc_id: r.text for r in out}
    for i in range(0, 60, 3):
        assert after[i] == before[i]
    assert after[100] == "" and after[101] is None and after[103] == "short"
    for number, passage in enumerate(passages):
        holders = [i for i in range(60) if i % 3 and i % 6 == number]
        if holders:
            assert passage in after[holders[0]]
            shared = [len(set(passage.split()) & set(after[i].split())) for i in holders[1:]]
            assert max(shared) < 30 and sum(shared) / len(shared) < 22
    assert without_repeated_passages(docs.limit(0)).count() == 0


def test_passages_without_blanks_go_too(spark):
    rng = random.Random(5)
    text, new = ("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(800)) for _ in range(2))  # made-up text
    docs = spark.createDataFrame([(1, text), (2, text), (3, new + text)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in without_repeated_passages(docs).collect()}
    assert out[1] == text and out[2] == "" and out[3].startswith(new) and len(out[3]) < 900


def test_rows_without_or_with_equal_ids(spark):
    text, other = words(random.Random(3), 80), words(random.Random(4), 80)
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (1, other), (None, other)], "doc_id long, text string")
    out = sorted(((r.doc_id, len(r.text)) for r in without_repeated_passages(docs).collect()), key=str)
    assert out == sorted([(None, len(text)), (None, len(other)), (1, 0), (1, 0), (1, 0)], key=str)


def brute_force(texts: dict[int, str], min_words: int) -> dict[int, list[tuple[int, int]]]:
    """Runs of chunks that stand earlier in some text, if they hold enough words."""
    seen, found = set(), {}
    for key in sorted(texts):
        data = texts[key].encode()
        ends = [0, *cuts(data).tolist()] if data else []
        spans: list[tuple[int, int]] = []
        for a, b in zip(ends, ends[1:], strict=False):
            if data[a:b] in seen:
                joined = spans and spans[-1][1] == a
                spans[-1:] = [(spans[-1][0], b)] if joined else [*spans[-1:], (a, b)]
            seen.add(data[a:b])
        found[key] = [(a, b) for a, b in spans if len(data[a:b].split()) >= min_words]
    return found


def test_same_as_going_through_all_chunks_in_order(spark):
    rng = random.Random(8)
    passages = [words(rng, rng.randint(5, 60)) for _ in range(12)]
    texts = {i: " ".join(rng.choice(passages) if rng.random() < 0.5 else words(rng, 20) for _ in range(rng.randint(0, 6))) for i in range(-30, 90)}
    names = ["id", "_id", "places", "version", "own", "hash", "c1", "a.b"]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` int" for n in names)
    docs = spark.createDataFrame([(i, t, *range(len(names))) for i, t in texts.items()], schema)
    out = without_repeated_passages(docs, min_chars=10**6)
    assert out.columns == [*docs.columns, "removed_bytes", "removed_spans"]
    rows = out.collect()
    assert {r.doc_id: [tuple(s) for s in r.removed_spans] for r in rows} == brute_force(texts, 20)
    assert any(r.removed_spans for r in rows) and all(tuple(r)[2:10] == tuple(range(8)) for r in rows)
    assert without_repeated_passages(docs.limit(0)).count() == 0
