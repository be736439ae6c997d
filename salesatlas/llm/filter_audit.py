"""How text filters interact: what each removes after others, in every order.

Every document becomes a 32-bit word with one bit for each set of the five
filters, which is set if the document survives all filters of the set. The
number of documents with each bit set says everything about any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import text_slices, written

#: The filters by letter; the position of a letter is its bit.
FILTERS = "ABCDE"
SETS = range(1 << len(FILTERS))
#: The word of a document by the filters that it fails.
WORDS = np.array([sum(1 << s for s in SETS if not s & fails) for fails in SETS], np.uint32)
UPPER = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))


def text_faults(data: bytes) -> int:
    """The filters A to D that a text fails, as bits.

    A: under 200 words; B: less than half of the words are distinct; C: more
    than 2 % of the characters are A-Z; D: it holds one of ``#$%&*|``.
    """
    words = data.split()
    upper = len(data) - len(data.translate(None, UPPER))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    tests = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * upper > 2 * len(data.translate(None, CONTINUED)),
        symbols > 0,
    )
    return sum(1 << i for i, failed in enumerate(tests) if failed)


def positional_counts(group: np.ndarray, word: np.ndarray, groups: int) -> np.ndarray:
    """How many words of each group have each bit set; ``group`` is sorted.

    Carry-save adders take three words of a group at once: one word keeps the
    odd bits, another carries the pairs to the next power of two. At most two
    words of a group are left for each power, whose bits are read one by one.
    """
    counts = np.zeros((groups, 32), np.int64)
    power = 0
    while len(word):
        carried = []
        while True:
            new = np.concatenate([[True], group[1:] != group[:-1]])
            begins = np.flatnonzero(new)
            number = np.arange(len(group)) - begins[np.cumsum(new) - 1]
            # The third word of each three: the two before it belong to the same group.
            third = np.flatnonzero(number % 3 == 2)
            if not len(third):
                break
            a, b, c = word[third - 2], word[third - 1], word[third]
            either = a ^ b
            carried.append((group[third], a & b | c & either))
            word[third] = either ^ c
            left = np.ones(len(word), bool)
            left[third - 2] = left[third - 1] = False
            group, word = group[left], word[left]
        bits = word[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)
        np.add.at(counts, group, bits.astype(np.int64) << power)
        if not carried:
            break
        group, word = (np.concatenate([c[i] for c in carried]) for i in (0, 1))
        order = np.argsort(group, kind="stable")
        group, word, power = group[order], word[order], power + 1
    return counts


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, good, toxic)`` of every document: the filters it fails, as bits, and its labels.

    Filter E fails a text that a smaller id has too. The narrow table of texts'
    digests and the first id of each repeated text are written before they
    meet, so adaptive execution can split a text that a third of all rows have.
    """

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [data or b"" for data in batch.column("text").cast(pa.binary()).to_pylist()]
            faults = pa.array([text_faults(data) for data in texts], pa.int32())
            digests = pa.array([hashlib.sha256(data).digest() for data in texts], pa.binary())
            columns = [batch.column("id"), batch.column("part"), faults, digests]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "fails", "digest"])

    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), part.alias("part"), "text")
    rows = written(rows.mapInArrow(tested, "id long, part string, fails int, digest binary"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    first = written(first.where("n > 1 and first is not null").select("digest", "first"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    repeated = F.col("first").isNotNull() & ~F.coalesce(F.col("id") <= F.col("first"), F.lit(False))
    return rows.join(first, "digest", "left").join(known, "id", "left").select(
        "part",
        F.col("fails").bitwiseOR(F.when(repeated, 1 << FILTERS.index("E")).otherwise(0)).alias("fails"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def survivors(rows: DataFrame) -> DataFrame:
    """``(part, all, good, toxic)``: for each part, the documents that survive each set of filters, by label."""
    kinds = ["all", "good", "toxic"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = pc.dictionary_encode(batch.column("part"))
            part = parts.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(part, kind="stable")
            part = part[order]
            word = WORDS[batch.column("fails").to_numpy(zero_copy_only=False)[order]]
            columns = []
            for kind in kinds:
                own = slice(None) if kind == "all" else batch.column(kind).to_numpy(zero_copy_only=False)[order]
                counts = positional_counts(part[own], word[own].copy(), len(parts.dictionary))
                columns.append(pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel()), 32).cast(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([parts.dictionary, *columns], names=["part", *kinds])

    found = rows.mapInArrow(counted, "part string, " + ", ".join(f"{k} array<long>" for k in kinds))
    totals = found.groupBy("part").agg(*(F.sum(F.col(k)[s]).alias(f"{k}{s}") for k in kinds for s in SETS))
    return totals.select("part", *(F.array(*(F.col(f"{k}{s}") for s in SETS)).alias(k) for k in kinds))


def removed_in_all_orders(alive: Column, bit: int) -> Column:
    """The documents that a filter removes, summed over all orders of the filters."""
    n = len(FILTERS)
    terms = [
        factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (alive[s] - alive[s | bit])
        for s in SETS if not s & bit
    ]
    return sum(terms[1:], terms[0])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, for every part of the corpus.

    Returns a row for every part (a value of ``source``), order of the five
    filters and step. It counts the part's documents: ``kept`` after this step,
    ``removed`` here, ``redundant`` (failing this filter but removed before),
    ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` (removed here, by label), and ``shapley``, what the filter
    removes summed over all orders: divided by their number, its Shapley value.

    A null text counts as empty and a null source as an empty one. Of equal
    texts the smallest id passes filter E, and so do repeated rows with that id;
    a null id comes after all others. Documents without a label count as
    neither good nor toxic. Without documents the result is empty.
    """
    bits = {letter: 1 << i for i, letter in enumerate(FILTERS)}
    found = survivors(failures(docs, labels))
    shares = F.create_map(*(x for f, bit in bits.items() for x in (F.lit(f), removed_in_all_orders(F.col("all"), bit))))
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = found.select("*", shares.alias("shares"), F.explode(orders).alias("filter_order"))
    steps = steps.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    before = sum((F.when(F.instr("filter_order", f) < F.col("step"), bit).otherwise(0) for f, bit in bits.items()), F.lit(0))
    own = F.element_at(F.create_map(*(F.lit(x) for pair in bits.items() for x in pair)), letter)
    steps = steps.select("*", letter.alias("letter"), before.alias("before"), own.alias("own"))

    def removed(kind: str) -> Column:
        alive = F.col(kind)
        return F.get(alive, F.col("before")) - F.get(alive, F.col("before") + F.col("own"))

    everything = len(SETS) - 1
    fails = F.get("all", F.lit(0)) - F.get("all", F.col("own"))
    return steps.select(
        "part", "filter_order", "step",
        F.get("all", F.col("before") + F.col("own")).alias("kept"),
        removed("all").alias("removed"),
        (fails - removed("all")).alias("redundant"),
        (F.get("all", everything - F.col("own")) - F.get("all", F.lit(everything))).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.element_at("shares", F.col("letter")).alias("shapley"),
    )
