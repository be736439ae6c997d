"""Near-copies by SimHash: fingerprints of word shingles, linked through BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.components import smallest_ids
from salesatlas.llm.shared import text_slices, written
from salesatlas.llm.tiles import tiled

#: Seed of the shingles' XXH64 hashes.
SEED = 42
#: Fingerprints that are compared in one tile at most.
TILE = 2048


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if more than half of their hashes set it.

    A-Z count as a-z and ASCII white space parts words. A text of fewer words
    than a shingle is one shingle; without words the fingerprint is zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every whole text; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, "id long, fingerprint long")


class Tree:
    """A BK-tree: a node's children are keyed by their Hamming distance to it."""

    def __init__(self, root: int):
        self.children: dict[int, dict[int, int]] = {root: {}}
        self.root = root

    def add(self, value: int) -> None:
        node = self.root
        while node != value:
            distance = (node ^ value).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = value
                self.children[value] = {}
                return
            node = self.children[node][distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """The tree's values at most ``radius`` bits away: only edges that can lead there are followed."""
        open_ = [self.root]
        while open_:
            node = open_.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            open_.extend(c for d, c in self.children[node].items() if abs(d - distance) <= radius)


def tile_links(values: list[int], parts: list[int], within_one: bool, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join whatever is linked in a tile: at most one for each value, never all pairs."""
    leader = {v: v for v in values}

    def lead(v: int) -> int:
        while leader[v] != v:
            leader[v] = v = leader[leader[v]]
        return v

    tree = None
    first = parts[0]
    if not within_one:
        for value, part in zip(values, parts, strict=True):
            if part == first:
                tree = tree or Tree(value)
                tree.add(value)
    for value, part in zip(values, parts, strict=True):
        if not within_one and part == first:
            continue
        for other in tree.within(value, radius) if tree else ():
            a, b = lead(value), lead(other)
            if a != b:
                leader[a] = b
                yield value, other
        if within_one:
            tree = tree or Tree(value)
            tree.add(value)


def links(values: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct ``values (fingerprint)`` that tie all near ones together.

    The 64 bits are cut into ``radius + 2`` blocks. Fingerprints at most
    ``radius`` bits apart agree in two whole blocks at least, so the trees are
    sharded by pairs of blocks with their values, and every near pair meets in
    some shard. A tree per shard takes the place of trees broadcast to all
    tasks, whose size would grow with the corpus.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    pairs = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(masks, 2)]
    shards = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in pairs))).alias("mask", "kept")
    rows = tiled(values.select("fingerprint", shards), ["mask", "kept"], "fingerprint", TILE)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, columns in runs(batches, ["mask", "kept", "tile_a", "tile_b"], ["fingerprint", "part"]):
            values = columns["fingerprint"].view(np.uint64).tolist()
            found = list(tile_links(values, columns["part"].tolist(), keys[2] == keys[3], radius))
            if found:
                ends = [pa.array(np.array([x[i] for x in found], np.uint64).view(np.int64)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    return rows.mapInArrow(linked, "a long, b long")


def runs(
    batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]
) -> Iterator[tuple[tuple, dict[str, np.ndarray]]]:
    """Runs of two or more sorted rows with equal keys, also where a run spans batches."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        now = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in [*keys, *columns]}
        held = now if held is None else {c: np.concatenate([held[c], now[c]]) for c in now}
        changed = np.zeros(len(held[keys[0]]), bool)
        for k in keys:
            changed[1:] |= held[k][1:] != held[k][:-1]
        cuts = [0, *np.flatnonzero(changed).tolist()]
        sizes = np.diff(cuts)
        for i in np.flatnonzero(sizes > 1).tolist():
            a, b = cuts[i], cuts[i + 1]
            yield tuple(held[k][a] for k in keys), {c: held[c][a:b] for c in columns}
        held = {c: x[cuts[-1] :] for c, x in held.items()}
    if held is not None and len(held[keys[0]]) > 1:
        yield tuple(held[k][0] for k in keys), {c: held[c] for c in columns}


def near_copies(
    docs: DataFrame, shingle: int = 4, radius: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id that a document can reach by links, its
    own included. Equal fingerprints are compared once, so groups of copies
    cost no more than one text. ``fingerprint`` has 16 hexadecimal digits.

    Null and empty texts have fingerprint zero and are linked like others.
    Rows without an id get the component of their fingerprint, which is null if
    no linked row has an id. Repeated rows come back as often as they came.
    """
    found = written(fingerprints(docs, shingle, id_column, text_column))
    values = written(found.groupBy("fingerprint").agg(F.min("id").alias("id")))
    nodes = values.select(F.col("fingerprint").alias("node"), "id")
    grouped = smallest_ids(nodes, links(values, radius)).withColumnRenamed("node", "fingerprint")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.join(grouped, "fingerprint").select(
        F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """The documents with one of each group of near-copies, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay; rows with equal ids stay or go together.
    """
    found = near_copies(docs, shingle, radius)
    return docs.join(found.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti")
