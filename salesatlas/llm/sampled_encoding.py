"""SentencePiece encoding by sampling without replacement, and decoding.

Distinct segmentations of a text are drawn with the Gumbel top-k trick: every
segmentation has its log-probability plus Gumbel noise, and the k largest are
the sample. The noise is drawn top-down. A subtree of the lattice's paths has
one perturbed value, the maximum of its paths, so a best-first (A*) search that
always opens the subtree with the largest value meets the segmentations in
order and opens nothing else.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.pieces import Vocabulary, by_distance, by_tree, edges, groups, vocabulary
from salesatlas.llm.shared import text_slices, texts_of

#: Bytes of text that a worker samples at once.
SLICE = 800_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit counters (SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 from 64-bit counters."""
    return ((mixed(x) >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def gumbel(x: np.ndarray) -> np.ndarray:
    """Standard Gumbel noise from 64-bit counters."""
    return -np.log(-np.log(uniform(x)))


class Choices:
    """At each position of the units met so far: the pieces to go on with, and their probabilities.

    Units stay for the next slices of text, so that common words are solved
    once. When there are ``limit`` edges, those that the next slice lacks go.
    """

    def __init__(self, vocab: Vocabulary, smoothing: float, limit: int = 1_500_000):
        self.vocab, self.smoothing, self.limit = vocab, smoothing, limit
        self.known: dict[str, int] = {}
        self.text = ""
        # For each edge, in order of its start
        self.start, self.end, self.piece = (np.zeros(0, np.int32) for _ in range(3))
        self.n_ids, self.log_p, self.upto = np.zeros(0, np.int8), np.zeros(0), np.zeros(0)
        # For each position: its first edge and how many there are. For each unit: where it starts and ends
        self.at, self.size, self.first, self.last = (np.zeros(0, np.int32) for _ in range(4))

    def places(self, units: list[str]) -> np.ndarray:
        """The number of each unit here; new ones are added."""
        new = [u for u in units if u not in self.known]
        if new:
            if len(self.start) > self.limit:
                self.keep([u for u in units if u in self.known])
            self.add(new)
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def keep(self, units: list[str]) -> None:
        """Forget all other units."""
        kept = np.zeros(len(self.first), bool)
        kept[[self.known[u] for u in units]] = True
        nodes = np.repeat(kept, self.last - self.first + 1)
        edges = nodes[self.start]
        # How far each position and edge moves to the front
        node_shift, edge_shift = (np.cumsum(~x, dtype=np.int32) for x in (nodes, edges))
        for name in ("start", "end", "piece", "n_ids", "log_p", "upto"):
            setattr(self, name, getattr(self, name)[edges])
        for name in ("at", "size"):
            setattr(self, name, getattr(self, name)[nodes])
        for name in ("first", "last"):
            setattr(self, name, getattr(self, name)[kept])
        for positions in (self.start, self.end, self.first, self.last):
            positions -= node_shift[positions]
        begun = self.size > 0
        self.at[begun] -= edge_shift[self.at[begun]]
        self.known = {u: i for i, u in enumerate(u for u, i in self.known.items() if kept[i])}
        self.text = "".join(u + self.vocab.separator for u in self.known)

    def add(self, units: list[str]) -> None:
        lattice = edges(self.vocab, units, by_tree)
        unit_end = np.repeat(lattice.last, lattice.last - lattice.first + 1)
        weight = self.smoothing * self.vocab.scores[lattice.piece]
        mass = np.zeros(lattice.nodes)  # log of the summed weight of all ways from a position to its unit's end
        log_p = np.zeros(len(weight))
        for at in by_distance(unit_end[lattice.start] - lattice.start):
            start = lattice.start[at]
            value = weight[at] + mass[lattice.end[at]]
            begins = groups(start)
            sizes = np.diff(np.append(begins, len(at)))
            top = np.maximum.reduceat(value, begins)
            total = top + np.log(np.add.reduceat(np.exp(value - np.repeat(top, sizes)), begins))
            mass[start[begins]] = total
            log_p[at] = value - np.repeat(total, sizes)
        if len(self.vocab.byte_ids):  # unknown characters of one byte have their token at once
            short = np.flatnonzero((lattice.piece == self.vocab.unknown_id) & (lattice.n_ids == 1))
            lattice.piece[short] = self.vocab.byte_ids[[ord(lattice.text[i]) & 255 for i in lattice.start[short].tolist()]]
        order = np.argsort(lattice.start, kind="stable")
        start, log_p = lattice.start[order], np.minimum(log_p[order], 0.0)
        begins = groups(start)
        sizes = np.diff(np.append(begins, len(start)))
        log_p[begins[sizes == 1]] = 0.0
        p = np.exp(log_p)
        upto = np.cumsum(p)
        upto -= np.repeat(upto[begins] - p[begins], sizes)
        upto[begins + sizes - 1] = 2.0
        at, size = (np.zeros(len(lattice.text), np.int32) for _ in range(2))  # one for each character
        at[start[begins]] = begins + len(self.start)
        size[start[begins]] = sizes
        shift = len(self.at)
        self.known.update(zip(units, range(len(self.first), len(self.first) + len(units)), strict=True))
        self.text += lattice.text
        for name, more in {
            "start": start + shift, "end": lattice.end[order] + shift, "piece": lattice.piece[order],
            "n_ids": lattice.n_ids[order], "log_p": log_p, "upto": upto, "at": at, "size": size,
            "first": lattice.first + shift, "last": lattice.last + shift,
        }.items():
            old = getattr(self, name)
            setattr(self, name, np.concatenate([old, more.astype(old.dtype)]))

    def pick(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        edge = self.at[node]
        open_ = np.flatnonzero(u >= self.upto[edge])
        while len(open_):
            edge[open_] += 1
            open_ = open_[u[open_] >= self.upto[edge[open_]]]
        return edge

    def walk(self, node: np.ndarray, last: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Random ways from each position to its unit's end: (edges in order, edges of each way)."""
        counts, steps = np.zeros(len(node), np.int64), []
        way = np.flatnonzero(node < last)
        node, last, seed = node[way], last[way], seed[way]
        while len(way):
            seed = seed + GOLDEN
            edge = self.pick(node, uniform(seed))
            steps.append((way, edge))
            counts[way] += 1
            node = self.end[edge]
            more = node < last
            way, node, last, seed = way[more], node[more], last[more], seed[more]
        offsets = np.cumsum(counts) - counts
        out = np.zeros(int(counts.sum()), np.int64)
        for step, (way, edge) in enumerate(steps):
            out[offsets[way] + step] = edge
        return out, counts

    def ids(self, chosen: np.ndarray) -> np.ndarray:
        """Token ids along edges; unknown characters as their bytes where the vocabulary has byte pieces."""
        piece, n_ids = self.piece[chosen], self.n_ids[chosen]
        if not len(self.vocab.byte_ids):
            return piece
        unknown = np.flatnonzero(piece == self.vocab.unknown_id)
        if not len(unknown):
            return piece
        out = np.repeat(piece, n_ids)
        places = np.cumsum(n_ids) - n_ids
        for i in unknown.tolist():
            code = np.frombuffer(self.text[self.start[chosen[i]]].encode("utf-8", "replace"), np.uint8)
            out[places[i] : places[i] + len(code)] = self.vocab.byte_ids[code]
        return out


def sampled_paths(
    choices: Choices, sizes: np.ndarray, places: np.ndarray, keys: np.ndarray, wanted: list[int]
) -> Iterator[tuple]:
    """The ``wanted`` number of paths of each text, or all it has, with the best first.

    A path is ``(text, rank, edges, log-probability, log inclusion probability)``.
    """
    n = len(sizes)
    offsets = np.cumsum(sizes) - sizes
    number = np.arange(len(places)) - np.repeat(offsets, sizes)
    agenda: list[list] = [[] for _ in range(n)]
    paths: list[list] = [[] for _ in range(n)]
    # A text's next path: perturbed value; edges before the fork; edge and unit of the fork; log-probability before it
    root = gumbel(keys)
    todo = {t: (float(root[t]), None, -1, -1, 0.0) for t in range(n)}
    for rank in range(max(wanted, default=0)):
        if not todo:
            break
        texts = np.fromiter(todo, np.int64, len(todo))
        forked = np.fromiter((x[3] for x in todo.values()), np.int64, len(todo))
        skip = np.maximum(forked, 0)
        take = sizes[texts] - skip
        shift = np.cumsum(take) - take
        where = np.arange(int(take.sum())) + np.repeat(offsets[texts] + skip - shift, take)
        node, last = choices.first[places[where]], choices.last[places[where]]
        at_fork = np.flatnonzero(forked >= 0)
        node[shift[at_fork]] = choices.end[[todo[t][2] for t in texts[at_fork].tolist()]]
        stream = mixed(keys[texts] + np.array(rank + 1, np.uint64)[None] * GOLDEN)
        seed = mixed(np.repeat(stream, take) + number[where].astype(np.uint64) * GOLDEN)
        walked, counts = choices.walk(node, last, seed)
        ends = np.concatenate([[0], np.cumsum(counts)])
        unit = np.repeat(number[where], counts)
        log_p = choices.log_p[walked]
        with np.errstate(divide="ignore"):
            log_rest = np.log(-np.expm1(log_p))  # of all other edges at each step
        path_start = ends[shift]
        sizes_now = ends[shift + take] - path_start
        step = (np.arange(len(walked)) - np.repeat(path_start, sizes_now)).astype(np.uint64)
        noise = gumbel(np.repeat(mixed(stream), sizes_now) + step * GOLDEN)
        for i, t in enumerate(texts.tolist()):
            value, before, edge, fork_unit, log_start = todo[t]
            a, b = path_start[i], path_start[i] + sizes_now[i]
            own, own_unit = walked[a:b], unit[a:b]
            if before is not None:
                own = np.concatenate([before[0], [edge], own])
                own_unit = np.concatenate([before[1], [fork_unit], own_unit])
                log_start += float(choices.log_p[edge])
            upto = np.cumsum(log_p[a:b]) + log_start
            total = float(upto[-1]) if b > a else log_start
            paths[t].append((own, own_unit, total))
            if b > a:
                # The other edges at each step are a subtree, whose value lies below that of this path.
                other = upto - log_p[a:b] + log_rest[a:b] + noise[a:b]
                more = wanted[t] - rank
                best = np.argpartition(-other, more)[: more + 1] if b - a > more + 1 else np.arange(b - a)
                for j in best.tolist():
                    if other[j] > -np.inf:
                        edge, log_before = int(walked[a + j]), float(upto[j] - log_p[a + j])
                        step = len(own) - int(b - a) + j
                        heapq.heappush(agenda[t], (below(value, float(other[j])), rank, step, (edge,), log_before))
        draws = uniform(mixed(keys ^ np.uint64(rank + 1))[:, None] + np.arange(2, dtype=np.uint64) * GOLDEN).tolist()
        again = [t for t in texts.tolist() if rank + 1 < wanted[t]]
        todo = {t: forked_path(choices, agenda[t], paths[t], draws[t]) for t in again if agenda[t]}
    for t in range(n):
        bound = -agenda[t][0][0] if agenda[t] else -np.inf
        for rank, (own, _, total) in enumerate(paths[t]):
            scale = total - bound
            included = 0.0 if scale > 4 else scale if scale < -30 else float(np.log(-np.expm1(-np.exp(scale))))
            yield t, rank, own, total, included


def forked_path(choices: Choices, agenda: list, paths: list, draws: tuple[float, float]) -> tuple:
    """Open the best subtree: take another edge at its step, and put back what is left of that step."""
    negative, base, step, taken, log_before = heapq.heappop(agenda)
    own, own_unit, _ = paths[base]
    node = choices.start[own[step]]
    first = int(choices.at[node])
    left = [e for e in range(first, first + int(choices.size[node])) if e not in taken]
    p = [math.exp(x) for x in choices.log_p[left].tolist()]
    mark, pick = draws[0] * sum(p), 0
    while pick < len(left) - 1 and mark >= p[pick]:
        mark -= p[pick]
        pick += 1
    edge = left.pop(pick)
    del p[pick]
    if sum(p) > 0:
        other = log_before + math.log(sum(p)) - math.log(-math.log(draws[1]))
        heapq.heappush(agenda, (below(-negative, other), base, step, (*taken, edge), log_before))
    return -negative, (own[:step], own_unit[:step]), edge, int(own_unit[step]), log_before


def below(bound: float, value: float) -> float:
    """The negative of Gumbel noise ``value`` as it is when it must lie below ``bound``."""
    return max(-bound, -value) + math.log1p(math.exp(-abs(bound - value)))


def refilled(found: list[tuple], wanted: list[int]) -> list[tuple]:
    """The paths, with those of a text repeated in turn until it has the wanted number."""
    own: dict[int, list[tuple]] = {}
    for path in found:
        own.setdefault(path[0], []).append(path)
    return [(t, rank, *paths[rank % len(paths)][2:]) for t, paths in own.items() for rank in range(wanted[t])]


def copies_encoded(docs: DataFrame, model: bytes, most: int = 16) -> DataFrame:
    """One sampled encoding for every row, where copies of a document get different ones.

    Copies are rows with equal ``doc_id`` and ``text``. Samples are drawn
    without replacement for up to ``most`` copies at once, so no task holds all
    copies of a document that is repeated very often; copies of a text with
    fewer segmentations share them. Returns what ``sample_encodings`` does.
    """
    counted = docs.groupBy("doc_id", "text").count()
    group = F.explode(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / most)))
    groups = counted.select("*", group.alias("group"))
    k = F.least(F.lit(most), F.col("count") - F.col("group") * most)
    return sample_encodings(groups, model, k=k, seed=F.col("group").cast("int"), refill=True)


def sample_encodings(
    docs: DataFrame, model: bytes, k: int | Column = 2, smoothing: float = 1.0, seed: int | Column = 0,
    id_column: str = "doc_id", text_column: str = "text", refill: bool = False,
) -> DataFrame:
    """``k`` distinct random segmentations of every whole text, drawn without replacement.

    Returns ``(id, sample, ids, log_prob, log_inclusion)``: the sample's rank
    from 1, its token ids, its log-probability among all segmentations of the
    text, and the log of the probability that a sample of this size holds it
    (given the next best perturbed value). ``smoothing`` scales the pieces'
    log-probabilities: below 1 evens them out. ``model`` is a unigram model file. The noise depends on ``seed``
    and the id alone, so a lost task gives the same sample again.

    ``k`` (1 at least) and ``seed`` may be columns. A text with fewer than ``k``
    segmentations returns all of them, or repeats them up to ``k`` with
    ``refill``; an empty or null text has one, without tokens. Rows with equal ids and texts get equal
    samples. Other columns are ignored.
    """

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        choices = Choices(vocab, smoothing)
        for batch in text_slices(batches, limit=SLICE):
            sizes, places, units = vocab.units(texts_of(batch))
            places = choices.places(units)[places]
            keys = mixed(batch.column("key").to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            wanted = batch.column("k").to_pylist()
            found = list(sampled_paths(choices, sizes, places, keys, wanted))
            if refill:
                found = refilled(found, wanted)
            chosen = np.concatenate([np.zeros(0, np.int64), *(own for _, _, own, _, _ in found)])
            path_ends = np.cumsum([0, *(len(own) for _, _, own, _, _ in found)])
            ends = np.concatenate([[0], np.cumsum(choices.n_ids[chosen], dtype=np.int32)])[path_ends].astype(np.int32)
            rows = pa.array([t for t, *_ in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(rows),
                    pa.array([rank + 1 for _, rank, *_ in found], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(choices.ids(chosen).astype(np.int32))),
                    pa.array([x[3] for x in found], pa.float64()),
                    pa.array([x[4] for x in found], pa.float64()),
                ],
                names=[id_column, "sample", "ids", "log_prob", "log_inclusion"],
            )

    key = F.xxhash64(F.lit(seed), F.col(id_column))
    text, number = F.col(text_column).alias("text"), F.lit(k).cast("int").alias("k")
    rows = docs.select(F.col(id_column).alias("id"), text, key.alias("key"), number)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        sampled, f"`{id_column}` {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
    )


def decode(encodings: DataFrame, model: bytes, ids_column: str = "ids") -> DataFrame:
    """The rows with their token ids turned back into ``text``; null ids give null text."""

    @F.pandas_udf("string")
    def text(ids):
        processor = vocabulary(model).processor
        return ids.map(lambda x: None if x is None else processor.decode([int(i) for i in x]))

    return encodings.withColumn("text", text(F.col(ids_column)))
