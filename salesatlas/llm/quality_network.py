"""Quality of texts by a small convolutional network over their bytes, trained and run in NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import text_slices

#: Bytes of a chunk, and how many of them the next chunk repeats.
CHUNK, OVERLAP = 256, 64
#: Bytes that a filter sees, and the number of filters.
WIDTH, FILTERS = 4, 8
#: Classes of the length of a repetition: 0, 1, 2-3, 4-7, ... bytes.
RUNS = 8


def chunks(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover a whole text: (bytes, repetition at each byte).

    The second channel tells how long the text up to a byte has repeated eight-byte
    strings that it held before, which no filter could see from bytes alone.
    """
    n = max(1, -(-(len(data) - OVERLAP) // (CHUNK - OVERLAP)))
    raw = np.zeros(n * (CHUNK - OVERLAP) + OVERLAP, np.uint8)
    raw[: len(data)] = np.frombuffer(data, np.uint8)
    run = np.zeros(len(raw), np.uint8)
    if len(data) > 16:
        gram = raw[: len(data)].astype(np.uint32)
        for width in (1, 2, 4):
            gram[width:] = gram[width:] + gram[:-width] * np.uint32(pow(0x9E3779B1, width, 1 << 32))
        gram = (gram * np.uint32(0x85EBCA6B))[7:]
        order = np.argsort((gram & np.uint32(0xFFFF)).astype(np.uint16), kind="stable")
        order = order[np.argsort((gram >> np.uint32(16)).astype(np.uint16)[order], kind="stable")]
        again = np.zeros(len(gram), bool)
        again[order[1:]] = gram[order[1:]] == gram[order[:-1]]
        number = np.arange(len(gram))
        length = number - np.maximum.accumulate(np.where(again, -1, number))
        run[7 : len(data)] = np.minimum(np.frexp(length)[1], RUNS - 1)
    view = np.lib.stride_tricks.sliding_window_view
    return view(raw, CHUNK)[:: CHUNK - OVERLAP], view(run, CHUNK)[:: CHUNK - OVERLAP]


@dataclass
class Network:
    """Filters as lookup tables: one row for each byte value at each place they see."""

    filters: np.ndarray  # WIDTH x 256 x FILTERS
    repeats: np.ndarray  # RUNS x FILTERS
    bias: np.ndarray
    mean_weight: np.ndarray
    max_weight: np.ndarray
    offset: np.ndarray

    def pooled(self, raw: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter in each chunk, and where it is."""
        top, where = [], []
        for at in range(0, len(raw), 256):
            some = raw[at : at + 256]
            size = CHUNK - WIDTH + 1
            response = self.repeats[run[at : at + 256, WIDTH - 1 :]]
            for k in range(WIDTH):
                response += self.filters[k].take(some[:, k : k + size], axis=0)
            place = response.argmax(axis=1)
            top.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0])
            where.append(place)
        return np.concatenate(top), np.concatenate(where)

    def probability(self, raw: np.ndarray, run: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One probability for each text from all its chunks."""
        hidden = np.maximum(self.pooled(raw, run)[0] + self.bias, 0)
        begins = np.cumsum(sizes) - sizes
        mean = np.add.reduceat(hidden, begins) / sizes[:, None]
        logit = mean @ self.mean_weight + np.maximum.reduceat(hidden, begins) @ self.max_weight + self.offset[0]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))


def fit(raw: np.ndarray, run: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 64) -> Network:
    """Train by Adam on the chunks of labelled texts; the gradient reaches a filter where its response was largest."""
    rng = np.random.default_rng(11)

    def draw(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) * 0.3).astype(np.float32)

    net = Network(draw(WIDTH, 256, FILTERS), draw(RUNS, FILTERS), *(draw(FILTERS) for _ in range(3)), draw(1))
    names = [f.name for f in fields(net)]
    moments = {n: [np.zeros_like(getattr(net, n)), np.zeros_like(getattr(net, n))] for n in names}
    ends, step = np.cumsum(sizes), 0
    epochs = -(-steps // -(-len(sizes) // batch))  # few texts are seen more often
    each = np.arange(FILTERS)
    for epoch in range(epochs):
        order = rng.permutation(len(sizes))
        for at in range(0, len(order), batch):
            texts = order[at : at + batch]
            own = np.concatenate([np.arange(ends[t] - sizes[t], ends[t]) for t in texts])
            count, text = sizes[texts], np.repeat(np.arange(len(texts)), sizes[texts])
            top, where = net.pooled(raw[own], run[own])
            hidden = np.maximum(top + net.bias, 0)
            begins = np.cumsum(count) - count
            mean, most = np.add.reduceat(hidden, begins) / count[:, None], np.maximum.reduceat(hidden, begins)
            logit = mean @ net.mean_weight + most @ net.max_weight + net.offset[0]
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[texts]) / len(texts)
            back = error[text][:, None] * (net.mean_weight / count[text][:, None] + net.max_weight * (hidden == most[text]))
            back = (back * (hidden > 0)).astype(np.float32)
            grads = {n: np.zeros_like(getattr(net, n)) for n in names}
            rows = np.arange(len(own))[:, None]
            for k in range(WIDTH):
                np.add.at(grads["filters"][k], (raw[own][rows, where + k], each[None]), back)
            np.add.at(grads["repeats"], (run[own][rows, where + WIDTH - 1], each[None]), back)
            grads["bias"], grads["offset"] = back.sum(axis=0), np.array([error.sum()], np.float32)
            grads["mean_weight"], grads["max_weight"] = error @ mean, error @ most
            step += 1
            rate = 0.03 * (1 - epoch / epochs)
            for n in names:
                value, (first, second) = getattr(net, n), moments[n]
                grad = grads[n] + 1e-4 * value
                first += 0.1 * (grad - first)
                second += 0.01 * (grad**2 - second)
                value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return net


def train(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Network | None:
    """A network that tells ``quality`` 1 from 0.

    It learns from the whole texts of at most ``most`` labelled documents, chosen
    by hash of the id. Without labelled documents the result is None.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(most)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = []
            for data in batch.column("text").cast(pa.binary()).to_pylist():
                raw, run = chunks(data or b"")
                found.append((raw.tobytes(), run.tobytes()))
            columns = [batch.column("doc_id"), batch.column("quality")]
            columns += [pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality", "raw", "run"])

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = sample.mapInArrow(sampled, "doc_id long, quality int, raw binary, run binary").limit(2 * most)
    rows = sorted((r.doc_id, r.quality, bytes(r.raw), bytes(r.run)) for r in rows.collect())
    if not rows:
        return None
    raw, run = (np.frombuffer(b"".join(r[i] for r in rows), np.uint8).reshape(-1, CHUNK) for i in (2, 3))
    sizes = np.array([len(r[2]) // CHUNK for r in rows])
    return fit(raw, run, sizes, np.array([r[1] for r in rows], np.float32))


def probabilities(network: Network | None, texts: list[bytes | None]) -> np.ndarray:
    """The chance of good quality of each text; 0.5 without a network."""
    if not network or not texts:
        return np.full(len(texts), 0.5)
    found = [chunks(t or b"") for t in texts]
    raw, run = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    return network.probability(raw, run, np.array([len(x[0]) for x in found]))


def score(docs: DataFrame, network: Network | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, predicted)`` of every whole text: the probability of good quality, and whether it is 0.5 or more.

    Null texts count as empty; those have a score too. Without a network every
    score is 0.5. Equal texts get equal scores; other columns are ignored.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            result = probabilities(network, batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(result)], names=["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = texts.mapInArrow(scored, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return found.select(F.col("id").alias(id_column), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def accepted(docs: DataFrame, network: Network | None, text_column: str = "text") -> DataFrame:
    """The rows, with all columns, whose text has a score of 0.5 or more. No row is moved for it."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            result = probabilities(network, batch.column(text_column).cast(pa.binary()).to_pylist())
            yield batch.filter(pa.array(result >= 0.5))

    return docs.mapInArrow(chosen, docs.schema)
