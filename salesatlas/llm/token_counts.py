"""Token counts without tokens: the best unigram segmentation carries only score and length."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.pieces import Vocabulary, by_distance, edges, groups, vocabulary
from salesatlas.llm.shared import text_slices, texts_of


def best_segmentations(vocab: Vocabulary, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(score, token count) of the best segmentation of each unit.

    Positions are solved in order of their distance from the unit's start, in
    all units at once. Of equally good pieces that end at a position, the one
    that starts first wins, as in the tokenizer.
    """
    if not units:
        return np.zeros(0), np.zeros(0, np.int64)
    lattice = edges(vocab, units)
    unit_start = np.repeat(lattice.first, lattice.last - lattice.first + 1)
    scores = vocab.scores[lattice.piece]
    best, count = np.zeros(lattice.nodes), np.zeros(lattice.nodes, np.int64)
    for at in by_distance(lattice.end - unit_start[lattice.start]):
        start, end = lattice.start[at], lattice.end[at]
        reached = best[start] + scores[at]
        begins = groups(end)
        top = np.maximum.reduceat(reached, begins)
        hits = np.flatnonzero(reached == np.repeat(top, np.diff(np.append(begins, len(at)))))
        chosen = hits[groups(end[hits])]
        best[end[begins]] = top
        count[end[begins]] = count[start[chosen]] + lattice.n_ids[at[chosen]]
    return best[lattice.last], count[lattice.last]


class Memory:
    """Solved units that a worker keeps between slices: common words are solved once. Its size is bounded."""

    def __init__(self, limit: int = 400_000):
        self.limit, self.solved = limit, {}

    def solve(self, vocab: Vocabulary, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new = [u for u in units if u not in self.solved]
        score, count = best_segmentations(vocab, new)
        if len(self.solved) + len(new) > self.limit:
            self.solved = {u: self.solved[u] for u in units if u in self.solved}
        self.solved.update(zip(new, zip(score.tolist(), count.tolist(), strict=True), strict=True))
        both = np.array([self.solved[u] for u in units]).reshape(-1, 2)
        return both[:, 0], both[:, 1]


@lru_cache(maxsize=1)
def memory(model: bytes) -> Memory:
    return Memory()


def count_tokens(docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of tokens and best score of every whole text, as ``(id, n_tokens, score)``.

    ``model`` is a unigram SentencePiece model file. An Aho-Corasick automaton enumerates the matches and
    dynamic programming keeps the best score and its token count. Scores are
    summed in double precision. Null and empty texts have no tokens and score 0.
    Other columns are ignored, and equal rows get equal counts.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch in text_slices(batches):
            sizes, places, units = vocab.units(texts_of(batch))
            score, count = memory(model).solve(vocab, units)
            texts = np.repeat(np.arange(len(sizes)), sizes)
            tokens = np.bincount(texts, count[places], len(sizes)).astype(np.int64)
            scores = np.bincount(texts, score[places], len(sizes)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(tokens), pa.array(scores)], names=[id_column, "n_tokens", "score"]
            )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"`{id_column}` {kind}, n_tokens long, score double")
