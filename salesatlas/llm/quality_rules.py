"""Quality rules over document statistics: fixed minimums, then gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.boosting import Forest, fit
from salesatlas.llm.shared import text_slices

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
SPACES = b" \t\n\x0b\x0c\r"
#: What the trees see of a text, and how the chance of good quality may depend on it: -1 only falling, 0 freely.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
    "distinct_words": 0, "capitals": -1, "exclamations": -1, "digits": 0, "lines_per_word": 0,
}


def repeated_words(words: list[bytes]) -> tuple[int, int]:
    """(words in three-word windows that occur twice or more, distinct words)."""
    ids: dict[bytes, int] = {}
    word = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    n = len(ids)
    if len(words) < 4:
        return 0, n
    pair = word[:-2] * n + word[1:-1]
    if n > 2_000_000:  # keeps the product below within 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair * n + word[2:]
    order = np.argsort(window)
    same = window[order][1:] == window[order][:-1]
    found = np.zeros(len(words) + 2, bool)
    found[2:][order[1:][same]] = found[2:][order[:-1][same]] = True
    return int(np.count_nonzero(found[2:] | found[1:-1] | found[:-2])), n


def statistics(data: bytes) -> tuple[list[int], list[float]]:
    """(``COUNTS``, ``FEATURES``) of a text in UTF-8. Words are parted by ASCII white space."""
    words = data.split()
    n = len(words)
    bytes_ = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = int(len(data) - bytes_[0x80:0xC0].sum() - bytes_[9:14].sum() - bytes_[32])
    symbols = int(bytes_[SYMBOLS].sum())
    seen, duplicates = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            duplicates += 1
        elif line.strip(SPACES):
            seen.add(line)
    repeated, distinct = repeated_words(words)
    lines, letters, per_word = len(seen) + duplicates, max(chars, 1), max(n, 1)
    features = [
        np.log1p(n), chars / per_word, symbols / per_word, duplicates / max(lines, 1), repeated / per_word,
        distinct / per_word, bytes_[65:91].sum() / letters, bytes_[33] / letters, bytes_[48:58].sum() / letters,
        lines / per_word,
    ]
    return [n, chars, symbols, duplicates, repeated], features


def measured(docs: DataFrame, id_column: str, text_column: str, forest: Forest | None = None) -> DataFrame:
    """The statistics of every whole text, with the features, or with the trees' ``score`` if given."""
    names = ["score"] if forest else list(FEATURES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [statistics(t or b"") for t in batch.column("text").cast(pa.binary()).to_pylist()]
            counts = np.array([x[0] for x in found], np.int64).reshape(-1, len(COUNTS))
            features = np.array([x[1] for x in found], np.float64).reshape(-1, len(FEATURES))
            more = [forest.probability(features)] if forest else list(features.T)
            columns = [batch.column("id"), *map(pa.array, counts.T), *map(pa.array, more)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *COUNTS, *names])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, {', '.join(f'{c} double' for c in names)}")


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> Forest:
    """Trees that tell ``quality`` 1 from 0, from at most ``most`` labelled documents, chosen by hash of the id."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = measured(sample.select(F.struct("doc_id", "quality").alias("id"), "text"), "id", "text").limit(2 * most)
    table = rows.select("id.quality", *FEATURES).orderBy("quality", *FEATURES).toPandas()
    return fit(table[list(FEATURES)].to_numpy(np.float64), table["quality"].to_numpy(np.float64), list(FEATURES.values()))


def judge(
    docs: DataFrame, forest: Forest, min_words: int = 50, most_repeated: int = 50,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Statistics and verdict of every whole text: ``(id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, score, kept)``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``most_repeated`` percent of them in repeated three-word windows. Other
    texts are kept if the trees hold good quality likelier than not. Null and
    empty texts have no words and fail. Equal rows get equal verdicts; other
    columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    found = measured(docs, id_column, text_column, forest).withColumn("base_failed", failed)
    kept = (~F.col("base_failed") & (F.col("score") >= 0.5)).alias("kept")
    return found.select(F.col("id").alias(id_column), *COUNTS, "base_failed", "score", kept)
