"""Removal of passages that other documents hold already, by content-defined chunks.

A rolling gear hash of the last 16 bytes decides where a chunk ends, so equal
passages fall into equal chunks wherever they stand: an insertion changes only
the chunks that touch it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.llm.shared import text_slices, written

#: A random number for each byte value.
GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256).astype(np.uint16)
#: Without white space for so many bytes, chunks may also end within a word.
LONG_WORD = 64


def cuts(data: bytes, reach: int = 3) -> np.ndarray:
    """Ends of the chunks of a text in UTF-8, the last one included.

    A chunk ends after the white space whose hash is the lowest among the
    ``reach`` ones before and after it: after every seventh word, as a mean,
    with 3. The lowest hash of a neighbourhood gives chunks of much more even
    size than a fixed mask. Very long words have possible ends of their own.
    """
    raw = np.frombuffer(data, np.uint8)
    gear = GEAR[raw]
    for width in (1, 2, 4, 8):  # the hash of twice as many bytes at each step
        wider = gear.copy()
        wider[width:] += gear[:-width] << np.uint16(width)
        gear = wider
    ends = np.flatnonzero((raw == 32) | ((raw >= 9) & (raw <= 13)))
    gaps = np.diff(np.concatenate([[-1], ends, [len(raw)]]))
    if gaps.max(initial=0) > LONG_WORD:
        last = np.repeat(np.concatenate([[-1], ends]), gaps)[: len(raw)]
        # The next byte must begin a character.
        whole = np.append(raw[1:] & 0xC0 != 0x80, True)
        within = (np.arange(len(raw)) - last > LONG_WORD) & whole & (gear >> np.uint16(13) == 0)
        ends = np.union1d(ends, np.flatnonzero(within))
    value = gear[ends].astype(np.int32)
    lowest = np.ones(len(ends), bool)
    for k in range(1, reach + 1):
        lowest[k:] &= value[k:] < value[:-k]
        lowest[:-k] &= value[:-k] <= value[k:]
    ends = ends[lowest] + 1
    return np.append(ends[ends < len(raw)], len(raw))


def passages(places: list[int], data: bytes, min_words: int, min_chars: int) -> list[tuple[int, int]]:
    """Spans of repeated chunks in a row that hold enough words or characters; a place is start and size."""
    spans: list[list[int]] = []
    for place in sorted(places):
        start, size = place >> 32, place & 0xFFFFFFFF
        if spans and spans[-1][1] == start:
            spans[-1][1] = start + size
        else:
            spans.append([start, start + size])
    found = [(a, b, data[a:b].split()) for a, b in spans]
    return [(a, b) for a, b, words in found if len(words) >= min_words or len(b"".join(words).decode()) >= min_chars]


def without_repeated_passages(
    docs: DataFrame, min_words: int = 20, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 200
) -> DataFrame:
    """The documents without the passages that an earlier document, or an earlier place, holds already.

    Texts are cut into chunks of seven words or so. Of equal chunks the first
    stays, by id and then by place in the text. Repeated chunks in a row are a
    repeated passage if they hold ``min_words`` words, and are cut out; what a passage shares with its neighbours' chunks stays.
    Scripts without blanks have no such words, so ``min_chars`` characters besides white space are enough too. All columns
    are kept, with the text shortened, and two are added: ``removed_bytes`` and
    ``removed_spans``, an array of the start and end of each cut in the UTF-8
    text; columns that have these names are replaced.

    Null and empty texts come back unchanged. Rows equal in id and text count
    as one document and come back alike; a null id sorts before all others.
    """

    def chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, digests, places = [], [], []
            for data in batch.column("text").cast(pa.binary()).to_pylist():
                ends = cuts(data)
                starts = np.concatenate([[0], ends[:-1]])
                spans = zip(starts.tolist(), ends.tolist(), strict=True)
                digests.extend(xxhash.xxh3_64_intdigest(data[a:b]) for a, b in spans)
                places.append(starts << 32 | (ends - starts))
                sizes.append(len(ends))
            rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    batch.column("id").take(rows),
                    batch.column("version").take(rows),
                    pa.array(np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int64)),
                ],
                names=["digest", "id", "version", "place"],
            )

    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    version = F.hash("text").alias("version")
    chunks = named.where("text <> ''").select("id", "text", version)
    chunks = chunks.mapInArrow(chunked, f"digest long, id {kind}, version int, place long")
    occurrence = F.struct("id", "version", "place")
    firsts = chunks.groupBy("digest").agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
    # Written, so that both sides of the join are plain tables and adaptive execution can split a very common chunk.
    firsts = written(firsts.where("first <> last").select("digest", "first"))
    repeats = chunks.join(firsts, "digest").where(~occurrence.eqNullSafe(F.col("first")))
    repeats = repeats.groupBy("id", "version").agg(F.collect_set("place").alias("places"))
    rest = [c for c in docs.columns if c not in ("removed_bytes", "removed_spans")]
    # The table's own columns lie in a struct, so they may have any name.
    own = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in rest)).alias("own"), F.col(id_column).alias("doc"), F.hash(text_column).alias("hash")
    )
    same = F.col("doc").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("version"))
    joined = own.join(repeats, same, "left").select("own.*", "places").toDF(*(f"c{i}" for i in range(len(rest) + 1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = rest.index(text_column)
        for batch in text_slices(batches, f"c{at}"):
            texts, removed, spans = [], [], []
            for text, places in zip(batch.column(at).to_pylist(), batch.column(len(rest)).to_pylist(), strict=True):
                found = []
                if places:
                    data = text.encode()
                    found = passages(places, data, min_words, min_chars)
                    if found:
                        edges = [0, *(x for span in found for x in span), len(data)]
                        text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()
                texts.append(text)
                removed.append(sum(b - a for a, b in found))
                spans.append([{"start": a, "end": b} for a, b in found])
            columns = [batch.column(i) for i in range(len(rest))]
            columns[at] = pa.array(texts, pa.string())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns += [pa.array(removed, pa.int64()), pa.array(spans, kind)]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "removed_bytes", "removed_spans"])

    span = T.StructType().add("start", "long").add("end", "long")
    added = [T.StructField("removed_bytes", T.LongType()), T.StructField("removed_spans", T.ArrayType(span))]
    return joined.mapInArrow(cut, T.StructType([*(docs.schema[c] for c in rest), *added]))
