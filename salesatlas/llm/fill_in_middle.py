"""Texts rearranged so that a model learns to fill in the middle, and their restoration."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import text_slices, texts_of

#: A text is a chain of units: runs of ASCII letters, and all other characters one by one.
UNITS = regex.compile("([A-Za-z]+|[^A-Za-z])*")
#: Marks before the prefix, the suffix and the middle. None can arise where two parts of a text meet.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def arranged(text: str, digest: str, plain: int, suffix_first: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, characters of the prefix, of the middle, output) of one text.

    One match holds every repetition of the unit, so its ends are the places
    where a text may be cut. The digest's first numbers choose two of them and the form.
    """
    ends = UNITS.fullmatch(text).ends(1)
    first, second, keep, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or keep % 100 >= 100 - plain or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), "plain", None, None, text
    n = len(ends) + 1
    a, b = sorted(ends[i - 1] if i else 0 for i in (first % n, second % n))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        return len(ends), "spm", a, b - a, SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(ends), "psm", a, b - a, PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle


def fill_in_middle(
    docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """``(id, n, form, prefix_chars, middle_chars, output)`` of every whole text.

    A text is cut at two of its ``n + 1`` unit edges into prefix, middle and
    suffix. The form ``psm`` puts the middle last, ``spm`` starts with the
    suffix, ``plain`` leaves the text as it is and has no cuts. ``plain``
    percent of the texts stay plain, and ``suffix_first`` percent of the others
    are ``spm``. The choice depends on ``seed`` and the id alone, so a lost task
    gives the same rows again.

    Null texts count as empty; empty texts and those that hold a mark already
    stay plain. A null id chooses like an empty one. Equal rows give equal
    rows; other columns are ignored. While a text is matched, a worker needs
    about 60 bytes for each of its characters.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in text_slices(batches):
            digests = batch.column("digest").to_pylist()
            rows = [arranged(t, d, plain, suffix_first) for t, d in zip(texts_of(batch), digests, strict=True)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = [id_column, "n", "form", "prefix_chars", "middle_chars", "output"]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], names=names)

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.sha2(key, 256).alias("digest"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"`{id_column}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
