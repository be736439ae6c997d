"""Mixing the sources of a corpus to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesatlas.llm.shared import written

#: The weight of all sources without one of their own.
OTHER = "other"
#: Greatest mean of one draw. A higher rate is drawn in several parts, whose counts add up to the same distribution.
MOST = 64.0


def cumulative_poisson(mean: float) -> list[float]:
    """P(count <= 0), P(count <= 1), ... of a Poisson distribution, up to where nothing is left in double precision."""
    total, found, count = 0.0, [], 0
    while count <= mean or found[-1] < 1 - 2**-52:
        total += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1)) if mean > 0 else float(count == 0)
        if found and count > mean and total == found[-1]:
            break
        found.append(min(total, 1.0))
        count += 1
    return found


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0,
    id_column: str = "doc_id", source_column: str = "source",
) -> DataFrame:
    """The documents drawn so that sources have shares in proportion to ``weights``, in random order.

    Without ``weights`` all sources that the documents have get equal shares;
    documents without a source count as one more.

    The expected result has ``size`` times as many rows as the input. A
    source's documents each come a Poisson-distributed number of times, with
    the rate that gives its share as the mean: a hash of ``seed`` and the id is
    turned into a uniform number, and that into a count by the inverse
    distribution function. A rate above 64 is drawn in parts with a number of
    their own each, so one document can stand for a whole source. Nothing depends on the order of rows, so a lost task
    draws the same again. All rows are then shuffled over the cluster by a hash
    of id and copy.

    ``other`` weighs all sources without a weight, null among them, as one. It
    is 0 if absent: such documents are left out. Weighted sources without
    documents are passed over. Rows with equal ids and texts come equally
    often. The columns are those of ``docs``.
    """
    source, weight = F.col(source_column), F.lit(1.0)
    if weights is not None:
        names = [s for s in weights if s != OTHER]
        source = F.when(source.isin(names), source)
        weight = F.lit(float(weights.get(OTHER, 0)))
        if names:
            given = F.create_map(*(F.lit(x) for s in names for x in (s, float(weights[s]))))
            weight = F.when(F.col("name").isNull(), weight).otherwise(F.element_at(given, F.col("name")))
    counts = written(docs.groupBy(source.alias("name")).agg(F.count("*").alias("n")).withColumn("weight", weight))
    rows, total = counts.agg(F.sum("n"), F.sum("weight")).first()
    number = "_copy"
    while any(c.startswith(number) for c in docs.columns):
        number += "_"
    rate = F.col("weight") / F.lit(total or 1.0) * F.lit(size * (rows or 0)) / F.col("n")
    parts, part = F.greatest(F.ceil(rate / MOST), F.lit(1)).cast("int"), f"{number}part"
    steps = F.udf(lambda mean: cumulative_poisson(mean), "array<double>")(rate / parts)
    # Written, so that Spark knows how small the table is
    rates = written(counts.select(F.col("name").alias(f"{number}source"), parts.alias(f"{number}parts"), steps.alias(f"{number}steps")))

    drawn = docs.join(rates, source.eqNullSafe(F.col(f"{number}source")))
    drawn = drawn.withColumn(part, F.explode(F.sequence(F.lit(1), F.col(f"{number}parts"))))
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(part)), 12) + F.lit(0.5)) * F.lit(2.0**-52)
    every = drawn.withColumn(number, F.size(F.filter(f"{number}steps", lambda x: x < u))).where(F.col(number) > 0)
    every = every.select(*docs.columns, part, F.explode(F.sequence(F.lit(1), F.col(number))).alias(number))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_column), F.col(part), F.col(number))
    return every.repartition(place).sortWithinPartitions(place).drop(part, number)
