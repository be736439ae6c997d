"""Comparing rows within groups of any size, without one task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, group: list[str], spread: str, size: int) -> DataFrame:
    """The rows of each group dealt over tiles, so that every pair of rows meets in exactly one tile.

    A group of at most ``size`` rows is one tile. A larger one is cut into
    parts of about that many rows by the column ``spread``, and each pair of
    parts is a tile: columns ``tile_a`` and ``tile_b`` name the parts, ``part``
    the row's own. Tiles lie whole and one after another in the partitions.
    """
    large = rows.groupBy(*group).count().where(F.col("count") > size)
    parts = F.coalesce(F.ceil(F.col("count") / size), F.lit(1)).cast("int")
    dealt = (
        rows.join(large, group, "left")
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64(spread), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("tile_a", F.least("part", "other"))
        .withColumn("tile_b", F.greatest("part", "other"))
        .drop("count", "parts", "other")
    )
    keys = [*group, "tile_a", "tile_b"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys)
