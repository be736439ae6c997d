"""Placing documents on shards by a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Slots of the lookup table; a prime, so that every shard's steps reach all of them.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard of each slot.

    A shard's name gives it a first slot and a step, and so an order of
    preference over all slots. The shards take turns, each claiming the next
    free slot it prefers. Their shares differ by one slot at most, and a shard
    that comes or goes moves few slots of the others.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names, and one slot each")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        table[place[shard]] = shard
    return table


def sharded(docs: DataFrame, shards: list[str], files_per_shard: int | None = None, id_column: str = "doc_id",
            rows_per_file: int = 100_000) -> DataFrame:
    """The documents with their ``shard``, its rows spread over ``files_per_shard`` partitions.

    A hash of the id names a slot, and the broadcast table the slot's shard. The
    table's size is fixed. A document keeps its shard whatever else the corpus
    holds. Rows with equal ids share a shard; rows without an id are placed by
    their other values. A column ``shard`` of the documents is replaced, all
    others stay. An empty table gives an empty one.

    Without ``files_per_shard`` the documents are counted first, and a shard
    gets as many partitions as it takes for ``rows_per_file`` rows in each.
    """
    spark = docs.sparkSession
    table = lookup_table(shards)
    if files_per_shard is None:
        files_per_shard = max(1, -(-docs.count() // (len(shards) * rows_per_file)))
    slot, part = "_slot", "_part"
    while {slot, part} & set(docs.columns):
        slot, part = slot + "_", part + "_"
    listed = spark.range(1).select(F.posexplode(F.split(F.lit(",".join(map(str, table))), ",")).alias(slot, "_number"))
    names = F.split(F.lit("\n".join(shards)), "\n")
    listed = listed.select(slot, F.element_at(names, F.col("_number").cast("int") + 1).alias("shard"))
    values = [F.col(f"`{f.name}`") for f in docs.schema
              if isinstance(f.dataType, T.AtomicType) and not isinstance(f.dataType, T.VariantType) and f.name != "shard"]
    whole = F.xxhash64(F.lit(part), *values)
    place = F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column)).otherwise(whole)
    placed = docs.withColumns({
        slot: F.pmod(place, F.lit(len(table))).cast("int"), part: F.pmod(whole, F.lit(files_per_shard))
    }).drop("shard").join(F.broadcast(listed), slot)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(shards) * files_per_shard)
    return placed.repartition(partitions, "shard", part).drop(slot, part)
