"""Tables of order data that are renewed part by part.

A part holds the rows of a block of consecutive order numbers. An update writes
only the parts that it touches, to a folder of its own, and then a short list
that names the folder of every part. New orders share the newest parts, so a day
of changes costs what its parts cost, however long the history is. An update
that stops half-way leaves the version before it as it was.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.operators.changelog import newest_version
from salesatlas.sources.tables import child_names, delete_path, path_exists

#: Order numbers of one part: some 1.6 million order lines.
BLOCK = 1 << 18
#: Files of a part.
SLICES = 16


class PartTable:
    """A table under ``root`` with a column ``order_number``, in numbered versions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, block: int = BLOCK):
        self.spark, self.root, self.schema, self.block = spark, root, schema, block
        self._own: set[tuple[int, int]] = set()

    def part(self) -> Column:
        return F.coalesce(F.floor(F.col("order_number") / self.block), F.lit(0)).cast("long")

    def newest(self) -> int:
        """The newest finished version; 0 if there is none."""
        lists = os.path.join(self.root, "_parts")
        numbers = (int(name.removeprefix("version=")) for name in child_names(self.spark, lists))
        for version in sorted(numbers, reverse=True):
            if path_exists(self.spark, os.path.join(lists, f"version={version}", "_SUCCESS")):
                return version
        return 0

    def parts(self, version: int) -> dict[int, int]:
        """For each part the version that wrote it, as of ``version``."""
        if not version:
            return {}
        path = os.path.join(self.root, "_parts", f"version={version}")
        return {r.part: r.version for r in self.spark.read.schema("part long, version int").parquet(path).collect()}

    def rows(self, parts: dict[int, int]) -> DataFrame:
        """The rows of the given parts, each in the version that is named."""
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        paths = [os.path.join(self.root, f"version={v}", f"part={p}") for p, v in sorted(parts.items())]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        return self.rows(self.parts(self.newest() if version is None else version))

    def changed(self, before: int, after: int) -> tuple[DataFrame, DataFrame]:
        """The rows at both versions of the parts that differ between them."""
        old, new = self.parts(before), self.parts(after)
        return (self.rows({p: v for p, v in old.items() if new.get(p) != v}),
                self.rows({p: v for p, v in new.items() if old.get(p) != v}))

    def replace(self, df: DataFrame, touched: list[int], version: int, before: int) -> None:
        """Write ``version``: ``df`` takes the place of the ``touched`` parts of the version ``before``."""
        path = os.path.join(self.root, f"version={version}")
        rows = df.select(*self.schema.names, self.part().alias("part"))
        rows.write.mode("overwrite").partitionBy("part").parquet(path)
        written = {int(name.removeprefix("part=")) for name in child_names(self.spark, path) if name.startswith("part=")}
        old = self.parts(before)
        parts = {p: v for p, v in old.items() if p not in touched} | dict.fromkeys(written, version)
        named = self.spark.createDataFrame(list(parts.items()), "part long, version int")
        named.coalesce(1).write.mode("overwrite").parquet(os.path.join(self.root, "_parts", f"version={version}"))
        self._own |= {(p, version) for p in written}

    def clear(self) -> None:
        """Delete the parts that this object wrote itself and has replaced again; nobody else knows of them."""
        current = set(self.parts(self.newest()).items())
        used = {version for _, version in self._own & current}
        for part, version in self._own - current:
            folder = os.path.join(self.root, f"version={version}")
            delete_path(self.spark, os.path.join(folder, f"part={part}") if version in used else folder)
        self._own &= current

    def upsert(self, changes: DataFrame, keys: list[str], version: int) -> None:
        """Merge a batch of changes as a new version: the newest row of each key stays."""
        changes = changes.select(*self.schema.names)
        touched = [r.part for r in changes.select(self.part().alias("part")).distinct().collect()]
        before = self.newest()
        stored = self.rows({p: v for p, v in self.parts(before).items() if p in touched})
        # Slices of a part are merged side by side, each into one file.
        piece = F.floor(F.col("order_number") * SLICES / self.block)
        both = stored.unionByName(changes).withColumns({"_part": self.part(), "_slice": piece})
        self.replace(newest_version(both, ["_part", "_slice", *keys], partition_on=["_part", "_slice"]), touched, version, before)


def kept_totals(table: PartTable, root: str, contributions: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    """Sums over the table's rows, brought up to date by what its changed parts add and take away.

    ``contributions`` turns rows of the table into groups by ``keys`` with
    measures that may be added up, among them ``lines``, the number of rows. The
    totals of each version are kept under ``root``, and the next call starts from them.
    """
    spark, newest = table.spark, table.newest()
    done = [int(n.removeprefix("version=")) for n in child_names(spark, root)]
    last = max((v for v in done if v <= newest and path_exists(spark, os.path.join(root, f"version={v}", "_SUCCESS"))), default=0)
    if last < newest or not done:
        old, new = table.changed(last, newest)
        total = contributions(new)
        measures = {f.name: f.dataType for f in total.schema if f.name not in keys}
        if last:
            less = contributions(old).select(*keys, *((-F.col(m)).alias(m) for m in measures))
            total = total.unionByName(less).unionByName(spark.read.parquet(os.path.join(root, f"version={last}")))
        total = total.groupBy(*keys).agg(*(F.sum(m).cast(kind).alias(m) for m, kind in measures.items())).where("lines <> 0")
        total.write.mode("overwrite").parquet(os.path.join(root, f"version={newest}"))
    return spark.read.parquet(os.path.join(root, f"version={newest}"))
