"""Applying order-line changes to a stored current-lines table in daily batches.

Changes are grouped into batches by the UTC calendar date of ``changed_at``
and applied in date order with the newest-version upsert. A ledger records
every applied batch date with the table version it produced and a checksum of
its rows, so a restart resumes after the last recorded batch, rows that are
added to an earlier day are noticed, and a batch applied twice changes nothing.

Several consecutive daily batches may go into one table version
(``batches_per_write``): the upsert keeps the newest version per key, which
does not depend on how batches are grouped, so the result equals applying
the days one by one while a backfill of years of history needs a handful of
writes instead of thousands.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.functions.dates import utc_date
from salesatlas.sources.tables import path_exists
from salesatlas.streaming.parts import PartTable

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_date", T.DateType()),
    T.StructField("table_version", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("checksum", T.DecimalType(38, 0)),
])


def applied_batches(spark: SparkSession, root: str) -> dict:
    """{batch date: (rows, checksum) when last applied} from the ledger."""
    path = os.path.join(root, "_ledger")
    if not path_exists(spark, path):
        return {}
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(path)
    newest = ledger.groupBy("batch_date").agg(F.max_by(F.struct("rows", "checksum"), "table_version").alias("last"))
    return {r["batch_date"]: (r["last"]["rows"], r["last"]["checksum"]) for r in newest.collect()}


def merge_daily_batches(spark: SparkSession, changes: DataFrame, root: str, keys: list[str],
                        batches_per_write: int = 366, stop_after: int | None = None) -> DataFrame:
    """Apply pending daily batches of ``changes`` to the table under ``root``.

    A day is pending while its number of rows or their checksum differs from
    the ledger's, so rows that arrive late for a day already merged are applied
    too. ``stop_after`` stops after that many table writes (used to exercise
    restarts). Only the parts of the table that a write touches are written again.
    Returns the current table after the last applied batch.
    """
    dated = changes.withColumn("_batch", utc_date(F.col("changed_at")))
    table = PartTable(spark, os.path.join(root, "table"), changes.schema)
    applied = applied_batches(spark, root)
    # One row per calendar day.
    checksum = F.sum(F.xxhash64(*changes.columns).cast("decimal(38,0)")).cast("decimal(38,0)")
    days = dated.where(F.col("_batch").isNotNull()).groupBy("_batch").agg(F.count(F.lit(1)).alias("n"), checksum.alias("c"))
    found = {r["_batch"]: (r["n"], r["c"]) for r in days.collect()}
    dates = sorted(d for d, state in found.items() if applied.get(d) != state)
    for writes, start in enumerate(range(0, len(dates), batches_per_write), start=1):
        group = dates[start: start + batches_per_write]
        batch = dated.where(F.col("_batch").isin(group)).drop("_batch")
        new_version = table.newest() + 1
        table.upsert(batch, keys, new_version)
        table.clear()
        ledger_rows = spark.createDataFrame([(d, new_version, *found[d]) for d in group], LEDGER_SCHEMA)
        ledger_rows.coalesce(1).write.mode("append").parquet(os.path.join(root, "_ledger"))
        if stop_after is not None and writes >= stop_after:
            break
    return table.read()
