"""Structured Streaming over the order change logs.

Change rows arrive in any order and micro-batches of any size, with
corrections hundreds of days late, so nothing may be dropped for lateness and
no watermark applies. Each micro-batch is merged into a table of current rows
that is stored part by part. The batch's number is the table's version, so a
batch that is replayed after a failure is merged once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.sources.extracts import check_schema
from salesatlas.sources.schemas import EXTRACTS
from salesatlas.streaming.parts import BLOCK, PartTable


def read_change_stream(spark: SparkSession, source_dir: str, name: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream extract ``name``: the files or folders ``<name>*.parquet``.

    Files are read whatever their date. A schema that differs from the
    declared one fails, as in the batch jobs.
    """
    path = os.path.join(source_dir, f"{name}*.parquet")
    check_schema(name, spark.read.parquet(path).schema, schema)
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def follow_changes(spark: SparkSession, source_dir: str, root: str, logs: dict[str, list[str]],
                   max_files_per_trigger: int | None = None, block: int = BLOCK) -> dict[str, PartTable]:
    """Read what is new in the change logs and return a table of current rows for each.

    ``logs`` names the logs with the keys of their rows. They are followed by
    one streaming query, whose checkpoint under ``root`` covers the progress of
    all: the next call reads only files that came since. Several reports may
    follow the same ``root`` one after another; what an earlier call returned
    stays readable.
    """
    tables = {name: PartTable(spark, os.path.join(root, name), EXTRACTS[name], block) for name in logs}
    streams = [
        read_change_stream(spark, source_dir, name, EXTRACTS[name], max_files_per_trigger)
        .select(F.lit(name).alias("log"), F.struct("*").alias(name))
        for name in logs
    ]

    def merge(batch: DataFrame, batch_id: int) -> None:
        for name, keys in logs.items():
            if tables[name].newest() <= batch_id:
                tables[name].upsert(batch.where(F.col("log") == name).select(f"{name}.*"), keys, batch_id + 1)
                tables[name].clear()

    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    (both.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(root, "checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return tables
