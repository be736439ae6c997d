"""Loading the raw extracts with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesatlas.functions.fingerprint import content_fingerprint
from salesatlas.sources.schemas import EXTRACTS


class SchemaMismatch(ValueError):
    """An extract's columns or types differ from its declared schema."""


def extract_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet")


def extracts_state(spark: SparkSession, source_dir: str, names: list[str]) -> str:
    """Checksum of the extracts' file names, sizes and times; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [extract_path(source_dir, n) for n in names]
    )
    return content_fingerprint(files.select("path", "length", "modificationTime"))


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless names and types match the declaration.

    A timestamp without a zone does not match: it would be read in the zone of the session.
    """
    got = [(f.name.lower(), f.dataType) for f in actual.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(
            f"{name}: expected {declared.simpleString()}, found {actual.simpleString()}"
        )


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract, failing when its schema is not the declared one.

    The file's own schema is compared with the declaration instead of forcing
    the declaration on read, which would turn missing columns into NULLs.
    """
    declared = EXTRACTS[name]
    df = spark.read.parquet(extract_path(source_dir, name))
    check_schema(name, df.schema, declared)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def read_extracts(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_extract(spark, source_dir, n) for n in names}
