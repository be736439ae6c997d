"""Writing and reading result tables and CSV exports.

Every job writes to a location that is not one of its inputs, so a rerun can
replace its output whole while raw extracts stay untouched.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORKSPACE_CONF = "salesatlas.workspace"


def workspace(spark: SparkSession, source_dir: str | None = None) -> str:
    """Shared folder where jobs store their tables.

    Taken from ``salesatlas.workspace`` if set, else from the cluster's
    ``spark.checkpoint.dir``, else from the SQL warehouse directory. Results
    of different source folders go to different sub-folders.
    """
    root = (
        spark.conf.get(WORKSPACE_CONF, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    root = os.path.join(root, "salesatlas")
    if source_dir is None:
        return root
    # Only a local path depends on the working directory; an address such as s3a://... does not.
    address = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(address.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(root, f"src-{tag}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``CREATE OR REPLACE TABLE ... AS``: overwrite ``path`` and read it back.

    Reading the written table back also cuts the lineage of what follows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


# NULL is written as \N, so empty text and NULL survive a round trip apart.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Export with a header row; executors write the part files. Text keeps its edge blanks.

    ``gzip`` suits exports with a row for every order line: plain, they take
    several times the space of all tables that they are made from.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", CSV_NULL).option("compression", compression)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export of ``write_csv`` with its declared schema; bad rows fail."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", CSV_NULL)
            .option("mode", "FAILFAST").option("multiLine", True).csv(path))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Store one line of text (such as an input fingerprint) as a tiny table."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    sc = spark.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(sc._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in system.listStatus(folder)] if system.exists(folder) else []


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    row = spark.read.schema("value string").parquet(path).first()
    return None if row is None else row["value"]
