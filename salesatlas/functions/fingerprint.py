"""Order-independent content checksums of DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def content_fingerprint(df: DataFrame, *extra: object) -> str:
    """Row count and the sum of 64-bit row hashes, plus any parameters.

    One aggregate with a map-side partial step. Equal multisets of rows give
    equal fingerprints whatever their order or partitioning; a changed,
    added or removed row changes it with overwhelming probability.
    """
    hashed = F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hashed), F.lit(0)).alias("h")).first()
    return "|".join([str(row["n"]), str(row["h"]), *map(str, extra)])
