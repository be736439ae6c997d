"""Extract loading with declared schemas, CSV round trips and table replacement."""

from __future__ import annotations

import os

import pytest

from salesatlas.sources.extracts import SchemaMismatch, read_extract
from salesatlas.sources.schemas import COORDINATES, PRODUCT_MAT
from salesatlas.sources.tables import read_csv, replace_table, write_csv


def test_schema_mismatch_fails_instead_of_coercing(spark, scratch):
    # Made-up extract with a text product id and a missing column.
    spark.createDataFrame([("1", "M1", 10)], "product_id string, mat_id string, lot_size bigint") \
        .write.parquet(os.path.join(scratch, "product_mat.parquet"))
    with pytest.raises(SchemaMismatch):
        read_extract(spark, scratch, "product_mat")


def test_declared_schema_is_kept(spark, scratch):
    spark.createDataFrame([(1, "M1", None, None)], PRODUCT_MAT).write.parquet(os.path.join(scratch, "product_mat.parquet"))
    assert read_extract(spark, scratch, "product_mat").schema == PRODUCT_MAT


def test_csv_round_trip_keeps_text_and_numbers(spark, scratch):
    rows = [("Weißbach an der Ilm", "DE", 50.88, 11.57), ("São Tibério", "BR", -22.41, -44.02),
            ("Saint-Aubel, old town", "FR", 45.72, 4.55), ("", "US", 0.1 + 0.2, -1e-7)]
    df = spark.createDataFrame(rows, COORDINATES)
    path = os.path.join(scratch, "coords")
    write_csv(df, path)
    back = sorted(map(tuple, read_csv(spark, path, COORDINATES).collect()))
    assert back == sorted(rows)


def test_replace_table_replaces_whole(spark, scratch):
    path = os.path.join(scratch, "t")
    replace_table(spark.range(5), path)
    again = replace_table(spark.range(2), path)
    assert sorted(r.id for r in again.collect()) == [0, 1]
