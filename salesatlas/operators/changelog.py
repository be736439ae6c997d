"""Turning the order change logs into current state.

Order headers and lines arrive as change logs: a later ``changed_at`` for the
same key is a correction, and exact repeats happen. The current state keeps,
per key, the row with the greatest ``changed_at``. Rows equal in key and
``changed_at`` are copies, so any of them may be kept.

Both tables are hash-partitioned on ``order_number`` before the newest row is
picked. That one exchange serves the de-duplication and every later join on
``order_number``, so lines and headers meet without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_KEY = ["order_number"]
LINE_KEY = ["order_number", "item_number"]


def newest_version(changes: DataFrame, keys: list[str], version_col: str = "changed_at",
                   partition_on: list[str] | None = None) -> DataFrame:
    """Keep the row with the greatest ``version_col`` per key.

    ``partition_on`` (a prefix of ``keys``) sets the hash partitioning used for
    the exchange so that later joins on it reuse the same layout.
    """
    part = partition_on or keys
    ranked = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return (
        changes.repartition(*part)
        .withColumn("_version_rank", F.row_number().over(ranked))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_orders(sales_orders: DataFrame) -> DataFrame:
    """One row per order number: its newest header version, NULLs kept."""
    return newest_version(sales_orders, ORDER_KEY)


def current_order_items(order_items: DataFrame) -> DataFrame:
    """One row per (order, item): its newest line version, NULLs kept."""
    return newest_version(order_items, LINE_KEY, partition_on=ORDER_KEY)


def upsert_newer(target: DataFrame, changes: DataFrame, keys: list[str],
                 version_col: str = "changed_at") -> DataFrame:
    """Merge ``changes`` into ``target``: newer versions replace, others are ignored.

    A key not in the target is inserted; a change with a later version
    replaces the stored row; an older or equal one leaves it. Applying the
    same changes twice gives the same table, and late rows never overwrite
    newer data, because the result is the newest version per key.
    """
    both = target.select(*target.columns).unionByName(changes.select(*target.columns))
    return newest_version(both, keys, version_col, partition_on=keys[:1])
