"""Collapse re-exported rows so every analysis sees one row per business key.

Order exports repeat rows and re-send orders as newer versions; line and customer
exports repeat identical rows. These functions pick the current version with a
hash-partitioned window (whose row limit also runs before the shuffle) or a
partially aggregated de-duplication, so copies and old versions are dropped
on the map side before any key's rows meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_orders(shop_orders: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest ``updated_at``.

    Rows equal in (id, updated_at) are copies, so any of them is the answer. The
    ``row_number() = 1`` filter becomes a WindowGroupLimit, which drops older
    versions before and after the shuffle on ``id``.
    """
    newest_first = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    return (shop_orders.withColumn("_version", F.row_number().over(newest_first))
            .where(F.col("_version") == 1).drop("_version"))


def unique_lines(order_lines: DataFrame) -> DataFrame:
    """One row per line id; repeated line rows are identical.

    Copies collapse in the map-side partial aggregate before anything is
    shuffled, so even a huge group of re-exported copies never reaches a single
    task; the unique lines are then spread evenly by id.
    """
    return order_lines.dropDuplicates(["id"])


def unique_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id; repeated customer rows are identical."""
    return customers.dropDuplicates(["id"])
