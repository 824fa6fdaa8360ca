"""Pairs of items that share a group, with hot groups split across tasks.

A self-join on a group key makes every pair of a group's items meet in the
task that owns the key. When one group holds a large share of the rows (a
walk-in customer who buys everything, a crowded hash bucket), that task would
carry the group's whole quadratic work. Here a group of n items is cut into
ceil(n / chunk) slices: each item goes to one slice on the left side and the
other side is copied once per slice, so the join key (group, slice) spreads the
group over many tasks. Small groups have one slice and are not copied; only
the groups above ``chunk`` items are looked up, a table small enough for
Spark to broadcast once it has measured it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 2_000


def group_pairs(df: DataFrame, keys: Sequence[str], item: str, chunk: int = CHUNK) -> DataFrame:
    """Distinct-row input (keys..., item) -> one row (keys..., a, b) per pair a < b within a group."""
    heavy = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk)
             .select(*keys, F.ceil(F.col("_n") / chunk).cast("int").alias("_slices")))
    sliced = (df.join(heavy, list(keys), "left")
              .withColumn("_slices", F.coalesce(F.col("_slices"), F.lit(1))))
    left = sliced.select(*keys, F.col(item).alias("a"),
                         F.pmod(F.xxhash64(F.col(item)), F.col("_slices")).cast("int").alias("_slice"))
    right = sliced.select(*keys, F.col(item).alias("b"),
                          F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    return (left.join(right, [*keys, "_slice"]).where(F.col("a") < F.col("b"))
            .select(*keys, "a", "b"))
