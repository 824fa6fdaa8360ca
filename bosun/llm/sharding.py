"""Shards of nearly equal size by range partitioning with sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, which cut the
records into many small ranges; a range that turns out overfull is cut again.
The exact sizes of the ranges then place every record on one line of bytes,
from which each shard takes an equal stretch. Only the splitters and one size
per range reach the driver; their number follows the session's shuffle
partitions, not the records.

Records with equal keys are neighbours, so they share a shard unless a boundary
falls between them. The record's own number breaks ties: a key that holds a
third of all rows is cut like any other stretch of the line.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.sources.storage import written

RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 32
# A range of more than this many times the mean is cut again, at most so many times;
# a single record of that size has a range of its own.
OVERFULL = 2.0
CUTS = 4


def shard_records(records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0) to ``records``.

    Shards differ in total ``size`` by about the largest record. ``size`` must not
    be negative; NULL counts as 0. NULL keys form the first stretch. All columns
    of ``records`` are carried through a shuffle, so select what is needed first;
    its own columns named ``shard`` or ``slot`` are replaced.
    """
    carried = [f"record.`{c}`" for c in records.columns if c not in ("shard", "slot")]
    rows = written(records.select(F.struct(F.col(key).alias("k"), F.monotonically_increasing_id().alias("n")).alias("at"),
                                  F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                                  F.struct("*").alias("record")), "shard-input")
    total = rows.agg(F.sum("size")).first()[0] or 1
    ranges = RANGES_PER_PARTITION * max(shards, int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    splitters, sizes = _cut(rows.select("at", "size"), total, ranges)

    before, starts = [(0, 0)], []
    for count, held in sizes:
        starts.append(before[-1])
        before.append((before[-1][0] + count, before[-1][1] + held))
    own = Window.partitionBy("range").orderBy("at")
    ranged = _with_range(rows, splitters)
    first = F.element_at(_longs([s[0] for s in starts]), F.col("range") + 1)
    bytes_before = F.element_at(_longs([s[1] for s in starts]), F.col("range") + 1)
    middle = bytes_before + F.sum("size").over(own) - F.col("size") / 2
    placed = written(ranged.select(
        "record", (first + F.row_number().over(own) - 1).alias("place"),
        F.least(F.lit(shards - 1), F.floor(middle * shards / total).cast("int")).alias("shard")), "shard-places")

    firsts = dict(placed.groupBy("shard").agg(F.min("place")).collect())
    slots = _longs([firsts.get(i, 0) for i in range(shards)])
    return placed.select(*carried, "shard", (F.col("place") - F.element_at(slots, F.col("shard") + 1)).alias("slot"))


def _cut(rows: DataFrame, total: int, ranges: int) -> tuple[list[Column], list[tuple[int, int]]]:
    """Splitters, and the rows and bytes of each range between them."""
    mean = total / ranges
    splitters = _sorted(rows, _quantiles(rows, SAMPLES_PER_RANGE / mean, mean) + _around_large(rows, OVERFULL * mean))
    for cut in range(CUTS + 1):
        found = {r["range"]: (r["n"], r["size"]) for r in _with_range(rows, splitters).groupBy("range")
                 .agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()}
        sizes = [found.get(i, (0, 0)) for i in range(len(splitters) + 1)]
        overfull = [i for i, (n, held) in enumerate(sizes) if n > 1 and held > OVERFULL * mean]
        if not overfull or cut == CUTS:
            break
        inside = _with_range(rows, splitters).where(F.col("range").isin(overfull)).select("at", "size")
        more = _quantiles(inside, 4 * SAMPLES_PER_RANGE / mean, mean)
        if not more:
            break
        splitters = _sorted(rows, splitters + more)
    return splitters, sizes


def _quantiles(rows: DataFrame, rate: float, step: float) -> list[Column]:
    """Boundaries ``step`` bytes apart, estimated from records drawn in proportion to their size."""
    draw = F.pmod(F.xxhash64("at"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.col("size") * rate).select("at", F.greatest(F.col("size"), F.lit(1 / rate)).alias("w"))
    order = Window.orderBy("at")
    step_of = F.floor(F.sum("w").over(order.rowsBetween(Window.unboundedPreceding, 0)) / step)
    marked = sample.select("at", step_of.alias("step")).withColumn("last", F.lag("step", 1, 0).over(order))
    return _literals(rows, marked.where("step > last").select("at").orderBy("at"))


def _around_large(rows: DataFrame, limit: float) -> list[Column]:
    """Boundaries at and right behind each record of more than ``limit`` bytes."""
    behind = F.struct(F.col("at.k").alias("k"), (F.col("at.n") + 1).alias("n"))
    return _literals(rows, rows.where(F.col("size") > limit).select(F.explode(F.array("at", behind)).alias("at")))


def _literals(rows: DataFrame, boundaries: DataFrame) -> list[Column]:
    kind = rows.schema["at"].dataType
    return [F.struct(F.lit(r["at"]["k"]).cast(kind["k"].dataType).alias("k"), F.lit(r["at"]["n"]).cast("long").alias("n"))
            for r in boundaries.collect()]


def _sorted(rows: DataFrame, splitters: list[Column]) -> list[Column]:
    if not splitters:
        return []
    one = rows.sparkSession.range(1)
    return _literals(rows, one.select(F.explode(F.array_sort(F.array_distinct(F.array(*splitters)))).alias("at")))


def _with_range(rows: DataFrame, splitters: list[Column]) -> DataFrame:
    """Add the number of splitters at or below each record, looked up in two steps of about a square root."""
    if not splitters:
        return rows.withColumn("range", F.lit(0))
    width = max(1, isqrt(len(splitters)))
    groups = [splitters[i:i + width] for i in range(0, len(splitters), width)]
    below = lambda boundaries: F.size(F.filter(boundaries, lambda s: s <= F.col("at")))
    return (rows.withColumn("group", F.greatest(F.lit(1), below(F.array(*[g[0] for g in groups]))))
            .withColumn("range", (F.col("group") - 1) * width
                        + below(F.element_at(F.array(*[F.array(*g) for g in groups]), F.col("group"))))
            .drop("group"))


def _longs(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("long") for v in values])
