"""A stored fact table in monthly parts, brought up to date by replacing only the parts that changed.

Each update writes the changed months into a folder of its own. Then the table's
view moves to the new list of folders, so readers see all changes or none, and
months without changes keep their files. A run that stops early changes nothing
for readers and can simply be repeated.
"""

from __future__ import annotations

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bosun.sources.storage import written

_PART = re.compile(r"(run-[0-9a-f]+/part=[^/]+)/[^/]+$")
NO_DATE = "none"
_CHANGES = "part string, inserted long, updated long, unchanged long, gone long"


def update_monthly_table(new: DataFrame, name: str, base: str, key: str = "item_id", date: str = "date") -> DataFrame:
    """Make the stored table ``name`` equal to ``new``; one row per month with what changed.

    ``key`` is unique in ``new``. Columns: ``month``, ``inserted`` (keys that were
    not stored), ``updated`` (stored keys with another value in any column, NULL
    equal to NULL) and ``unchanged``. A row that moves to another month counts as
    updated there and leaves its old month. Rows without a date form a month of
    their own, NULL. A missing table is created. The stored table gets no files
    if nothing changed.
    """
    spark = new.sparkSession
    new = written(new, "monthly-update")  # compared first and then stored, but computed once
    folders = stored_months(spark, name)
    changes = _changes(new, spark.table(name) if folders else new.limit(0), key, date).collect()
    changed = [row.part for row in changes if row.inserted or row.updated or row.gone]
    if changed or not folders:
        run = f"run-{uuid4().hex}"
        (new.withColumn("part", _part(date)).where(F.col("part").isin(changed)).hint("rebalance", "part")
         .write.partitionBy("part").parquet(f"{base.rstrip('/')}/{run}"))
        folders = {month: folder for month, folder in folders.items() if month not in changed}
        folders |= {row.part: f"{run}/part={row.part}" for row in changes
                    if row.part in changed and row.inserted + row.updated + row.unchanged}
        if not folders:  # an empty table still has columns
            folders = {NO_DATE: f"{run}/part={NO_DATE}"}
            new.limit(0).write.parquet(f"{base.rstrip('/')}/{folders[NO_DATE]}")
        paths = ",".join(sorted(folders.values()))
        spark.catalog.dropTempView(name)
        spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{base.rstrip('/')}/{{{paths}}}`")
    return spark.createDataFrame([row for row in changes if row.inserted + row.updated + row.unchanged], _CHANGES).select(
        F.to_date(F.when(F.col("part") != NO_DATE, F.concat("part", F.lit("-01")))).alias("month"), "inserted", "updated", "unchanged")


def stored_months(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder, below the table's base, that holds each month; empty if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    found = {_PART.search(unquote(path))[1] for path in spark.table(name).inputFiles()}
    return {folder.split("part=")[1]: folder for folder in found} or {NO_DATE: ""}


def _part(date: str) -> Column:
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(NO_DATE))


def _changes(new: DataFrame, old: DataFrame, key: str, date: str) -> DataFrame:
    """Rows inserted, updated and unchanged by month, and rows that left it.

    Only keys, months and digests are shuffled. A digest covers which values are
    NULL, since Spark's hash skips NULLs.
    """
    columns = sorted(new.columns)
    digest = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    side = lambda rows, name: rows.select(F.col(key).alias("key"), F.struct(_part(date).alias("part"), digest.alias("digest")).alias(name))
    both = side(new, "new").join(side(old, "old"), "key", "full")
    kept = F.col("new").isNotNull() & F.col("old").isNotNull()
    same = F.col("new.digest") == F.col("old.digest")
    entry = lambda part, *counts: F.struct(part.alias("part"), *[
        F.coalesce(c, F.lit(False)).cast("long").alias(n) for n, c in zip(("inserted", "updated", "unchanged", "gone"), counts)])
    no = F.lit(False)
    arrived = entry(F.col("new.part"), F.col("old").isNull(), kept & ~same, kept & same, no)
    left = entry(F.col("old.part"), no, no, no, F.col("new").isNull() | (F.col("new.part") != F.col("old.part")))
    return (both.select(F.explode(F.array(arrived, left)).alias("of")).select("of.*").where("part IS NOT NULL")
            .groupBy("part").agg(*[F.sum(n).alias(n) for n in ("inserted", "updated", "unchanged", "gone")]))
