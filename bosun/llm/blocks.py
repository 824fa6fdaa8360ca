"""Blocks of rows that meet in one task, and a bounded sample of vectors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def paired_blocks(held: DataFrame, asked: DataFrame, key: str, held_rows: int, asked_rows: int) -> DataFrame:
    """Rows of both tables with ``cell`` and ``asks`` (true for rows of ``asked``).

    Both sides of a key are dealt by ``id`` into blocks of about the given sizes,
    and a cell holds one block of each side. Every held row of a key meets every
    asking row of that key in exactly one cell. Keys without a partner, and NULL
    keys, have no cell.
    """
    blocks = (held.groupBy(key).agg(F.ceil(F.count("*") / held_rows).alias("held_blocks"))
              .join(asked.groupBy(key).agg(F.ceil(F.count("*") / asked_rows).alias("asked_blocks")), key))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.join(blocks, key).withColumn(own, F.pmod(F.xxhash64("id"), F.col(own))).withColumn(other, every)

    both = dealt(held, "held_blocks", "asked_blocks").withColumn("asks", F.lit(False)).unionByName(
        dealt(asked, "asked_blocks", "held_blocks").withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.withColumn("cell", F.struct(key, "held_blocks", "asked_blocks")).drop(key, "held_blocks", "asked_blocks")


def search_cells(cells: DataFrame, search, schema: str) -> DataFrame:
    """Rows that ``search(asking rows, held rows)`` gives for each cell of ``paired_blocks``."""
    nothing = to_arrow_schema(StructType.fromDDL(schema)).empty_table()

    def find(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks")
        asked, held = cell.filter(asks), cell.filter(pc.invert(asks))
        return search(asked, held) if len(asked) and len(held) else nothing

    return cells.groupBy("cell").applyInArrow(find, schema)


def one_row_per_id(vectors: DataFrame, *others: str) -> DataFrame:
    """One row for each id: the one with the smallest vector, then the smallest other values."""
    return vectors.groupBy("id").agg(F.min(F.struct("vector", *others)).alias("row")).select("id", "row.*")


def sampled_vectors(vectors: DataFrame, rows: int) -> dict[int, np.ndarray]:
    """Different vectors among ``rows`` rows chosen by the hash of their ids, by vector length."""
    found = defaultdict(set)
    for row in vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("vector").collect():
        found[len(row.vector)].add(tuple(row.vector))
    return {length: np.array(sorted(points), float) for length, points in found.items()}
