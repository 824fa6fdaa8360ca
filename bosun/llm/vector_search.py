"""Exact top-k inner-product search with two cover trees.

Vectors and queries are dealt into blocks, and each pair of blocks is searched
in one task. There both sides are indexed: a node holds a centre and the radius
that covers its points, and its children's centres lie apart by more than the
radius that each of them covers. Two nodes can't meet with a higher inner
product than their centres and radii allow, so a pair of nodes is skipped when
that bound lies below the worst k-th score of the query node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF_POINTS = 48
# A child covers this share of its parent's radius.
SHRINK = 0.7
_EXACT = 2.0 ** 53


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0,
                             id_column: str = "vec_id", vector_column: str = "embedding",
                             block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Return ``query_id``, ``rank`` from 1, the vector's id and ``score`` for every query.

    Components are turned into floor(scale * x) and scores are exact integers;
    equal scores go to the smaller id. A query never finds rows with its own id.
    Vectors that are NULL or empty or hold NULL, NaN or infinite components take
    no part, on either side; vectors of different lengths are not compared.
    Scores beyond a long's range are held at its ends.
    """
    sides = [usable_vectors(side, id_column, vector_column) for side in (vectors, queries)]
    id_type = vectors.schema[id_column].dataType.simpleString()
    counts = [side.count() for side in sides]
    if not all(counts):
        return vectors.sparkSession.createDataFrame([], f"query_id {id_type}, rank int, {id_column} {id_type}, score long")
    blocks = [1 + count // size for count, size in zip(counts, (block_vectors, BLOCK_QUERIES))]
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    data = sides[0].withColumn("of", own(blocks[0])).withColumn("by", every(blocks[1])).withColumn("asks", F.lit(False))
    asked = sides[1].withColumn("by", own(blocks[1])).withColumn("of", every(blocks[0])).withColumn("asks", F.lit(True))

    def search(cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids, points = cell.column("id").to_numpy(), np.floor(scale * vector_matrix(cell.column("vector")))
        found = search_block(points[asks], ids[asks], points[~asks], ids[~asks], k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    found = (asked.unionByName(data).withColumn("cell", F.struct(F.size("vector").alias("size"), "of", "by")).drop("of", "by")
             .groupBy("cell").applyInArrow(search, f"query_id {id_type}, id {id_type}, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """``id``, ``vector`` and other columns of the rows whose vector can be compared."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    return (rows.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), *others)
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite)))


def vector_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


@dataclass
class Node:
    """Points ``rows`` within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over ``points[rows]``; leaves hold at most LEAF_POINTS or equal points."""
    rows = np.arange(len(points)) if rows is None else rows
    away = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
    node = Node(rows, points[rows[0]], float(away.max()))
    if len(rows) <= LEAF_POINTS or node.radius == 0:
        return node
    reach, rest, near = node.radius * SHRINK, rows, away
    loose = []
    while len(rest):
        inside = near <= reach
        if inside.sum() > 1:
            node.children.append(cover_tree(points, rest[inside]))
        else:
            loose.append(rest[0])
        rest = rest[~inside]
        if len(rest):
            near = np.linalg.norm(points[rest] - points[rest[0]], axis=1)
    for at in range(0, len(loose), LEAF_POINTS):  # points that cover no other share leaves
        part = np.array(loose[at:at + LEAF_POINTS])
        middle = points[part].mean(axis=0)
        node.children.append(Node(part, middle, float(np.linalg.norm(points[part] - middle, axis=1).max())))
    return node


def search_block(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of each query's k best points in this block."""
    best: list[list[tuple[int, object]]] = [[] for _ in queries]  # (-score, id), ascending
    worst = np.full(len(queries), -np.inf)
    if len(queries) and len(points):
        _search(cover_tree(queries), cover_tree(points), queries, query_ids, points, ids, k, best, worst, products_fit(queries, points))
    sizes = [len(b) for b in best]
    return (np.repeat(query_ids, sizes), np.array([i for b in best for _, i in b], ids.dtype),
            np.array([-s for b in best for s, _ in b], np.int64))


def _bound(asked: Node, held: Node) -> float:
    """The highest inner product that a query and a point of these nodes can have."""
    high = (float(asked.centre @ held.centre) + asked.norm * held.radius + held.norm * asked.radius
            + asked.radius * held.radius)
    return high + 1e-9 * (abs(high) + asked.norm * held.norm) + 1e-6


def _search(asked, held, queries, query_ids, points, ids, k, best, worst, exact) -> None:
    stack = [(_bound(asked, held), asked, held)]
    while stack:
        bound, asked, held = stack.pop()
        if bound < worst[asked.rows].min():
            continue
        if not asked.children and not held.children:
            _compare(asked.rows, held.rows, queries, query_ids, points, ids, k, best, worst, exact)
            continue
        split_held = bool(held.children) and (not asked.children or held.radius >= asked.radius)
        pairs = [(asked, c) for c in held.children] if split_held else [(c, held) for c in asked.children]
        stack += sorted(((_bound(*pair), *pair) for pair in pairs), key=lambda x: x[0])  # the best is taken first


def inner_products(a: np.ndarray, b: np.ndarray, exact: bool) -> np.ndarray:
    """Inner products of whole numbers; ``exact`` says that doubles can hold them all."""
    if exact:
        return (a @ b.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in np.vstack([a, b])]
    left, right = np.array(whole[:len(a)], object), np.array(whole[len(a):], object)
    return np.clip(left @ right.T, -(2 ** 63), 2 ** 63 - 1).astype(np.int64)


def products_fit(a: np.ndarray, b: np.ndarray) -> bool:
    """True if doubles hold every inner product of these whole numbers."""
    return not len(a) or not len(b) or bool(np.abs(a).max() * np.abs(b).max() * a.shape[1] < _EXACT)


def _compare(asked, held, queries, query_ids, points, ids, k, best, worst, exact) -> None:
    scores = inner_products(queries[asked], points[held], exact)
    hits = (scores >= worst[asked][:, None]) & (ids[held][None, :] != query_ids[asked][:, None])
    for at in np.flatnonzero(hits.any(axis=1)):
        query, found = asked[at], np.flatnonzero(hits[at])
        best[query] = sorted(best[query] + [(-int(s), i) for s, i in zip(scores[at, found], ids[held[found]])])[:k]
        if len(best[query]) == k:
            worst[query] = -best[query][-1][0]
