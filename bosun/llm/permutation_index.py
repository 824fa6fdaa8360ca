"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

A vector is represented by its nearest pivots in order of nearness. It is filed
under the first of them, and within a file each pivot lists the vectors that
have it among their nearest, with its place in their order. A query walks
through the lists of its own pivots, which gives the footrule distance (the sum
of differences in place) to every vector of the file, and only the share of
vectors with the smallest distance is ranked by its true inner product.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.llm.blocks import one_row_per_id, paired_blocks, sampled_vectors, search_cells
from bosun.sources.storage import written
from bosun.llm.vector_search import usable_vectors, vector_matrix

PIVOTS = 128
# Pivots that represent a vector.
PLACES = 24
# Share of a file's vectors that are ranked by their inner product, beside twice the wanted number.
RERANKED = 0.35
# Sampled queries that are answered exactly to find how many files a query must open,
# and the share of their true neighbours that these files must hold.
TRIAL_QUERIES = 64
REACHED = 0.99
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
# Queries whose candidates are gathered at once.
GATHERED = 64


def nearest_by_permutation(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                           vector_column: str = "embedding", pivots: int = PIVOTS, reranked: float = RERANKED) -> DataFrame:
    """Return ``query_id``, ``rank`` from 1, the vector's id and ``score`` for every query.

    The score is the inner product in double precision; equal scores go to the
    smaller id. Neighbours may be missed, but every vector is indexed, and each
    query gets ``k`` rows, or as many as there are. A query never finds its own
    id. Vectors take no part, on either side, if they or their ids are NULL, if
    they are empty or all zero, or if they hold NULL, NaN or infinite components;
    rows that repeat an id count once. Vectors of different lengths are not
    compared. How many files a query opens follows from the data: few where
    vectors form clusters, most of them where vectors lie evenly in all directions.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    vector_type = vectors.schema[vector_column].dataType.simpleString()
    held, asked = (one_row_per_id(usable_vectors(side, id_column, vector_column).where(F.exists("vector", lambda x: x != 0)))
                   for side in (vectors, queries))
    chosen = {length: points / np.linalg.norm(points, axis=1)[:, None] for length, points in sampled_vectors(held, pivots).items()}
    describe = lambda side, name: written(side.mapInArrow(partial(_with_order, chosen), f"id {id_type}, vector {vector_type}, pivots array<int>"), name)
    held, asked = describe(held, "indexed-vectors"), describe(asked, "vector-queries")
    opened = _files_to_open(held, asked, k)

    def search(asked: DataFrame, opened: int, reranked: float) -> DataFrame:
        keyed = lambda side, file: side.select("id", "vector", F.slice("pivots", 1, PLACES).alias("pivots"),
                                               F.struct(F.size("vector").alias("length"), file.alias("file")).alias("key"))
        no_pivots = F.array(F.lit(-1))
        files = keyed(held, F.coalesce(F.get("pivots", F.lit(0)), F.lit(-1)))
        visits = keyed(asked.withColumn("file", F.explode(F.when(F.size("pivots") == 0, no_pivots).otherwise(F.slice("pivots", 1, opened)))), F.col("file"))
        found = search_cells(paired_blocks(files, visits, "key", BLOCK_VECTORS, BLOCK_QUERIES),
                             partial(_ranked, k, reranked), f"query_id {id_type}, id {id_type}, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return written(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k), "neighbours")

    found = search(asked, opened, reranked)
    short = asked.join(found.where(F.col("rank") == k), F.col("query_id") == asked["id"], "left_anti")
    if opened < pivots and short.take(1):  # too few vectors in the opened files: open all of them
        found = found.join(short.select("id"), F.col("query_id") == short["id"], "left_anti").unionByName(search(short, pivots, 1.0))
    return found.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _with_order(chosen: dict[int, np.ndarray], batches):
    """Add each vector's pivots, nearest first; vectors of a length without pivots have none."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            near = vector_matrix(part.column("vector")) @ chosen.get(int(length), np.zeros((0, int(length)))).T
            order = np.argsort(-near, axis=1, kind="stable").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(order), pa.list_(pa.int32()))], ["id", "vector", "pivots"])


def _files_to_open(held: DataFrame, asked: DataFrame, k: int) -> int:
    """How many files hold nearly all true neighbours of a few sampled queries."""
    trial = {}
    for row in asked.where(F.size("pivots") > 0).orderBy(F.xxhash64("id"), "id").limit(TRIAL_QUERIES).collect():
        trial.setdefault(len(row.vector), []).append((row.id, np.array(row.vector, float), np.argsort(row.pivots)))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    id_type = asked.schema["id"].dataType.simpleString()
    true = (held.mapInArrow(partial(_trial_neighbours, k, trial), f"query_id {id_type}, id {id_type}, score double, place int")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    places = [row.place for row in true.select("place").collect()]
    return 1 + int(np.quantile(places, REACHED, method="higher")) if places else 1


def _trial_neighbours(k: int, trial: dict[int, list], batches):
    """Each sampled query's best vectors of a batch, and the place of their files in the query's order."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length, queries in trial.items():
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            if not len(part):
                continue
            points, ids = vector_matrix(part.column("vector")), part.column("id")
            first = vector_matrix(part.column("pivots"))[:, 0].astype(int)
            for query, vector, places in queries:
                scores = points @ vector
                best = np.argsort(-scores, kind="stable")[:k + 1]
                best = best[[ids[int(i)].as_py() != query for i in best]]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array([query] * len(best), ids.type), "id": ids.take(pa.array(best)),
                    "score": scores[best], "place": places[first[best]].astype(np.int32)})


def _postings(orders: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each pivot the rows that have it among their nearest, and its place in their order."""
    rows, places = np.divmod(np.arange(orders.size), max(1, orders.shape[1]))
    pivots = orders.ravel()
    by_pivot = np.argsort(pivots, kind="stable")
    cuts = np.flatnonzero(np.diff(pivots[by_pivot])) + 1
    return {int(pivots[part[0]]): (rows[part], places[part]) for part in np.split(by_pivot, cuts) if len(part)}


def footrule_gains(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """How far each pair's footrule distance lies below that of orders without a common pivot, halved.

    A pivot that only one order has counts as standing behind that order's last place.
    """
    gains = np.zeros((len(asked), len(held)), np.int32)
    lists = _postings(held)
    for pivot, (rows, places) in _postings(asked).items():
        if pivot in lists:
            found, theirs = lists[pivot]
            gains[np.ix_(rows, found)] += (held.shape[1] - np.maximum.outer(places, theirs)).astype(np.int32)
    return gains


def _ranked(k: int, reranked: float, queries: pa.Table, held: pa.Table) -> pa.Table:
    held = held.take(pc.sort_indices(held.column("id")))  # equal scores then come in the order of ids
    points, asked = vector_matrix(held.column("vector")), vector_matrix(queries.column("vector"))
    orders = vector_matrix(held.column("pivots")).astype(int)
    gains = footrule_gains(vector_matrix(queries.column("pivots")).astype(int), orders)
    taken = min(len(points), max(2 * k + 1, int(np.ceil(reranked * len(points))))) if orders.shape[1] else len(points)
    near = np.sort(np.argpartition(-gains, taken - 1, axis=1)[:, :taken], axis=1)
    ids, own = held.column("id").to_numpy(), queries.column("id").to_numpy()
    rows, found, scores = [], [], []
    for start in range(0, len(asked), GATHERED):
        part = slice(start, start + GATHERED)
        score = np.einsum("ad,acd->ac", asked[part], points[near[part]])
        score[ids[near[part]] == own[part, None]] = -np.inf
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        rows.append(np.repeat(np.arange(start, start + len(score)), best.shape[1]))
        found.append(np.take_along_axis(near[part], best, 1).ravel())
        scores.append(np.take_along_axis(score, best, 1).ravel())
    rows, found, scores = map(np.concatenate, (rows, found, scores))
    other = scores > -np.inf
    return pa.table({"query_id": queries.column("id").take(rows[other]), "id": held.column("id").take(found[other]), "score": scores[other]})
