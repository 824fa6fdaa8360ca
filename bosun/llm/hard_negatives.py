"""Hard negatives: rows of another label that lie almost as near to an anchor as its positives.

Every row stores its angles to a few reference directions. By the triangle
inequality on the sphere, the angle between an anchor and a row lies between the
difference and the sum of their angles to any one direction. Cosines of these
limits times the norms bound the pair's score. Rows are sorted into short runs
that share such bounds, and only runs whose bounds overlap a window that an
anchor asks for get exact integer scores.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.llm.blocks import one_row_per_id, paired_blocks, sampled_vectors, search_cells
from bosun.sources.storage import written
from bosun.llm.vector_search import inner_products, products_fit, usable_vectors, vector_matrix

# Directions are chosen among this many sampled rows, far apart from one another.
SAMPLE_ROWS = 1024
DIRECTIONS = 32
BLOCK_ROWS = 4096
BLOCK_ANCHORS = 512
# Rows that share one pair of bounds.
RUN = 64
# Far more than the rounding of angles and cosines can add to a score, as a share of both norms.
SLACK = 1e-5


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    Components become floor(scale * x); a score is the exact inner product of two
    such vectors. An anchor's positives are its best ``positives`` rows of the
    same label. For each of them, the best ``negatives`` rows of other labels are
    returned that score at most as high and at least ``percent`` of it, so a
    positive with a negative score has none. Equal scores go to the smaller id.

    Rows take no part if their id, label or vector is NULL, or if the vector is
    empty or holds NULL, NaN or infinite components. Rows that repeat an id count
    once. Vectors of different lengths are not compared. Scores beyond a long's
    range are held at its ends.
    """
    id_type = vectors.schema[id_column].dataType.simpleString()
    label_type = vectors.schema[label_column].dataType.simpleString()
    named = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
                           F.col(label_column).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = one_row_per_id(usable_vectors(named.where("label IS NOT NULL"), "id", "vector", "label", "is_anchor"), "label", "is_anchor")
    directions = {length: spread_out(np.floor(scale * points), DIRECTIONS) for length, points in sampled_vectors(rows, SAMPLE_ROWS).items()}
    vector_type = vectors.schema[vector_column].dataType.simpleString()
    rows = written(rows.mapInArrow(partial(_with_angles, directions, scale),
                                   f"id {id_type}, label {label_type}, vector {vector_type}, is_anchor boolean, "
                                   "angles array<float>, norm double, near int"), "vector-angles")
    anchors = rows.where("is_anchor")

    same = lambda side: side.withColumn("key", F.struct(F.size("vector").alias("length"), "label"))
    found = search_cells(paired_blocks(same(rows), same(anchors), "key", block_rows, BLOCK_ANCHORS),
                         partial(_positives, scale, positives), f"anchor_id {id_type}, id {id_type}, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    windows = written(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
                      .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives")), "positives")

    asking = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    files = _file_bounds(rows)
    asking = asking.mapInArrow(partial(_reached_files, files, scale, percent), _extended(asking, "files array<int>"))
    in_file = lambda side, near: side.withColumn("key", F.struct(F.size("vector").alias("length"), F.col(near).alias("near")))
    asking = in_file(asking.withColumn("file", F.explode("files")), "file").drop("file", "files")
    found = search_cells(paired_blocks(in_file(rows, "near"), asking, "key", block_rows, BLOCK_ANCHORS),
                         partial(_negatives, scale, percent, negatives),
                         f"anchor_id {id_type}, positive_id {id_type}, negative_id {id_type}, positive_score long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _extended(rows: DataFrame, column: str) -> str:
    return ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema] + [column])


def spread_out(points: np.ndarray, wanted: int) -> np.ndarray:
    """Up to ``wanted`` unit vectors among ``points``, each as far from the earlier ones as possible."""
    norms = np.linalg.norm(points, axis=1)
    units = points[norms > 0] / norms[norms > 0, None]
    chosen, nearest = [], np.full(len(units), -1.0)
    while len(units) and len(chosen) < wanted and nearest.min() < 1 - 1e-9:
        chosen.append(units[nearest.argmin()])
        nearest = np.maximum(nearest, units @ chosen[-1])
    return np.array(chosen).reshape(-1, points.shape[1])


def _with_angles(directions: dict[int, np.ndarray], scale: float, batches):
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.take(pa.array(np.flatnonzero(lengths == length)))
            points = np.floor(scale * vector_matrix(part.column("vector")))
            toward = directions.get(int(length), np.zeros((0, int(length))))
            norms = np.linalg.norm(points, axis=1)
            angles = np.arccos(np.clip(points @ toward.T / np.maximum(norms, 1e-300)[:, None], -1, 1)).astype(np.float32)
            near = angles.argmin(axis=1) if len(toward) else np.full(len(points), -1)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("label"), part.column("vector"), part.column("is_anchor"),
                 pa.array(list(angles), pa.list_(pa.float32())), pa.array(norms), pa.array(near, pa.int32())],
                ["id", "label", "vector", "is_anchor", "angles", "norm", "near"])


def score_bounds(angles: np.ndarray, norms: np.ndarray, least: np.ndarray, most: np.ndarray,
                 short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score of each anchor with the rows of each run.

    Runs are given by the ``least`` and ``most`` angle of their rows to each
    direction and by their smallest and largest norm.
    """
    own, least, most = angles[:, None, :].astype(float), least[None].astype(float), most[None].astype(float)
    none = np.zeros((len(angles), least.shape[1], 1))
    apart = np.concatenate([none, least - own, own - most], axis=2).max(axis=2)
    away = np.concatenate([none + np.pi, own + most, 2 * np.pi - own - least], axis=2).min(axis=2)
    high, low = np.cos(np.minimum(apart, np.pi)), np.cos(np.maximum(away, 0))
    slack = SLACK * (norms[:, None] * long + 1)
    bounds = (norms[:, None] * np.where(low < 0, long, short) * low - slack,
              norms[:, None] * np.where(high < 0, short, long) * high + slack)
    return tuple(np.clip(bound, -2.0 ** 63, 2.0 ** 63) for bound in bounds)  # scores are held there, too


def _file_bounds(rows: DataFrame) -> dict[int, tuple]:
    """Bounds of all rows nearest to each direction, by vector length: files, angles and norms."""
    angle = rows.select(F.size("vector").alias("length"), "near", "norm", F.posexplode_outer("angles").alias("at", "angle"))
    bounds = angle.groupBy("length", "near", "at").agg(F.min("angle").alias("least"), F.max("angle").alias("most"),
                                                       F.min("norm").alias("short"), F.max("norm").alias("long"))
    files = {}
    for row in bounds.where("near >= 0").orderBy("length", "near", "at").collect():
        files.setdefault(row.length, {}).setdefault(row.near, []).append((row.least, row.most, row.short, row.long))
    return {length: (list(held), *np.array(list(held.values())).transpose(2, 0, 1)) for length, held in files.items()}


def _window_floor(score: np.ndarray, percent: int) -> np.ndarray:
    """The smallest whole number that is at least ``percent`` of the score, without leaving a long's range."""
    return score // 100 * percent - (-(score % 100 * percent) // 100)


def _windows(rows, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest wanted score, one row per anchor and one column per positive; unused ones are empty."""
    asked = [[p["score"] for p in held] for held in rows.column("positives").to_pylist()]
    width = max(map(len, asked), default=0)
    high = np.array([a + [-1] * (width - len(a)) for a in asked], np.int64).reshape(len(asked), width)
    return np.where(high < 0, 0, _window_floor(high, percent)), high


def _overlap(low: np.ndarray, high: np.ndarray, floors: np.ndarray, ceilings: np.ndarray) -> np.ndarray:
    """Which runs (columns) may hold a score inside a window of an anchor (row)."""
    return (~(high[:, :, None] < floors[:, None]) & ~(low[:, :, None] > ceilings[:, None]) & (ceilings >= floors)[:, None]).any(axis=2)


def _reached_files(files: dict[int, tuple], scale: float, percent: int, batches):
    for batch in batches:
        reached = [[-1]] * len(batch)
        lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            if int(length) in files:
                names, least, most, short, long = files[int(length)]
                at = np.flatnonzero(lengths == length)
                part = batch.take(pa.array(at))
                bounds = score_bounds(vector_matrix(part.column("angles")), part.column("norm").to_numpy(), least, most, short[:, 0], long[:, 0])
                for row, hits in zip(at, _overlap(*bounds, *_windows(part, percent))):
                    reached[row] = [names[i] for i in np.flatnonzero(hits)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reached, pa.list_(pa.int32()))], [*batch.schema.names, "files"])


class _Cell:
    """The anchors and the rows of one cell, the rows cut into runs of similar angles."""

    def __init__(self, anchors: pa.Table, held: pa.Table, scale: float):
        self.anchors = anchors
        near, angles = held.column("near").to_numpy(), vector_matrix(held.column("angles"))
        own = angles[np.arange(len(near)), near] if angles.shape[1] else near
        order = np.lexsort((own, near))
        self.rows, angles = held.take(pa.array(order)), angles[order]
        self.asked, self.points = (np.floor(scale * vector_matrix(side.column("vector"))) for side in (self.anchors, self.rows))
        self.ids, self.labels = self.rows.column("id").to_numpy(), self.rows.column("label").to_numpy()
        self.starts = np.arange(0, len(order), RUN)
        norms = self.rows.column("norm").to_numpy()
        self.bounds = score_bounds(vector_matrix(self.anchors.column("angles")), self.anchors.column("norm").to_numpy(),
                                   np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts),
                                   np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts))

    def scores(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each anchor with the runs it wants, and which of them were computed."""
        scores = np.zeros((len(self.asked), len(self.points)), np.int64)
        exact = products_fit(self.asked, self.points)
        for run, start in enumerate(self.starts):
            who = np.flatnonzero(wanted[:, run])
            if len(who):
                scores[who, start:start + RUN] = inner_products(self.asked[who], self.points[start:start + RUN], exact)
        return scores, np.repeat(wanted, np.diff([*self.starts, len(self.points)]), axis=1)

    def best(self, scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
        """Rows with the ``k`` highest scores among the allowed ones, ties to the smaller id."""
        hits = np.flatnonzero(allowed)
        if len(hits) > k:
            hits = hits[scores[hits] >= np.partition(scores[hits], len(hits) - k)[len(hits) - k]]
        return hits[np.lexsort((self.ids[hits], ~scores[hits]))[:k]]


def _positives(scale: float, k: int, anchors: pa.Table, held: pa.Table) -> pa.Table:
    block = _Cell(anchors, held, scale)
    low, high = block.bounds
    # A run with more than k rows promises k scores of at least its lower bound.
    full = np.diff([*block.starts, len(block.points)]) > k
    promised = low[:, full].max(axis=1, initial=-np.inf)
    scores, done = block.scores(~(high < promised[:, None]))
    best = [block.best(own, computed & (block.ids != anchor), k)
            for anchor, own, computed in zip(anchors.column("id").to_pylist(), scores, done)]
    asked, found = _places(best)
    return pa.table({"anchor_id": anchors.column("id").take(asked), "id": block.rows.column("id").take(found),
                     "score": scores[asked, found]})


def _negatives(scale: float, percent: int, k: int, anchors: pa.Table, held: pa.Table) -> pa.Table:
    block = _Cell(anchors, held, scale)
    floors, ceilings = _windows(anchors, percent)
    scores, done = block.scores(_overlap(*block.bounds, floors, ceilings))
    found = []
    for label, own, computed, low, high in zip(anchors.column("label").to_pylist(), scores, done, floors, ceilings):
        other = computed & (block.labels != label)
        found.append([block.best(own, other & (own >= a) & (own <= b), k) for a, b in zip(low, high)])
    windows, rows = _places([rows for anchor in found for rows in anchor])
    asked, place = np.divmod(windows, max(1, floors.shape[1]))
    positives = anchors.column("positives").to_pylist()
    return pa.table({"anchor_id": anchors.column("id").take(asked),
                     "positive_id": pa.array([positives[a][p]["id"] for a, p in zip(asked, place)], anchors.schema.field("id").type),
                     "negative_id": block.rows.column("id").take(rows),
                     "positive_score": ceilings[asked, place], "negative_score": scores[asked, rows]})


def _places(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which list each entry stands in, and the entries."""
    return np.repeat(np.arange(len(found)), [len(rows) for rows in found]), np.concatenate([np.zeros(0, np.int64), *found])
