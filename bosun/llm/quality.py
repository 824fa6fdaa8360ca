"""A quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel over a few standardised text
statistics into plain inner products. Each partition sums its share of the
normal equations, so fitting reads the labelled rows once and only fixed-size
sums reach the driver. Isotonic regression on labelled rows kept out of the fit
turns the ridge score into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

KERNEL_FEATURES = 192
RIDGE = 1e-3
CALIBRATION_BINS = 512
_BIN_RANGE = (-0.5, 1.5)
_PIECE = 256

_ENDS_IN_SIGNS = re.compile(r"[^\w\s]{2,}(?=\s|$)")
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "space": b" \t\r\n\v\f", "point": b".,;:!?'\"()-"}


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``stats`` of every whole text; a NULL text has the statistics of an empty one."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def measure(batches):
        for batch in batches:
            stats = [_statistics(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["id", "stats"])

    return (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
            .mapInArrow(measure, f"id {id_type}, stats array<double>"))


def _statistics(text: str) -> list[float]:
    words = text.split()
    lines = text.split("\n")
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    size, n = max(1, int(data.sum())), max(1, len(words))
    classes = {name: int(data[list(chars)].sum()) for name, chars in _CLASSES.items()}
    letters = max(1, classes["upper"] + classes["lower"])
    signs = int(data[33:127].sum()) - sum(classes[c] for c in ("upper", "lower", "digit", "point"))
    counts = Counter(words)
    return [
        np.log1p(len(words)), np.log1p(size / n), np.log1p(n / len(lines)),
        classes["upper"] / letters, classes["digit"] / size, classes["space"] / size, classes["point"] / size,
        signs / size, int(data[128:].sum()) / size,
        np.log(n) - np.log(max(1, len(counts))), max(counts.values(), default=0) / n,
        sum(map(eq, words, words[1:])) / n, len(_ENDS_IN_SIGNS.findall(text)) / n,
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class QualityModel:
    """Standardisation, kernel features, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos((stats - self.mean) / self.scale @ self.waves + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0.0, 1.0)


def fit_quality(stats: DataFrame, labels: DataFrame, calibrate: Column, seed: int = 7) -> QualityModel:
    """Fit on ``labels`` (``id``, ``label`` 0 or 1); rows where ``calibrate`` holds only calibrate.

    Rows with a NULL label or without statistics are left out. Without usable
    labels every score is 0.5; with one class only, that class's label.
    """
    rows = stats.join(labels.where("label IS NOT NULL").select("id", "label", calibrate.alias("calibrate")), "id")
    rows = rows.select("stats", F.col("label").cast("double").alias("label"), "calibrate").persist()
    try:
        fit = rows.where("NOT calibrate")
        width = len(_statistics(""))
        sums = _summed(fit, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]), 1 + 2 * width)
        n = max(1.0, sums[0])
        mean = sums[1:1 + width] / n
        scale = np.sqrt(np.maximum(sums[1 + width:] / n - mean ** 2, 0))
        random = np.random.default_rng(seed)
        model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0),
                             random.normal(0, 1 / np.sqrt(width), (width, KERNEL_FEATURES)),
                             random.uniform(0, 2 * np.pi, KERNEL_FEATURES), np.zeros(0), (np.zeros(1), np.zeros(1)))
        size = KERNEL_FEATURES + 1
        upper = np.triu_indices(size)

        def normal_equations(x, y):
            z = model.features(x)
            return np.concatenate([(z.T @ z)[upper], z.T @ y])

        sums = _summed(fit, normal_equations, len(upper[0]) + size)
        gram = np.zeros((size, size))
        gram[upper] = sums[:len(upper[0])]
        gram = gram + np.triu(gram, 1).T + RIDGE * n * np.eye(size) / size
        model.weights = np.linalg.solve(gram, sums[len(upper[0]):])

        def by_bin(x, y):
            low, high = _BIN_RANGE
            at = np.clip((model.raw(x) - low) / (high - low) * CALIBRATION_BINS, 0, CALIBRATION_BINS - 1).astype(int)
            return np.concatenate([np.bincount(at, weights, CALIBRATION_BINS) for weights in (np.ones(len(y)), y)])

        held, positive = _summed(rows.where("calibrate"), by_bin, 2 * CALIBRATION_BINS).reshape(2, -1)
        if not held.sum():  # nothing was kept out: calibrate on the fitted rows
            held, positive = _summed(fit, by_bin, 2 * CALIBRATION_BINS).reshape(2, -1)
        model.curve = _isotonic(held, positive)
        return model
    finally:
        rows.unpersist()


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """``id`` and ``score`` from 0 to 1; a higher score makes label 1 likelier."""
    def score(batches):
        for batch in batches:
            if batch.num_rows:
                scores = model.score(_matrix(batch.column("stats")))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores)], ["id", "score"])

    return stats.mapInArrow(score, f"id {stats.schema['id'].dataType.simpleString()}, score double")


def with_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the score of each text in the new column ``name``; no row is moved."""
    def score(batches):
        for batch in batches:
            if batch.num_rows:
                stats = np.array([_statistics(text.as_py() or "") for text in batch.column(text_column)])
                yield batch.append_column(name, pa.array(model.score(stats)))

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def _summed(rows: DataFrame, part, size: int) -> np.ndarray:
    """The sum over all partitions of ``part(stats, labels)``, a vector of ``size`` numbers.

    Each partition sends its sum in pieces, and each piece is added up in a task of its own.
    """
    def sums(batches):
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch.column("stats")), batch.column("label").to_numpy())
        if total.any():
            pieces = [total[at:at + _PIECE] for at in range(0, size, _PIECE)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int64()), pa.array(pieces, pa.list_(pa.float64()))],
                                             ["at", "piece"])

    def add(pieces: pa.Table) -> pa.Table:
        return pa.table({"at": pieces.column("at")[:1], "piece": pa.array([_matrix(pieces.column("piece").combine_chunks()).sum(0)])})

    schema, out = "at long, piece array<double>", np.zeros(size)
    pieces = rows.select("stats", "label").mapInArrow(sums, schema).groupBy("at").applyInArrow(add, schema)
    for at, piece in pieces.collect():
        out[at * _PIECE:at * _PIECE + len(piece)] = piece
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _isotonic(held: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of positives never falls; return the curve's corners."""
    low, high = _BIN_RANGE
    centres = low + (np.arange(len(held)) + 0.5) * (high - low) / len(held)
    pools: list[list[float]] = []  # rows, positives, rows times centre
    for n, y, x in zip(held, positive, centres):
        if n:
            pools.append([n, y, n * x])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                last = pools.pop()
                pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    return np.array([p[2] / p[0] for p in pools]), np.array([p[1] / p[0] for p in pools])
