"""Tokenised corpora as compact binary files, in document order.

A data set is a Parquet folder whose rows are segments: consecutive documents
with their token ids, coded by :mod:`bosun.llm.range_coder`. Spark's committer
writes it, so a lost task leaves no half-written file, and any store that Spark
reaches can hold it. ``part`` and ``segment`` give the order; each segment is
read alone, and each of its blocks can be decoded alone.
"""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bosun.llm import range_coder
from bosun.llm.tokenizers import TokenizerFile

# Ids after which a segment is closed; a document is never split.
SEGMENT_IDS = 1 << 20
_CODED = [("n_ids", pa.int64()), ("bits", pa.int32()), ("symbols", pa.binary()), ("freqs", pa.binary()),
          ("states", pa.binary()), ("block_words", pa.binary()), ("words", pa.binary()),
          ("block_crc32", pa.binary())]
_CODED_DDL = ("n_ids long, bits int, symbols binary, freqs binary, states binary, block_words binary, "
              "words binary, block_crc32 binary")


def write_token_files(docs: DataFrame, tokenizer: TokenizerFile, path: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise ``docs`` and write the ids to the new folder ``path`` in ascending id order.

    Each document ends with ``end_id``; a NULL or empty text is that one id.
    NULL ids come first; rows with equal ids follow one another.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_segments(tokenizer, end_id),
                 f"part int, segment int, doc_ids array<{id_type}>, doc_tokens array<long>, {_CODED_DDL}")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: one row per document with ``doc_id``, ``start`` (ids before it) and ``ids``."""
    files = spark.read.parquet(path)
    return _with_starts(files, _documents("ids", lambda ids: ids.tobytes()), "ids binary")


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with ``n_tokens`` and ``ids_crc32`` of the decoded ids instead of the ids."""
    files = spark.read.parquet(path)
    return _with_starts(files, _documents("ids_crc32", zlib.crc32), "ids_crc32 long")


def _with_starts(files: DataFrame, documents, column: str) -> DataFrame:
    """Decode each segment and shift its documents by the ids of all segments before it."""
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_part"))
    inside = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    segments = (files.select("part", "segment", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("before"))
                .join(parts, "part").select("part", "segment", (F.col("before") + F.col("before_part")).alias("before")))
    decoded = files.mapInArrow(documents, f"part int, segment int, doc_id {id_type}, first long, n_tokens long, {column}")
    return (decoded.join(segments, ["part", "segment"])
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", column.split()[0]))


def _segments(tokenizer: TokenizerFile, end_id: int):
    def encode(batches):
        encoder, end = tokenizer.encoder(), array("I", [end_id]).tobytes()
        part, segment, docs, sizes, texts = TaskContext.get().partitionId(), 0, [], [], []
        ids_held, id_type = 0, pa.null()

        def close():
            coded = range_coder.encode(np.frombuffer(b"".join(texts), np.uint32))
            columns = {"part": pa.array([part], pa.int32()), "segment": pa.array([segment], pa.int32()),
                       "doc_ids": pa.array([docs], pa.list_(id_type)),
                       "doc_tokens": pa.array([sizes], pa.list_(pa.int64()))}
            columns |= {name: pa.array([coded[name]], kind) for name, kind in _CODED}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                docs.append(doc.as_py())
                sizes.append(len(ids) // 4)
                texts.append(ids)
                ids_held += len(ids) // 4
                if ids_held >= SEGMENT_IDS:
                    yield close()
                    segment, docs, sizes, texts, ids_held = segment + 1, [], [], [], 0
        if docs:
            yield close()

    return encode


def _documents(name: str, digest):
    def decode(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                coded = {field: one.column(field)[0].as_py() for field, _ in _CODED}
                ids = range_coder.decode(coded).astype("<u4")
                docs, sizes = one.column("doc_ids")[0].values, one.column("doc_tokens")[0].values.to_numpy()
                ends = np.cumsum(sizes)
                values = [digest(ids[end - size:end]) for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one.column(c)[0].as_py()] * len(sizes), pa.int32()) for c in ("part", "segment")]
                    + [docs, pa.array(ends - sizes), pa.array(sizes), pa.array(values)],
                    ["part", "segment", "doc_id", "first", "n_tokens", name])

    return decode
