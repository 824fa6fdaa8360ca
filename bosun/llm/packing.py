"""Packing of tokenised documents into training sequences of one length.

Each partition is packed in one pass with a fixed number of open windows. A
piece goes into the window it fills best. When it fits none, the fullest window
is topped up with the head of the piece and leaves full, so only documents that
arrive at such a moment are cut and no padding arises on the way. The windows
still open at the end of each partition are merged across partitions.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from itertools import count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.storage import written
from bosun.llm.tokenizers import TokenizerFile

OPEN_WINDOWS = 32
# Leftover windows that one merging task takes.
MERGE_SIZE = 4096
_ROWS_OUT = 2000


def pack_documents(docs: DataFrame, tokenizer: TokenizerFile, window: int = 2048, end_id: int = 1,
                   open_windows: int = OPEN_WINDOWS, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Tokenise ``docs`` and return one row per piece of a document in a sequence.

    Columns: the id, ``start`` (the piece's first token in its document), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. Every document ends with ``end_id``; a NULL or
    empty text is that one token. Rows with equal or NULL ids are packed as
    documents of their own. At most one sequence per merging task is not full.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    first = written(texts.mapInArrow(_pack_texts(tokenizer, window, end_id, open_windows),
                                     f"{schema}, leftover boolean"), "packed-pieces")

    leftover = first.where("leftover")
    tokens = leftover.agg(F.sum(F.octet_length("ids")) / 4).first()[0] or 0
    tasks = 1 + int(tokens // (window * MERGE_SIZE))
    merged = (leftover.drop("leftover").repartition(tasks).sortWithinPartitions("sequence_id", "offset")
              .mapInArrow(_merge_windows(window), schema))
    return first.where("NOT leftover").drop("leftover").unionByName(merged).withColumnRenamed("id", id_column)


class _Sequences:
    """Sequences under construction; finished ones are appended to ``rows``."""

    def __init__(self, window: int, first_id: int):
        self.window, self.ids = window, count(first_id)
        self.rows: list[tuple] = []

    def emit(self, pieces: list[tuple], leftover: bool = False) -> None:
        sequence, offset = next(self.ids), 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, ids, total, sequence, offset, leftover))
            offset += len(ids) // 4


class _OpenWindows(_Sequences):
    """Best fit into a fixed number of windows."""

    def __init__(self, window: int, first_id: int, limit: int):
        super().__init__(window, first_id)
        self.limit, self.tags = limit, count()
        self.free: list[tuple] = []  # (tokens free, tag), ascending
        self.pieces: dict[int, list[tuple]] = {}

    def add(self, doc, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while total - start >= self.window:
            self.emit([(doc, start, ids[4 * start:4 * (start + self.window)], total)])
            start += self.window
        while start < total:
            start += self._place(doc, start, ids[4 * start:], total)

    def _place(self, doc, start: int, ids: bytes, total: int) -> int:
        """Put the piece, or its head, into a window; return how many tokens went in."""
        size = len(ids) // 4
        at = bisect_left(self.free, (size, -1))
        if at < len(self.free):
            room, tag = self.free.pop(at)
        elif len(self.free) < self.limit:
            room, tag = self.window, next(self.tags)
            self.pieces[tag] = []
        else:
            room, tag = self.free.pop(0)
            size = room
        self.pieces[tag].append((doc, start, ids[:4 * size], total))
        if room == size:
            self.emit(self.pieces.pop(tag))
        else:
            insort(self.free, (room - size, tag))
        return size

    def close(self) -> None:
        for _, tag in self.free:
            self.emit(self.pieces[tag], leftover=True)


def _pack_texts(tokenizer: TokenizerFile, window: int, end_id: int, open_windows: int):
    def pack(batches):
        encoder, end = tokenizer.encoder(), array("I", [end_id]).tobytes()
        packer, schema = _OpenWindows(window, TaskContext.get().partitionId() << 32, open_windows), None
        for batch in batches:
            schema = schema or _row_schema(batch.schema.field("id").type, leftover=True)
            for doc, text in zip(batch.column(0), batch.column(1)):
                packer.add(doc.as_py(), encoder.encode(text.as_py()) + end)
                if len(packer.rows) >= _ROWS_OUT:
                    yield _batch(packer.rows, schema)
        packer.close()
        if packer.rows:
            yield _batch(packer.rows, schema)

    return pack


def _merge_windows(window: int):
    """Lay leftover pieces end to end and cut the row of tokens into whole sequences."""

    def merge(batches):
        out, schema = _Sequences(window, (1 << 62) + (TaskContext.get().partitionId() << 32)), None
        pieces, room = [], window
        for batch in batches:
            schema = schema or _row_schema(batch.schema.field("id").type, leftover=False)
            for row in batch.to_pylist():
                ids, start = row["ids"], row["start"]
                while ids:
                    head, ids = ids[:4 * room], ids[4 * room:]
                    pieces.append((row["id"], start, head, row["doc_tokens"]))
                    start += len(head) // 4
                    room -= len(head) // 4
                    if not room:
                        out.emit(pieces)
                        pieces, room = [], window
            if out.rows:
                yield _batch(out.rows, schema)
        if pieces:
            out.emit(pieces)
            yield _batch(out.rows, schema)

    return merge


def _row_schema(id_type: pa.DataType, leftover: bool) -> pa.Schema:
    fields = [("id", id_type), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64())]
    return pa.schema(fields + [("leftover", pa.bool_())] * leftover)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Take all rows out of ``rows`` as one batch."""
    columns = list(zip(*rows))
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
