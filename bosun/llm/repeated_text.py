"""Removal of long byte strings that occur earlier in the corpus, by a distributed suffix sort.

Sorting every suffix would exchange many times the corpus. It is enough to sort
those that start at anchors: of all short strings within a window of ``length``
bytes, the one with the smallest hash. Equal windows have equal anchors at equal
places, so a repeated window always shows among the suffixes of its anchor. The
windows of one anchor are neighbours and form a segment.

Tasks sort the suffixes of their segments into runs and exchange them
front-coded: the number of bytes shared with the suffix before, then the rest.
Each range of suffixes is merged with a loser tree that knows how far every head
agrees with the last suffix put out and compares only what follows. Neighbours
that agree throughout are repeated segments. Where suffixes agree but segments
don't, as at both ends of a copied passage, windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.sources.storage import written

ANCHOR = 32
# A suffix's key: the anchor's bytes, then a hash of the whole segment.
KEY = ANCHOR + 8
RUN_SEGMENTS = 200_000
RANGE_BYTES = 16 << 20
# Segments with one anchor that are compared in one task; more are compared window by window across tasks.
COMPARED_TOGETHER = 5_000
_SLICE = 1 << 20
_SAMPLED_DOCS, _SAMPLED_KEYS = 4096, 16
_ODD, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x100000001B3)
_32, _31 = np.uint64(32), np.uint64(31)
_SEGMENT = [("doc", np.int64), ("lo", np.int64), ("span", np.int64), ("left", np.uint64), ("right", np.uint64)]
# The same as it is exchanged and merged.
_PACKED = [("doc", np.int64), ("lo", np.int64), ("span", np.uint16), ("left", np.uint32), ("right", np.uint32)]


def remove_repeated_text(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller id or further left in the same
    one; strings never span documents and are judged on the input. Returns the
    id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal cut runs) and ``kept``,
    the bytes that stay. A NULL text is an empty one. Ids are integers; a NULL id
    comes first. Rows that repeat an id count as one document: equal rows don't
    cut each other.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR}")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    found = _sorted_segments(texts, length)
    whole = found.where("anchor IS NULL").select("doc", "lo", "span")
    marks = whole.unionByName(_shared_windows(texts, found.where("anchor IS NOT NULL"), length))
    marks = marks.groupBy("doc").agg(F.collect_list("lo").alias("lo"), F.collect_list("span").alias("span"))
    joined = texts.join(marks.hint("merge"), _doc(F.col("id")) == F.col("doc"), "left").select("id", "text", "lo", "span")
    id_type = docs.schema[id_column].dataType.simpleString()
    return (joined.mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_column))


def _doc(column):
    return F.coalesce(column, F.lit(-(2 ** 63)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _31) * _ODD
    return x ^ x >> _32


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes that start at each place."""
    out, factor, size = data.astype(np.uint64) + np.uint64(1), int(_BASE), 1
    while size < ANCHOR:
        out = out[:-size] * np.uint64(factor) + out[size:]
        factor, size = factor * factor % 2 ** 64, 2 * size
    return _mixed(out)


def _covering(hashes: np.ndarray, start: np.ndarray, size: np.ndarray, most: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each ``start``, at least ANCHOR and at most ``most``."""
    out, last = np.zeros(len(start), np.uint64), start + size - ANCHOR
    for offset in range(0, most, ANCHOR):
        out = _mixed(out * _BASE + hashes[np.minimum(start + offset, last)])
    return out


def segments(data: np.ndarray, length: int):
    """First and last window, anchor, key hash, and hashes of both contexts of each segment of one text.

    Every window holds half its free bytes or more on one side of the anchor, so
    two segments with a window in common agree in ``left`` or in ``right``.
    """
    hashes = anchor_hashes(data)
    width, half = length - ANCHOR + 1, (length - ANCHOR) // 2
    best, size = (hashes >> _32 << _32) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= width:
        best, size = np.minimum(best[:-size], best[size:]), 2 * size
    if width > size:
        best = np.minimum(best[:size - width], best[width - size:])
    anchor = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    lo = np.concatenate([[0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1])
    hi = np.concatenate([lo[1:], [len(anchor)]]) - 1
    at = anchor[lo]
    key = _covering(hashes, lo, hi - lo + length, 2 * length)
    key = _mixed(key ^ ((at - lo) << 32 | (hi - lo)).astype(np.uint64))
    left, right = np.zeros(len(lo), np.uint64), np.zeros(len(lo), np.uint64)
    has = at - lo >= half
    left[has] = _covering(hashes, at[has] - half, np.full(has.sum(), half + ANCHOR), half + ANCHOR) | np.uint64(1)
    has = at - hi <= half
    right[has] = _covering(hashes, at[has], np.full(has.sum(), length - half), length - half) | np.uint64(1)
    return lo, hi, at, key, left, right


def _text_segments(doc: int, text: str, length: int):
    """Keys and segments of a text, read in slices so that memory doesn't grow with its size."""
    data = np.frombuffer(text.encode(), np.uint8)
    for begin in range(0, len(data) - length + 1, _SLICE):
        part = data[begin:begin + _SLICE + length - 1]
        lo, hi, at, key, left, right = segments(part, length)
        keys = np.empty((len(lo), KEY), np.uint8)
        keys[:, :ANCHOR] = part[at[:, None] + np.arange(ANCHOR)]
        keys[:, ANCHOR:] = key.astype(">u8").view(np.uint8).reshape(-1, 8)
        rows = np.empty(len(lo), _SEGMENT)
        rows["doc"], rows["lo"], rows["span"], rows["left"], rows["right"] = doc, lo + begin, hi - lo, left, right
        yield keys, rows


def _sorted_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments that start earlier elsewhere, and, with an ``anchor``, those that may share windows with others."""
    spark = texts.sparkSession
    size, count = texts.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (size or 0) // RANGE_BYTES)
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1 + count // _SAMPLED_DOCS)) == 0)
    keys = sorted(bytes(r[0]) for r in sample.mapInArrow(_sample_keys(length), "key binary").collect())
    splitters = sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []

    fields = "lcps binary, tails binary, doc binary, lo binary, span binary, left binary, right binary"
    runs = texts.mapInArrow(_runs(length, splitters), f"range int, {fields}")

    def merge(part: pa.Table) -> pa.Table:
        return _merged(part, splitters)

    return written(runs.groupBy("range").applyInArrow(merge, "doc long, lo long, span long, anchor long"),
                   "repeated-segments")


def _sample_keys(length: int):
    def sample(batches):
        for batch in batches:
            keys = [k.tobytes() for doc, text in zip(batch.column(0), batch.column(1))
                    for found, _ in [next(_text_segments(0, text.as_py(), length), (np.zeros((0, KEY)), None))]
                    for k in found[::1 + len(found) // _SAMPLED_KEYS]]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])

    return sample


def _runs(length: int, splitters: list[bytes]):
    """Sort segments into runs, keep the first of equal ones, and cut each run at the splitters."""
    bounds = np.array(splitters, f"S{KEY}")

    def pack(at: int, columns: dict) -> pa.RecordBatch:
        row = {"range": pa.array([at], pa.int32())}
        return pa.RecordBatch.from_pydict(row | {name: pa.array([value], pa.binary()) for name, value in columns.items()})

    def run(keys: np.ndarray, rows: np.ndarray, number: int):
        order = np.lexsort((rows["lo"], rows["doc"]))
        keys, rows = keys[order], rows[order]
        order = np.argsort(keys.view(f"S{KEY}")[:, 0], kind="stable")
        keys, rows = keys[order], rows[order]
        differ = keys[1:] != keys[:-1]
        lcps = np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), KEY)]).astype(np.uint8)
        again = lcps == KEY
        if again.any():  # settled here: they follow an equal segment of this run
            yield pack(number % (len(splitters) + 1), {"lcps": b"", "tails": b""} | _packed(rows[again]))
            keys, rows, lcps = keys[~again], rows[~again], lcps[~again]
        cuts = np.concatenate([[0], np.searchsorted(keys.view(f"S{KEY}")[:, 0], bounds), [len(keys)]])
        for at, (low, high) in enumerate(zip(cuts, cuts[1:])):
            if low < high:
                shared = lcps[low:high].copy()
                shared[0] = 0
                tails = keys[low:high][np.arange(KEY) >= shared[:, None]].tobytes()
                yield pack(at, {"lcps": shared.tobytes(), "tails": zstandard.compress(tails, 3)} | _packed(rows[low:high]))

    def sort(batches):
        held, size, number = [], 0, 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                for part in _text_segments(-(2 ** 63) if doc.as_py() is None else doc.as_py(), text.as_py(), length):
                    held.append(part)
                    size += len(part[1])
                if size >= RUN_SEGMENTS:
                    yield from run(*map(np.concatenate, zip(*held)), number)
                    held, size, number = [], 0, number + 1
        if held:
            yield from run(*map(np.concatenate, zip(*held)), number)

    return sort


def _packed(rows: np.ndarray) -> dict[str, bytes]:
    return {name: np.ascontiguousarray(rows[name].astype(kind)).tobytes() for name, kind in _PACKED}


def _unpacked(part: pa.Table) -> np.ndarray:
    rows = np.empty(sum(map(len, part.column("doc").to_pylist())) // 8, _PACKED)
    for name, kind in _PACKED:
        rows[name] = np.frombuffer(b"".join(part.column(name).to_pylist()), kind)
    return rows


class Keys:
    """The keys of one run, each cut out of the bytes of all runs when it is asked for."""

    def __init__(self, data: bytes, start: int, count: int):
        self.data, self.start, self.count = data, start, count

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, at: int) -> bytes:
        begin = (self.start + at) * KEY
        return self.data[begin:begin + KEY]


def decoded_runs(lcps: list[bytes], tails: list[bytes]) -> list[tuple[Keys, bytes]]:
    """Keys of front-coded runs, and the bytes that each shares with the key before."""
    shared = np.frombuffer(b"".join(lcps), np.uint8)
    held = np.frombuffer(b"".join(tails), np.uint8)
    begin = np.cumsum(KEY - shared.astype(np.int64)) - KEY
    keys, rows = np.empty((len(shared), KEY), np.uint8), np.arange(len(shared), dtype=np.int32)
    for column in range(KEY):
        # A byte comes from the last key whose tail reaches back to it; a run's first key is whole.
        last = np.maximum.accumulate(np.where(shared <= column, rows, 0))
        keys[:, column] = held[begin[last] + column]
    data, starts = keys.tobytes(), np.cumsum([0, *map(len, lcps)]).tolist()
    return [(Keys(data, start, len(front)), front) for start, front in zip(starts, lcps)]


def merge_runs(runs: list[tuple[Sequence[bytes], bytes]]) -> tuple[array, array, list[int]]:
    """Merge sorted runs of (keys, bytes shared with the key before) with a loser tree.

    Returns for each key in order its run, its place there, and how many bytes it
    shares with the key before. ``shared[run]`` tells how far a head agrees with
    the last key put out: of two heads the one that agrees further is smaller, and
    only heads that agree equally far are compared, from that byte on.
    """
    count = len(runs)
    place, shared = [0] * count, [0] * count
    head = [keys[0] for keys, _ in runs]
    out_run, out_place, out_shared = array("i"), array("i"), []

    def play(a: int, b: int) -> tuple[int, int]:
        """The smaller head's run, then the larger's."""
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        if known < 0:
            return a, b
        x, y = head[a][known:], head[b][known:]
        if x > y:
            a, b = b, a
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        shared[b] = KEY - (differ.bit_length() + 7) // 8
        return a, b

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if count > 1 else 0
    while shared[winner] >= 0:
        at = place[winner]
        out_run.append(winner)
        out_place.append(at)
        out_shared.append(shared[winner])
        keys, front = runs[winner]
        place[winner] = at = at + 1
        if at < len(keys):
            head[winner], shared[winner] = keys[at], front[at]
        else:
            shared[winner] = -1
        node = (winner + count) >> 1
        while node:
            rival = losers[node]
            if shared[winner] <= shared[rival]:
                winner, losers[node] = play(winner, rival)
            node >>= 1
    return out_run, out_place, out_shared


def _merged(part: pa.Table, splitters: list[bytes]) -> pa.Table:
    coded = np.array([len(x) > 0 for x in part.column("lcps").to_pylist()])
    done, part = _unpacked(part.filter(pa.array(~coded))), part.filter(pa.array(coded))
    rows, compare, anchors = np.empty(0, _PACKED), np.empty(0, bool), np.empty(0, np.int64)
    if len(part):
        lcps = part.column("lcps").to_pylist()
        runs = decoded_runs(lcps, [zstandard.decompress(tails) for tails in part.column("tails").to_pylist()])
        run, place, shared = merge_runs(runs)
        run, place, shared = np.array(run), np.array(place), np.array(shared, np.uint8)
        starts = np.cumsum([0] + [len(front) for front in lcps])
        rows = _unpacked(part)[starts[run] + place]
        shared[0] = 0
        order = np.lexsort((rows["lo"], rows["doc"], np.cumsum(shared < KEY)))
        rows = rows[order]  # equal keys are neighbours, so only the order among them changes
        first, anchor = shared < KEY, np.cumsum(shared < ANCHOR)
        # Segments at the range's ends may have relatives with the same anchor in the next range.
        at = part.column("range")[0].as_py()
        edge = np.zeros(anchor[-1] + 1, bool)
        for limit in splitters[max(0, at - 1):at + 1]:
            for index in (0, -1):
                edge[anchor[index]] |= runs[run[index]][0][place[index]][:ANCHOR] == limit[:ANCHOR]
        related = edge[anchor[first]]
        for side in ("left", "right"):
            context = rows[side][first].astype(np.uint64)
            _, which, many = np.unique(_mixed(anchor[first].astype(np.uint64) * _ODD ^ context), return_inverse=True, return_counts=True)
            related |= (context > 0) & (many[which] > 1)
        compare = np.zeros(len(rows), bool)
        compare[np.flatnonzero(first)[related]] = True
        heads, named = np.flatnonzero(shared < ANCHOR), np.unique(anchor[compare]) - 1
        names = np.zeros(len(heads), np.int64)
        names[named] = [hash_of_anchor(runs[run[i]][0][place[i]]) for i in heads[named]]
        keep = compare | ~first
        rows, compare, anchors = rows[keep], compare[keep], names[anchor - 1][keep]
    blank = np.concatenate([np.ones(len(done), bool), ~compare])
    rows, anchors = np.concatenate([done, rows]), np.concatenate([np.zeros(len(done), np.int64), anchors])
    return pa.table({name: pa.array(rows[name].astype(np.int64)) for name in ("doc", "lo", "span")}
                    | {"anchor": pa.array(anchors, mask=blank)})


def hash_of_anchor(key: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(key[:ANCHOR], digest_size=8).digest(), signed=True)


def _shared_windows(texts: DataFrame, segments_: DataFrame, length: int) -> DataFrame:
    """Windows of the given segments that also start earlier, as segments of one window or more."""
    many = segments_.groupBy("anchor").count().where(F.col("count") > COMPARED_TOGETHER).select("anchor", F.lit(True).alias("many"))
    wanted = (segments_.join(many, "anchor", "left").groupBy("doc")
              .agg(F.collect_list(F.struct("anchor", "lo", "span", F.coalesce("many", F.lit(False)).alias("many"))).alias("parts")))
    held = texts.join(wanted.hint("merge"), _doc(F.col("id")) == F.col("doc")).select("doc", "text", "parts")
    pieces = written(held.mapInArrow(_pieces(length), "anchor long, doc long, lo long, span long, many boolean, piece binary"), "segment-texts")

    def compare(group: pa.Table) -> pa.Table:
        hashes = [_hashes_of_windows(piece.as_py(), length) for piece in group.column("piece")]
        sizes = [len(a) for a, _ in hashes]
        a, b = (np.concatenate(side) for side in zip(*hashes))
        doc = np.repeat(group.column("doc").to_numpy(), sizes)
        lo = np.repeat(group.column("lo").to_numpy(), sizes) + np.concatenate([np.arange(n) for n in sizes])
        order = np.lexsort((lo, doc, b, a))
        again = order[1:][(a[order][1:] == a[order][:-1]) & (b[order][1:] == b[order][:-1])]
        return pa.table({"doc": doc[again], "lo": lo[again], "span": np.zeros(len(again), np.int64)})

    schema = "doc long, lo long, span long"
    together = pieces.where("NOT many").select("anchor", "doc", "lo", "piece").groupBy("anchor").applyInArrow(compare, schema)
    return together.unionByName(_windows_across_tasks(pieces.where("many"), length))


def _windows_across_tasks(pieces: DataFrame, length: int) -> DataFrame:
    windows = (pieces.select("doc", "lo", "piece").mapInArrow(_window_hashes(length), "a long, b long, doc long, lo long")
               .withColumn("place", (F.col("doc").cast("decimal(20,0)") * F.lit(1 << 40).cast("decimal(13,0)") + F.col("lo")).cast("decimal(38,0)")))
    firsts = written(windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last"))
                     .where("first < last").select("a", "b", "first"), "first-windows")
    return windows.join(firsts, ["a", "b"]).where("place > first").select("doc", "lo", F.lit(0).cast("long").alias("span"))


def _pieces(length: int):
    """The bytes of each wanted segment."""
    def cut(batches):
        for batch in batches:
            rows = []
            for doc, text, parts in zip(*batch.columns):
                data = text.as_py().encode()
                rows += [(p["anchor"], doc.as_py(), p["lo"], p["span"], p["many"], data[p["lo"]:p["lo"] + p["span"] + length])
                         for p in parts.as_py()]
            kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 ["anchor", "doc", "lo", "span", "many", "piece"])

    return cut


def _hashes_of_windows(piece: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window of a segment."""
    found = anchor_hashes(np.frombuffer(piece, np.uint8))
    at = np.arange(len(piece) - length + 1)
    size = np.full(len(at), length)
    return _covering(found, at, size, length), _mixed(_covering(found * _ODD, at, size, length))


def _window_hashes(length: int):
    def hashes(batches):
        for batch in batches:
            for doc, lo, piece in zip(*batch.columns):
                a, b = _hashes_of_windows(piece.as_py(), length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), doc.as_py())),
                     pa.array(np.arange(len(a)) + lo.as_py())], ["a", "b", "doc", "lo"])

    return hashes


def _cut(length: int):
    def cut(batches):
        for batch in batches:
            out = []
            for doc, text, los, spans in zip(*batch.columns):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if los.is_valid:
                    lo, span = los.values.to_numpy(), spans.values.to_numpy()
                    np.add.at(edges, lo, 1)
                    np.add.at(edges, lo + span + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans_cut = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc.as_py(), len(data), int(gone.sum()), spans_cut, data[~gone].tobytes()))
            if out:
                columns = zip(*out)
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut
