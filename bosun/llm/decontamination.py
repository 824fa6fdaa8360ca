"""Benchmark items in documents, found also when some of their words were changed.

A random walk reads a word sequence: at each step it puts out the current word,
and a random bit of that word says whether it moves on. Two sequences a few
edits apart soon walk in step again, so their edit distance shows as a small
Hamming distance between outputs of one length. Sampling a few places of the
output then gives a hash that near copies share with a fair chance. Repeating
this with other walks and from several starts within an item lifts the chance
that a leak is seen at least once. Short items leave no room for several starts;
they are cut into one piece more than they may have edits, so that some piece
stands in the text unchanged, and each piece is looked up. Every hit is verified
by its exact edit distance, so nothing else is reported.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.llm.words import Memory

# Walks over each window, and output places sampled from each.
WALKS = 8
SAMPLED = 3
# Window sizes in words; an item is read through the largest that it fills.
WINDOWS = (4, 8, 16, 32)
# Items of up to so many words are looked up by their pieces.
SHORT_ITEM = 7
# Share of an item's words that may be inserted, deleted or replaced.
MAX_EDITS = 0.2
# Items searched in one pass over the documents; more take more passes.
ITEMS_PER_PASS = 20_000
_WORDS_AT_ONCE = 1 << 20
_MARKS = ".,;:!?\"'()[]*#&%$-"
_ODD = np.uint64(0x9E3779B97F4A7C15)
_63, _48, _31 = np.uint64(63), np.uint64(48), np.uint64(31)


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", max_edits: float = MAX_EDITS) -> DataFrame:
    """One row per document and item that it holds within ``max_edits``.

    Columns: both ids, ``first_word`` (of the best match, from 0), ``n_words`` of
    the item and ``edits``. Case and marks around words don't count. Items of
    fewer than five words must stand in the text unchanged at the usual
    ``max_edits``. NULL and empty texts match nothing. Rows with equal or NULL ids
    are reported each on its own.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    items = benchmark.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    types = [frame.schema[name].dataType.simpleString() for frame, name in ((docs, id_column), (benchmark, item_column))]
    schema = f"{id_column} {types[0]}, {item_column} {types[1]}, first_word long, n_words long, edits long"
    passes = 1 + items.count() // ITEMS_PER_PASS
    found = None
    for at in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == at).collect()
        leaks = texts.mapInArrow(_finder([(r["item"], r["text"]) for r in part], max_edits, schema), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def _finder(items: list[tuple], max_edits: float, schema: str):
    names = [column.split()[0] for column in schema.split(", ")]

    def find(batches):
        search = ItemSearch(items, max_edits)
        for batch in batches:
            docs, rows, held = [], [], 0
            item_type = pa.array([i for i, _ in items]).type
            for doc, text in zip(batch.column("id"), batch.column("text")):
                docs.append((doc, search.words(text.as_py())))
                held += len(docs[-1][1])
                if held >= _WORDS_AT_ONCE:
                    rows += search.leaks(docs)
                    docs, held = [], 0
            rows += search.leaks(docs)
            if rows:
                ids, found, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.as_py() for i in ids], batch.column("id").type), pa.array(found, item_type),
                     *[pa.array(n, pa.int64()) for n in numbers]], names)

    return find


class ItemSearch:
    """The items' hashes, and the search for them in many documents at once."""

    def __init__(self, items: list[tuple], max_edits: float, seed: int = 11):
        self.memory = Memory(lambda word: xxhash.xxh3_64_intdigest(word.strip(_MARKS)) | 1)
        self.max_edits = max_edits
        random = np.random.default_rng(seed)
        self.walks = [random.integers(1, 2 ** 63, 2 * WINDOWS[-1], dtype=np.uint64) | np.uint64(1) for _ in range(WALKS)]
        self.places = [[np.sort(random.choice(np.arange(2, 3 * size // 2), min(SAMPLED, 3 * size // 2 - 2), replace=False))
                        for size in WINDOWS] for _ in range(WALKS)]
        self.items = [(name, self.words(text)) for name, text in items]
        starts = []
        self.pieces: dict[int, dict] = defaultdict(lambda: defaultdict(list))
        for item, (_, words) in enumerate(self.items):
            if len(words) <= SHORT_ITEM:
                self._add_pieces(item, words)
                continue
            for start in range(len(words) // 2 + 1):
                fits = [at for at, size in enumerate(WINDOWS) if size <= len(words) - start]
                if fits:
                    starts.append((item, start, fits[-1]))
        text, begins = self._joined([words for _, words in self.items])
        at = np.array([begins[item] + start for item, start, _ in starts], np.int64)
        self.pairs = np.unique(self._pairs(text)[at]) if starts else np.zeros(0, np.uint64)
        self.likely = np.zeros(1 << 16, bool)
        self.likely[self.pairs >> _48] = True
        self.known: dict[tuple, dict] = defaultdict(lambda: defaultdict(list))
        for walk in range(WALKS):
            for size, keys in enumerate(self._keys(text, at, walk)):
                for (item, start, fit), key in zip(starts, keys.tolist()):
                    if fit == size:
                        self.known[walk, size][key].append((item, start))
        self.sorted = {where: np.sort(np.array(list(keys), np.uint64)) for where, keys in self.known.items()}

    def _add_pieces(self, item: int, words: np.ndarray):
        start = 0
        for piece in np.array_split(words, 1 + int(self.max_edits * len(words))):
            if len(piece):
                self.pieces[len(piece)][int(_runs(piece, len(piece))[0])].append((item, start))
            start += len(piece)

    def words(self, text: str) -> np.ndarray:
        found = text.lower().split()
        return np.fromiter(map(self.memory.__getitem__, found), np.uint64, len(found))

    def leaks(self, docs: list[tuple]) -> list[tuple]:
        """(document, item, first word, words, edits) of the best match of each item in each document."""
        if not docs or not self.items:
            return []
        text, begins = self._joined([words for _, words in docs])
        pairs = self._pairs(text)
        at = np.flatnonzero(self.likely[pairs >> _48])
        at = at[_among(pairs[at], self.pairs)]
        near: dict[tuple, set] = defaultdict(set)
        for walk in range(WALKS):
            for size, keys in enumerate(self._keys(text, at, walk)):
                for hit in np.flatnonzero(_among(keys, self.sorted.get((walk, size), keys[:0]))):
                    doc = int(np.searchsorted(begins, at[hit], side="right")) - 1
                    for item, start in self.known[walk, size][int(keys[hit])]:
                        near[doc, item].add(int(at[hit] - begins[doc]) - start)
        for length, known in self.pieces.items():
            keys = _runs(text, length)
            for hit in np.flatnonzero(_among(keys, np.sort(np.array(list(known), np.uint64)))):
                doc = int(np.searchsorted(begins, hit, side="right")) - 1
                for item, start in known[int(keys[hit])]:
                    near[doc, item].add(int(hit - begins[doc]) - start)
        found = []
        for (doc, item), guesses in near.items():
            name, wanted = self.items[item]
            best = min(self._match(wanted, docs[doc][1], guesses), default=None)
            if best and best[0] <= self.max_edits * len(wanted):
                found.append((docs[doc][0], name, best[1], len(wanted), best[0]))
        return found

    def _match(self, wanted: np.ndarray, words: np.ndarray, guesses: set):
        """(edits, first word) around each guessed start; guesses in one stretch are tried once."""
        slack, last = 1 + int(2 * self.max_edits * len(wanted)), None
        for guess in sorted(guesses):
            if last is None or guess > last + slack // 2:
                low = max(0, guess - slack)
                edits, first = edit_distance_within(wanted, words[low:guess + len(wanted) + slack])
                last = guess
                yield edits, low + first

    @staticmethod
    def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All words in a row, a zero after each text, and where each text begins."""
        ends = np.cumsum([len(t) + 1 for t in texts])
        stop = np.zeros(1, np.uint64)
        return np.concatenate([part for t in texts for part in (t, stop)] + [stop]), np.concatenate([[0], ends])[:-1]

    @staticmethod
    def _pairs(text: np.ndarray) -> np.ndarray:
        mixed = (text[:-1] * _ODD ^ text[1:]) * _ODD
        return (mixed ^ mixed >> _31) * _ODD

    def _keys(self, text: np.ndarray, at: np.ndarray, walk: int):
        """For each window size the hash of the sampled outputs of one walk from every place ``at``."""
        places, here = self.places[walk], at.copy()
        keys = [self._pairs(text)[at] if len(at) else np.zeros(0, np.uint64) for _ in WINDOWS]
        for step in range(max(p[-1] for p in places) + 1):
            word = text[here]
            for size, sampled in enumerate(places):
                if step in sampled:
                    keys[size] = (keys[size] ^ word) * _ODD
                    keys[size] ^= keys[size] >> _31
            here += ((word * self.walks[walk][step]) >> _63).astype(np.int64)  # a zero ends the text and stays
        return keys


def _runs(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` words."""
    count = max(0, len(text) - length + 1)
    keys = np.zeros(count, np.uint64)
    for at in range(length):
        keys = (keys ^ text[at:at + count]) * _ODD
        keys ^= keys >> _31
    return keys


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def edit_distance_within(wanted: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Fewest edits that turn ``wanted`` into some stretch of ``words``, and where that stretch begins."""
    ends = _edit_row(wanted, words)
    end = int(ends.argmin())
    back = _edit_row(wanted[::-1], words[:end][::-1], fixed=True)
    return int(ends[end]), end - int(back.argmin())


def _edit_row(wanted: np.ndarray, words: np.ndarray, fixed: bool = False) -> np.ndarray:
    """Edits against the stretch that ends at each place; with ``fixed`` it begins at the first word."""
    steps = np.arange(len(words) + 1)
    row = steps.copy() if fixed else np.zeros(len(words) + 1, np.int64)
    for word in wanted:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (words != word))
        row = np.minimum.accumulate(new - steps) + steps
    return row
