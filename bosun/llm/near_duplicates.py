"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

Documents are the rows and n-grams the columns of a sparse incidence matrix;
the matrix times its transpose counts the n-grams that two documents share. The
product is taken in blocks, so that only rows that can reach the threshold meet.

The n-grams of every set are put in one order: first those that few documents hold,
by their hashes, then the common ones, the most frequent last. A set of a
n-grams that reaches similarity t shares at least t*a of them with the other set,
so the first n-gram that the two share is among the first a - t*a + 1 of each, and
only these few are compared across the corpus. A sample of the documents tells which
n-grams are common; any order gives the same links, a good one fewer comparisons. Documents that share one of them
are compared by sketches next: one bit for each of many classes of n-grams says whether the
document holds an odd number of them, so two sets differ in at least as many
n-grams as their sketches differ in bits. Pairs that differ too much for their
sizes go no further. The others form families; within a family the product is
accumulated and pairs below the overlap that their sizes demand are dropped. No
link is lost, and a passage that many unrelated documents hold brings none of
them into one family.

Equal sets are one row from the start, so a text copied a million times costs as
much as one.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.operators.components import components
from bosun.sources.storage import written
from bosun.llm.words import Memory

# Documents that one task multiplies with one another.
BLOCK_ROWS = 1024
# One row in so many speaks for its block when blocks of one family are compared.
PICKED = 16
# Least length of a document's sketch, in 64-bit integers; it doubles until there are as many bits as n-grams.
SKETCH_LONGS = 4
# Sketches up to this length are compared without a loop.
SHORT_SKETCH = 16
# Holders of one part that are compared with all others in one go.
SLICE_ROWS = 2048
# Common n-grams are looked for in one text of SAMPLED, or in more to have COUNTED_TEXTS; smaller tables need none.
COUNTED_TEXTS = 10_000
SAMPLED = 16
# At most so many n-grams, the most frequent, count as common; every task holds them.
COMMON = 250_000
# A word's hash is cheap, so few are kept.
REMEMBERED_WORDS = 100_000
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_S1, _S2, _LOW = np.uint64(32), np.uint64(29), np.uint64(0xFFFFFFFF)


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Return the id, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lowered; a text of
    fewer than ``words`` words is one shorter n-gram. Two documents are linked
    when their n-grams' intersection is at least ``percent`` of the union (67 or
    more), and ``component_id`` is the smallest id reachable over links. A NULL or
    empty text has no n-grams and no links. Rows with a NULL id can link others
    but never name a component.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent must lie between 67 and 100")
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    common = _common_shingles(texts, words)
    rows = written(texts.mapInArrow(partial(_describe, words, percent, common), f"id {id_type}, n long, row long, parts array<long>, sketch array<long>"),
                   "shingle-parts")
    links = _links(texts, rows, words, percent, block_rows)

    own = rows.select("id", "n", "row")
    labels = components(links)
    named = written(own.where("row IS NOT NULL").groupBy("row").agg(F.min("id").alias("id"))
                    .join(labels, F.col("row") == F.col("node"), "left")
                    .select("row", "id", F.coalesce("component", "row").alias("component")), "row-labels")
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = written(named.join(smallest, "component").select("row", "component_id"), "row-groups")
    return (own.join(groups, "row", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))


def shingles(text: str, words: int, memory: Memory) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word n-grams."""
    found = text.encode().lower().split()
    hashes = np.fromiter(map(memory.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    out = np.zeros(len(found) - width + 1 if width else 0, np.uint64)
    for at in range(width):
        out = _mixed(out * _A + hashes[at:at + len(out)])
    return np.unique(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _S1)) * _B
    return x ^ (x >> _S2)


def _row_key(found: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the n-grams that most texts hold, and the place of each by frequency, from 1."""
    rows = texts.count()
    if rows < COUNTED_TEXTS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(min(SAMPLED, rows // COUNTED_TEXTS))) == 0).select("text").distinct()
    counts = written(sample.mapInArrow(partial(_shingle_rows, words), "shingle long").groupBy("shingle").count().where("count > 2"), "shingle-counts")
    least, held = 3, 0
    for count, n in sorted(((r[0], r[1]) for r in counts.groupBy("count").agg(F.count("*")).collect()), reverse=True):
        held += n
        if held > COMMON:
            least = count + 1
            break
    found = counts.where(F.col("count") >= least).toArrow()
    hashes, frequency = found.column("shingle").to_numpy().view(np.uint64), found.column("count").to_numpy()
    places = np.empty(len(hashes), np.int64)
    places[np.lexsort((hashes, frequency))] = np.arange(1, len(hashes) + 1)
    order = np.argsort(hashes)
    return hashes[order], places[order]


def _shingle_rows(words: int, batches):
    memory = Memory(xxhash.xxh3_64_intdigest, REMEMBERED_WORDS)
    for batch in batches:
        for text in batch.column("text"):
            yield pa.RecordBatch.from_arrays([pa.array(shingles(text.as_py(), words, memory).view(np.int64))], ["shingle"])


def _first_shingles(found: np.ndarray, percent: int, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The first n-grams of the set, one of which it shares with any other set that it can be linked with."""
    if 100 * len(found) < percent * (len(found) + 1):  # too small to be linked with any set but an equal one
        return found[:0]
    hashes, places = common
    if len(hashes):
        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
        found = found[np.argsort(np.where(hashes[at] == found, places[at], 0), kind="stable")]
    return found[:len(found) * (100 - percent) // 100 + 1]


def _sketch(found: np.ndarray) -> np.ndarray:
    """For each class of n-grams the parity of its number, as bits."""
    bits = 64 * SKETCH_LONGS
    while bits < len(found):
        bits *= 2
    return np.packbits(np.bincount((found & _LOW).astype(np.int64) % bits, minlength=bits) & 1).view(np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]).astype(np.int32)), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def _describe(words: int, percent: int, common: tuple[np.ndarray, np.ndarray], batches):
    memory = Memory(xxhash.xxh3_64_intdigest, REMEMBERED_WORDS)
    for batch in batches:
        sizes, keys, parts, sketches = [], [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py(), words, memory)
            sizes.append(len(found))
            keys.append(_row_key(found) if len(found) else None)
            parts.append(_first_shingles(found, percent, common).view(np.int64))
            sketches.append(_sketch(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
             _lists(parts), _lists(sketches)],
            ["id", "n", "row", "parts", "sketch"])


def _links(texts: DataFrame, rows: DataFrame, words: int, percent: int, block_rows: int) -> DataFrame:
    """Links (``a``, ``b``) between rows of the matrix that give its components."""
    one = written(rows.where("size(parts) > 0").groupBy("row").agg(F.min("id").alias("one")), "distinct-rows")
    # Both sides grow with the corpus, so neither is ever broadcast.
    distinct = rows.join(one.hint("merge"), (rows["row"] == one["row"]) & F.col("id").eqNullSafe(F.col("one")))
    families = _families(distinct.select(rows["row"], "n", "parts", "sketch"), percent)
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    families = written(families.join(blocks, "family"), "families")

    # Few documents have near copies. Their ids are stored first, so that Spark sees how few they are and leaves the texts in place.
    members = written(one.join(families, "row").select("one").distinct(), "family-members")
    held = texts.join(members, F.col("id").eqNullSafe(F.col("one")), "left_semi")
    sets = (held.mapInArrow(partial(_sets, words), "row long, shingles binary").join(families.hint("merge"), "row").dropDuplicates(["row"])
            .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks"))))
    sets = written(sets, "family-sets")
    links = written(_multiply(sets.withColumn("cell", F.struct("family", "block", F.lit(0).cast("long").alias("stray"))), percent),
                    "block-links")
    return _across_blocks(sets, links, percent, block_rows) if sets.where("blocks > 1").take(1) else links


def _families(distinct: DataFrame, percent: int) -> DataFrame:
    """``row`` and ``family`` of the rows that share a part with a row that their sketches allow a link with."""
    # A running window holds one row at a time; parts that one row alone holds are left out. All holders of a part meet
    # the one that has the fewest rarer n-grams: of many changed copies, it is the nearest to the others.
    meets = written(distinct.select("row", F.posexplode("parts").alias("place", "part"))
                    .selectExpr("part", "row AS a", "first(row) OVER (PARTITION BY part ORDER BY place, row) AS b").where("a != b").distinct(),
                    "shared-parts")
    met = meets.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    sketches = written(distinct.select("row", "n", "sketch").join(met.hint("merge"), "row", "left_semi").dropDuplicates(["row"]), "sketches")
    one, other = (sketches.select(F.col("row").alias(side), F.struct("n", "sketch").alias(f"{side}_set")) for side in "ab")
    # Most copies are near the first holder of some part, which spares comparing them with one another.
    near = written(meets.select("a", "b").distinct().join(one.hint("merge"), "a").join(other.hint("merge"), "b")
                   .where(_may_link("a_set", "b_set", percent)).select("a", "b"), "near-rows")
    families = components(near).withColumnsRenamed({"node": "row", "component": "family"})
    known = written(sketches.join(families, "row", "left").withColumn("family", F.coalesce("family", "row")), "sketch-families")

    holders = (meets.select("part", F.col("a").alias("row")).union(meets.select("part", "b").distinct())
               .join(known.select("row", "family").hint("merge"), "row"))
    mixed = (holders.groupBy("part").agg(F.min("family").alias("low"), F.max("family").alias("high"), F.count("*").alias("holders"))
             .where("low != high").select("part", F.ceil(F.col("holders") / SLICE_ROWS).alias("slices")))
    open_parts = written(holders.join(mixed.hint("merge"), "part").select("part", "slices", "row"), "open-parts")
    held = open_parts.join(known.hint("merge"), "row").withColumn("slice", F.pmod(F.xxhash64("row"), F.col("slices")))
    left = held.select("part", "slice", F.col("row").alias("a"), F.col("family").alias("a_family"), F.struct("n", "sketch").alias("a_set"))
    right = (held.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
             .select("part", "slice", F.col("row").alias("b"), F.col("family").alias("b_family"), F.struct("n", "sketch").alias("b_set")))
    across = written(left.join(right.hint("merge"), ["part", "slice"])
                     .where((F.col("a_family") < F.col("b_family")) & _may_link("a_set", "b_set", percent))
                     .select(F.col("a_family").alias("a"), F.col("b_family").alias("b")).distinct(), "near-families")
    wider = components(across).withColumnRenamed("component", "wider")
    linked = known.join(wider, F.col("family") == F.col("node"), "left").select("row", F.coalesce("wider", "family").alias("family"))
    several = linked.groupBy("family").count().where("count > 1").select("family")
    return linked.join(several, "family", "left_semi").select("row", "family")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets are near enough in size and differ in few enough bits of their sketches."""
    sizes, one, other = (F.col(a)["n"], F.col(b)["n"]), F.col(a)["sketch"], F.col(b)["sketch"]
    bits = [F.coalesce(F.bit_count(F.get(one, F.lit(at)).bitwiseXOR(F.get(other, F.lit(at)))), F.lit(0)) for at in range(SHORT_SKETCH)]
    longs = F.least(F.size(one), F.size(other))
    xor = lambda x, y: x.bitwiseXOR(y)
    # Sizes this near give sketches of equal length, or one twice as long, whose halves add up to the shorter form.
    folded = lambda sketch: F.when(F.size(sketch) > longs, F.zip_with(F.slice(sketch, 1, longs), F.slice(sketch, longs + 1, longs), xor)).otherwise(sketch)
    differ = F.when((F.size(one) == F.size(other)) & (longs <= SHORT_SKETCH), sum(bits[1:], bits[0])).otherwise(
        F.aggregate(F.zip_with(folded(one), folded(other), xor), F.lit(0), lambda total, x: total + F.bit_count(x)))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differ * (100 + percent) <= (sizes[0] + sizes[1]) * (100 - percent))


def _across_blocks(sets: DataFrame, links: DataFrame, percent: int, block_rows: int) -> DataFrame:
    """Add the links between blocks of one family.

    Near copies of one text mostly link to whichever of them is asked. So a few
    rows of each block are multiplied with those of other blocks, block by block
    up a tree, which joins the bulk of the family. Only rows outside that bulk
    are then multiplied with every block.
    """
    sets = sets.where("blocks > 1")
    level, picked = 1, sets
    while picked.where("blocks > 1").take(1):
        picked = written(
            picked.withColumn("pick", F.xxhash64("row", F.lit(level)))
            .where(F.pmod("pick", F.lit(PICKED)) == 0)
            .withColumn("blocks", F.ceil(F.col("blocks") / PICKED))
            .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks"))).drop("pick"), "picked-rows")
        links = links.union(_multiply(picked.withColumn("cell", F.struct("family", "block", F.lit(-level).cast("long").alias("stray"))), percent))
        level += 1
    links = written(links, "block-links")
    labels = sets.select("row", "family", "blocks").join(components(links), F.col("row") == F.col("node"), "left").select(
        "row", "family", F.coalesce("component", "row").alias("component"))
    labels = written(labels, "family-labels")
    bulk = (labels.groupBy("family", "component").count().groupBy("family")
            .agg(F.max_by("component", F.struct("count", "component")).alias("component")))
    strays = labels.join(bulk, ["family", "component"], "left_anti")
    groups = strays.groupBy("family").agg(F.ceil(F.count("*") / block_rows).alias("strays"))
    outside = (sets.join(strays.select("row"), "row").join(groups, "family")
               .withColumn("stray", F.pmod(F.xxhash64("row", F.lit(1)), F.col("strays")))
               .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    inside = sets.join(groups, "family").withColumn("stray", F.explode(F.sequence(F.lit(0).cast("long"), F.col("strays") - 1)))
    cells = outside.unionByName(inside).withColumn("cell", F.struct("family", "block", "stray")).dropDuplicates(["cell", "row"])
    return links.union(_multiply(cells, percent))


def _sets(words: int, batches):
    memory = Memory(xxhash.xxh3_64_intdigest, REMEMBERED_WORDS)
    for batch in batches:
        found = [shingles(text.as_py(), words, memory) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array([_row_key(f) for f in found], pa.int64()),
                                          pa.array([f.tobytes() for f in found], pa.binary())], ["row", "shingles"])


def _multiply(cells: DataFrame, percent: int) -> DataFrame:
    """Multiply the rows of each cell with one another and link each to its group's first row."""
    def product(block: pa.Table) -> pa.Table:
        rows = block.column("row").to_numpy()
        group = linked_groups([np.frombuffer(s.as_py(), np.uint64) for s in block.column("shingles")], percent)
        return pa.table({"a": pa.array(rows), "b": pa.array(rows[group])})

    return cells.select("cell", "row", "shingles").groupBy("cell").applyInArrow(product, "a long, b long")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of one set of its group, the same for all of them."""
    sizes = np.array([len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    holders, starts = row[order], np.searchsorted(column[order], np.arange(column.max() + 2))
    ends = np.cumsum(sizes)
    group = np.arange(len(sets))
    for at in range(len(sets)):
        columns = column[ends[at] - sizes[at]:ends[at]]
        overlap = np.bincount(np.concatenate([holders[starts[c]:starts[c + 1]] for c in columns]), minlength=len(sets))
        linked = overlap * (100 + percent) >= percent * (sizes + sizes[at])
        joined = np.unique(group[linked])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            if (group == group[0]).all():
                break
    return group
