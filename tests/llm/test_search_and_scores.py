import numpy as np
import pytest
from pyspark.sql import functions as F

from bosun.llm.decontamination import edit_distance_within, find_benchmark_leaks
from bosun.llm.quality import _isotonic, fit_quality, score_quality, text_statistics
from bosun.llm.sharding import shard_records
from bosun.llm.vector_search import nearest_by_inner_product
from tests.llm.helpers import documents, odd_documents, prose, seeded


def best_by_hand(vectors, queries, k):
    whole = {i: np.floor(1024 * np.array(v, float)).astype(np.int64) for i, v in vectors}
    return {(q, rank + 1, i, -s) for q in queries
            for rank, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k])}


@pytest.mark.parametrize("block_vectors", [4096, 100])
def test_search_finds_the_exact_best(spark, block_vectors):
    random = seeded()
    centres = random.normal(size=(6, 8))
    vectors = [(i, (centres[i % 6] + 0.3 * random.normal(size=8)).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[5][1]) for i in range(80)]
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (2004, []), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    queries = [i for i, _ in vectors if i % 50 == 0]
    found = nearest_by_inner_product(table, table.where("vec_id % 50 = 0"), 10, block_vectors=block_vectors).collect()
    assert {tuple(r) for r in found} == best_by_hand(vectors, queries, 10) and len(found) == 10 * len(queries)


def test_search_of_few_large_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1e12, 1.0]), (2, [1e12, 2.0]), (3, [1.0]), (4, [5.0, 5.0])], "vec_id long, embedding array<double>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_by_inner_product(table, table).collect()}
    assert found[1, 1] == (2, 2 ** 63 - 1) and found[4, 1] == (2, 5120 * (1024 * 10 ** 12 + 2048))
    assert (3, 1) not in found and len(found) == 6
    assert nearest_by_inner_product(table.limit(0), table).count() == 0


def test_edit_distance_within():
    words = lambda text: np.array([ord(c) for c in text])
    assert edit_distance_within(words("abcdef"), words("xxabcdefyy")) == (0, 2)
    assert edit_distance_within(words("abcdef"), words("xxabXdeyy")) == (2, 2)
    assert edit_distance_within(words("abc"), words(""))[0] == 3


def test_leaks_are_found_whole_and_edited(spark):
    random = seeded(3)
    items = [(i, prose(random, int(n), 5000)) for i, n in enumerate(random.integers(12, 60, 80))]
    texts, planted = [], {}
    for item, text in items:
        words = text.split()
        for _ in range(int(0.15 * len(words)) if item % 2 else 0):
            at = int(random.integers(len(words)))
            words[at:at + int(random.integers(2))] = ["other"]
        planted[len(texts)] = item
        texts += [f"{prose(random, 80, 5000)} {' '.join(words).upper()}! {prose(random, 70, 5000)}", prose(random, 200, 5000)]
    benchmark = spark.createDataFrame(items + [(900, None), (901, ""), (None, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_leaks(documents(spark, texts), benchmark).collect()}
    assert set(found) <= set(planted.items())
    assert sum(pair in found for pair in planted.items()) >= 0.97 * len(planted)
    assert all((d, i) in found and found[d, i].edits == 0 and found[d, i].first_word == 80 for d, i in planted.items() if i % 2 == 0)


@pytest.mark.parametrize("edit", ["replace", "insert", "delete"])
def test_leaks_with_a_fifth_of_their_words_changed(spark, edit):
    random = seeded(14)
    items = [(i, prose(random, 1 + i % 40, 5000)) for i in range(400)]
    texts = []
    for _, text in items:
        words = text.split()
        for at in sorted(random.choice(len(words), len(words) // 5, replace=False).tolist(), reverse=True):
            words[at:at + (edit != "insert")] = [] if edit == "delete" else ["other"]
        texts.append(f"{prose(random, 60, 5000)} {' '.join(words)} {prose(random, 60, 5000)}")
    found = find_benchmark_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    caught = {r.doc_id for r in found if r.doc_id == r.item_id and r.edits <= r.n_words // 5}
    assert caught >= {i for i, text in items if len(text.split()) <= 7}
    assert len(caught) >= 0.97 * len(items)


def test_leaks_of_odd_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "some words that nobody else has written")], "item_id long, text string")
    assert find_benchmark_leaks(odd_documents(spark), benchmark).count() == 0
    assert find_benchmark_leaks(odd_documents(spark), benchmark.limit(0)).count() == 0
    assert find_benchmark_leaks(documents(spark, []), benchmark).count() == 0


def test_quality_is_learnt_and_calibrated(spark):
    random = seeded(5)
    good = [prose(random, int(n)) for n in random.integers(5, 200, 300)]
    bad = [" ".join(["SPAM!!"] * int(n)) + " x9 " + "$$% " * int(n) for n in random.integers(2, 100, 150)]
    stats = text_statistics(documents(spark, good + bad))
    labels = spark.range(450).select("id", (F.col("id") < 300).cast("int").alias("label")).union(spark.createDataFrame([(1, None)], "id long, label int"))
    model = fit_quality(stats, labels.where("id % 3 < 2 OR id IS NULL"), F.col("id") % 3 == 1)
    held_out = score_quality(stats.where("id % 3 = 2"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.id < 300) for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(text_statistics(odd_documents(spark)), model).collect())
    unlabelled = fit_quality(stats, labels.limit(0), F.lit(False))
    assert {r.score for r in score_quality(stats, unlabelled).collect()} == {0.5}


def test_isotonic_curve_never_falls():
    held, positive = np.array([4.0, 0, 2, 4, 4]), np.array([1.0, 0, 2, 1, 4])
    assert _isotonic(held, positive)[1].tolist() == [0.25, 0.5, 1.0]


@pytest.mark.parametrize("shards", [1, 7])
def test_shards_have_nearly_equal_bytes(spark, shards):
    random = seeded(6)
    rows = [(i, "hot" if i % 3 == 0 else f"key{i}", int(s)) for i, s in enumerate(random.integers(1, 500, 3000))]
    rows += [(None, None, None), (3001, "key", None)]
    placed = shard_records(spark.createDataFrame(rows, "doc_id long, key string, size long").withColumn("slot", F.lit("old")), "key", "size", shards)
    by_shard = {}
    for r in placed.collect():
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(shards)) and sum(map(len, by_shard.values())) == len(rows)
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    sizes = [sum(r["size"] or 0 for r in part) for part in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1000


def test_many_large_records_are_placed_without_gaps(spark):
    random = seeded(12)
    sizes = [int(s) for s in random.integers(1, 100, 4000)] + [int(s) for s in random.integers(5_000, 40_000, 150)]
    rows = [(i, f"key{random.integers(3000)}", s) for i, s in enumerate(sizes)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        placed = shard_records(spark.createDataFrame(rows, "doc_id long, key string, size long"), "key", "size", 7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    by_shard = {}
    for r in placed:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(r.doc_id for r in placed) == list(range(len(rows))) and sorted(by_shard) == list(range(7))
    assert all(sorted(r.slot for r in part) == list(range(len(part))) for part in by_shard.values())
    held = [sum(r["size"] for r in part) for part in by_shard.values()]
    assert max(held) - min(held) <= 2 * max(sizes)


def test_sharding_an_empty_table(spark):
    assert shard_records(spark.createDataFrame([], "doc_id long, key string, size long"), "key", "size", 3).count() == 0
