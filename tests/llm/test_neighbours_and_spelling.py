import numpy as np
import pytest
from pyspark.sql import functions as F

from bosun.llm.hard_negatives import hard_negatives
from bosun.llm.permutation_index import footrule_gains, nearest_by_permutation
from tests.llm.helpers import  seeded

ODD_VECTORS = [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 1),
               (2004, [], 1), (None, [1.0] * 8, 1), (2005, [1.0, 2.0], 1), (2005, [1.0, 2.0], 1)]


def clustered(random, rows, width=8, groups=12):
    centres = random.normal(size=(groups, width))
    points = centres[random.integers(groups, size=rows)] + 0.4 * random.normal(size=(rows, width))
    points[rows // 2:rows // 2 + rows // 10] = points[0]  # many copies of one vector
    return points


def table(spark, points, labels):
    rows = [(i, p.tolist(), int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    return spark.createDataFrame(rows + ODD_VECTORS, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("own column"))


def negatives_by_hand(points, labels, anchors, percent):
    whole, ids, out = np.floor(256 * points).astype(np.int64), np.arange(len(points)), set()
    for anchor in anchors:
        scores = whole @ whole[anchor]
        order = [int(i) for i in np.lexsort((ids, -scores)) if i != anchor]
        for positive in [i for i in order if labels[i] == labels[anchor]][:5]:
            high = int(scores[positive])
            wanted = [i for i in order if labels[i] != labels[anchor] and percent * high <= 100 * int(scores[i]) <= 100 * high]
            out |= {(anchor, positive, rank + 1, i, high, int(scores[i])) for rank, i in enumerate(wanted[:5])}
    return out


@pytest.mark.parametrize("block_rows", [4096, 90])
def test_hard_negatives_equal_a_full_comparison(spark, block_rows):
    random = seeded(1)
    points, labels = clustered(random, 700), random.integers(0, 3, 700)
    found = hard_negatives(table(spark, points, labels), F.col("vec_id") % 40 == 0, block_rows=block_rows).collect()
    assert {tuple(r) for r in found} == negatives_by_hand(points, labels, range(0, 700, 40), 80)
    assert len(found) == len(set(found)) > 100


def test_hard_negatives_of_odd_tables(spark):
    rows = table(spark, np.zeros((0, 8)), [])
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(rows, F.lit(True)).count() == 0
    large = spark.createDataFrame([(1, [1e12], 1), (2, [1e12], 1), (3, [9e11], 2), (4, [1.0], None)], "vec_id long, embedding array<double>, label int")
    found = hard_negatives(large, F.col("vec_id") == 1).collect()
    assert [(r.positive_id, r.negative_id, r.positive_score) for r in found] == [(2, 3, 2 ** 63 - 1)]


def test_footrule_gains():
    gains = footrule_gains(np.array([[3, 1, 2]]), np.array([[3, 1, 2], [1, 3, 5], [7, 8, 9]]))
    # Places are 1 to 3, and a missing pivot counts as place 4: distances 0, 4 and 12 of at most 12.
    assert gains.tolist() == [[6, 4, 0]]


def test_permutation_index_finds_nearly_all_neighbours(spark):
    random = seeded(2)
    points = np.vstack([clustered(random, 1500), random.normal(size=(500, 8))])
    found = {}
    for r in nearest_by_permutation(table(spark, points, [0] * 2000), table(spark, points, [0] * 2000).where("vec_id % 20 = 0"), 20).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in range(0, 2000, 20):
        own, scores = sorted(found[query]), points @ points[query]
        assert [rank for rank, _, _ in own] == list(range(1, 21)) and query not in {i for _, i, _ in own}
        assert all(score == pytest.approx(scores[i]) for _, i, score in own)
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        scores[query] = -np.inf
        hits += sum(scores[i] >= np.sort(scores)[-20] - 1e-9 for _, i, _ in own)
    assert hits >= 0.9 * 2000


def test_permutation_index_of_few_and_no_vectors(spark):
    rows = table(spark, np.array([[1.0] * 8, [2.0] * 8, [0.0] * 8, [-1.0] * 8]), [0] * 4)
    found = {(r.query_id, r["rank"]): r.vec_id for r in nearest_by_permutation(rows, rows, 5).collect()}
    assert found == {(0, 1): 1, (0, 2): 3, (1, 1): 0, (1, 2): 3, (3, 1): 0, (3, 2): 1}
    assert nearest_by_permutation(rows.limit(0), rows).count() == 0


def forms_by_hand(counts):
    letters = "abcdefghijklmnopqrstuvwxyzéàß"
    near = {w: {e for i in range(len(w) + 1) for e in [w[:i] + w[i + 1:], *[w[:i] + c + w[i:] for c in letters], *[w[:i] + c + w[i + 1:] for c in letters]]
                if e != w and e in counts} for w in counts}
    form = {w: min(others, key=lambda e: (-counts[e], e)) for w, others in near.items() if others}
    form = {w: e for w, e in form.items() if counts[e] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}
