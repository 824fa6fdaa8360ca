"""Cosine similarity against a dense brute-force computation, with hand-made pairs."""

import itertools
import math

import pytest


def pairs_frame(spark, buyers):
    rows = [(c, p) for p, cs in buyers.items() for c in cs]
    return spark.createDataFrame(rows, "customer_id bigint, product string").distinct()


def dense_top(buyers, anchor, k):
    def cos(a, b):
        return len(buyers[a] & buyers[b]) / math.sqrt(len(buyers[a]) * len(buyers[b]))
    def key(a, b):
        return len(buyers[a] & buyers[b]) ** 2 / (len(buyers[a]) * len(buyers[b]))
    scored = [(key(anchor, p), p, cos(anchor, p)) for p in buyers if p != anchor]
    scored.sort(key=lambda x: (-x[0], x[1]))
    return [(p, s) for _, p, s in scored[:k]]


def test_sliced_groups_give_every_pair_once(spark):
    from bosun.operators.pairs import group_pairs
    rows = [(1, f"p{i:03d}") for i in range(50)] + [(2, "p001"), (2, "p002")]
    df = spark.createDataFrame(rows, "customer_id bigint, product string")
    got = sorted((r["customer_id"], r["a"], r["b"]) for r in group_pairs(df, ["customer_id"], "product", chunk=7).collect())
    want = sorted([(1, f"p{i:03d}", f"p{j:03d}") for i in range(50) for j in range(i + 1, 50)] + [(2, "p001", "p002")])
    assert got == want
