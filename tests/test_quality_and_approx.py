"""Quarantine reasons, attribute conformance, approximate answers, refresh reruns and bound queries."""

import math
import os
import random

import pytest

from bosun.operators import approx, quality
from tests import builders as b


def test_quarantine_reasons_cover_every_line(spark):
    orders = b.orders(spark, [(1, 1, "pos", "paid", 10, "2024-01-01 00:00:00")])
    variants = b.variants(spark, [(100, 1, 5)])
    lines = b.lines(spark, [(1, 1, 100, 1, 10, 10), (2, 9, 100, 1, 10, 10), (3, 1, 999, 0, None, 0),
                            (3, 1, 999, 0, None, 0), (4, 1, 100, -1, 10, -10)])
    failures = quality.line_failures(lines, orders, variants)
    clean, quarantined = quality.split_lines(failures, lines.columns)
    assert [r["id"] for r in clean.collect()] == [1]
    got = sorted((r["id"], r["reason"]) for r in quarantined.collect())
    assert got == [(2, "unknown_order"), (3, "missing_price"), (3, "nonpositive_quantity"),
                   (3, "unknown_variant"), (4, "nonpositive_quantity")]


def test_attribute_conformance(spark):
    attributes = spark.createDataFrame([(1, "length", "number"), (2, "waterproof", "boolean"),
                                        (3, "color", "text")], "id bigint, name string, data_type string")
    values = spark.createDataFrame(
        # made-up attribute values, including junk entries
        [(1, 1, "12.5"), (1, 1, "4..2"), (1, 1, None), (2, 2, "True"), (2, 2, "ture"), (3, 3, " "),
         (3, 3, "red"), (4, 9, "orphan")], "product_variant_id bigint, attribute_id int, value string")
    rows = {r["attribute"]: tuple(r)[1:] for r in quality.attribute_value_conformance(values, attributes).collect()}
    assert rows == {"length": ("number", 3, 1, 1, 1), "waterproof": ("boolean", 2, 0, 1, 1),
                    "color": ("text", 2, 1, 1, 0)}


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(7)
    values = [float(rnd.randint(0, 10_000)) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "total double")
    row = approx.approx_quantiles(df).first()
    ordered = sorted(values)
    n = len(ordered)
    for f, got in zip((0.25, 0.5, 0.75, 0.99), row):
        lo = ordered[max(0, math.floor((f - 0.01) * n))]
        hi = ordered[min(n - 1, math.ceil((f + 0.01) * n))]
        assert got in values and lo <= got <= hi


def test_distinct_buyers_exact_when_small(spark):
    rows = [(c, "small") for c in range(100)] * 3 + [(c, "big") for c in range(60_000)]
    sales = spark.createDataFrame(rows, "customer_id bigint, product string")
    got = {r["product"]: r["buyers"] for r in approx.approx_distinct_buyers(sales).collect()}
    assert got["small"] == 100 and abs(got["big"] - 60_000) <= 0.05 * 60_000
