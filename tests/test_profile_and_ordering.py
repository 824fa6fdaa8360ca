"""Exact percentiles, distributed positions, repeat and integrity profiles."""

import pytest

from bosun.operators import profile


def test_percentiles_of_nothing_are_null(spark):
    row = profile.distribution_summary(spark.createDataFrame([(None,)], "total double")).first()
    assert all(v is None for v in row)


def test_repeat_profile_counts_null_rows_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, "y")], "id bigint, v string")
    row = profile.repeat_profile("t", df).first()
    assert (row["rows"], row["distinct_rows"], row["distinct_keys"]) == (4, 3, 2)


def test_link_integrity(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,), (1,)], "id bigint")
    row = profile.link_integrity("c.k", child, "k", parent).first()
    assert (row["rows"], row["null_keys"], row["orphans"]) == (4, 1, 1)


def test_null_counts_one_row_per_column(spark):
    df = spark.createDataFrame([(1, None, ""), (None, None, "a")], "a bigint, b string, c string")
    assert {r["column"]: r["nulls"] for r in profile.null_counts(df).collect()} == {"a": 1, "b": 2, "c": 0}
