"""Updates of a stored monthly table (all rows are made up for the tests)."""

import datetime as dt
from uuid import uuid4

import pytest

from bosun.sources.monthly import update_monthly_table

SCHEMA = "item_id long, date date, a int, b int"


def rows(spark, items):
    return spark.createDataFrame([(i, d and dt.date.fromisoformat(d), a, b) for i, d, a, b in items], SCHEMA)


@pytest.fixture
def stored(spark, tmp_folder):
    name = f"monthly_{uuid4().hex}"

    def update(items):
        changes = update_monthly_table(rows(spark, items), name, tmp_folder).collect()
        table = spark.table(name)
        assert sorted(map(str, table.collect())) == sorted(map(str, rows(spark, items).collect()))
        return {str(r.month)[:7]: (r.inserted, r.updated, r.unchanged) for r in changes}, set(table.inputFiles())

    return update


FIRST = [(1, "2024-01-05", 1, None), (2, "2024-01-09", 1, 1), (3, "2024-02-01", 1, 1), (4, "2024-03-01", 1, 1), (5, None, 1, 1)]


def test_only_changed_months_are_written(stored):
    changes, files = stored(FIRST)
    assert changes == {"2024-01": (2, 0, 0), "2024-02": (1, 0, 0), "2024-03": (1, 0, 0), "None": (1, 0, 0)}
    again, same_files = stored(FIRST)
    assert again == {"2024-01": (0, 0, 2), "2024-02": (0, 0, 1), "2024-03": (0, 0, 1), "None": (0, 0, 1)} and same_files == files
    # A value that moves to the next column is a change, and so is a new row.
    changes, newer = stored([(1, "2024-01-05", None, 1), *FIRST[1:], (6, "2024-04-01", 1, 1)])
    assert changes == {"2024-01": (0, 1, 1), "2024-02": (0, 0, 1), "2024-03": (0, 0, 1), "2024-04": (1, 0, 0), "None": (0, 0, 1)}
    assert {f for f in files if "2024-01" not in f} <= newer and not {f for f in files if "2024-01" in f} & newer


def test_rows_move_between_months_and_leave(stored):
    stored(FIRST)
    changes, files = stored([(1, "2024-02-05", 1, None), *FIRST[1:3]])
    assert changes == {"2024-01": (0, 0, 1), "2024-02": (0, 1, 1)}
    assert not [f for f in files if "2024-03" in f or "none" in f]
    assert stored([]) [0] == {}
    assert stored(FIRST[:1])[0] == {"2024-01": (1, 0, 0)}


def test_an_update_computes_the_new_rows_once(spark, tmp_folder):
    computed = spark.sparkContext.accumulator(0)
    made = rows(spark, FIRST).rdd.map(lambda row: (computed.add(1), row)[1])
    update_monthly_table(spark.createDataFrame(made, SCHEMA), f"monthly_{uuid4().hex}", tmp_folder)
    assert computed.value == len(FIRST)
