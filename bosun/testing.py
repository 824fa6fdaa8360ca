"""Helpers to check a job against reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime, time
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from bosun.sources.tables import ERP_TABLES, RETURN_TABLES


def duckdb_result(sql: str, folder: str, tables=(*ERP_TABLES, *RETURN_TABLES)) -> pd.DataFrame:
    """Run ``sql`` in a private DuckDB connection with each table registered as a view."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, Decimal):
        return round(float(value), digits)
    if hasattr(value, "isoformat"):
        if isinstance(value, pd.Timestamp):
            value = value.to_pydatetime()
        if isinstance(value, datetime) and value.time() == time(0):
            value = value.date()
        return value.isoformat()
    if isinstance(value, (bool,)):
        return value
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalized_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def pandas_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pd.notna(pdf), None)
    return [tuple(r) for r in pdf.itertuples(index=False, name=None)]


def compare(df: DataFrame, sql: str, folder: str, digits: int = 6) -> tuple[bool, str]:
    """Compare a job's rows with the reference SQL's as multisets, floats to ``digits`` places."""
    expected = duckdb_result(sql, folder)
    if list(expected.columns) != df.columns:
        return False, f"columns differ: {df.columns} vs {list(expected.columns)}"
    got = normalized_rows(spark_rows(df), digits)
    want = normalized_rows(pandas_rows(expected), digits)
    if got == want:
        return True, f"{len(got)} rows match"
    diff_got, diff_want = Counter(got), Counter(want)
    extra = list((diff_got - diff_want).elements())[:3]
    missing = list((diff_want - diff_got).elements())[:3]
    return False, f"{len(got)} vs {len(want)} rows; unexpected {extra}; missing {missing}"
