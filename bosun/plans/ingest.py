"""Parameterised queries over loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.sources.tables import ERP_TABLES, RetailTables

# Orders and sales per status in one channel; the channel is a bound parameter.
ORDERS_BY_STATUS_SQL = """
SELECT status, count(*) AS orders, sum(total) AS sales
FROM shop_orders WHERE channel = :channel GROUP BY status"""


def query_tables(spark: SparkSession, folder: str, sql: str, params: dict | None = None) -> DataFrame:
    """Run a caller's SQL, with named parameters bound safely, over the tables of ``folder``.

    Each table is registered as a temporary view under its own name; values in
    ``params`` are bound as literals (``:name`` markers), never spliced into the text.
    """
    t = RetailTables(spark, folder)
    for name in ERP_TABLES:
        t.table(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=params or {})


def query_loaded_tables(spark: SparkSession, folder: str) -> DataFrame:
    return query_tables(spark, folder, ORDERS_BY_STATUS_SQL, {"channel": "pos"})
