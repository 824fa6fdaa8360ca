"""Profiling jobs over the loaded tables as they are (repeats and versions included)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import profile
from bosun.sources.tables import ERP_TABLES, RetailTables


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_overview(RetailTables(spark, folder).shop_orders)


def column_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_count(spark, RetailTables(spark, folder).all_tables())


def distribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distribution_summary(RetailTables(spark, folder).shop_orders)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(RetailTables(spark, folder).shop_orders)


def nulls_by_group(spark: SparkSession, folder: str) -> DataFrame:
    return profile.nulls_by_group(RetailTables(spark, folder).shop_orders)


def value_shares(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_shares(RetailTables(spark, folder).shop_orders)


def conditional_mean(spark: SparkSession, folder: str) -> DataFrame:
    return profile.conditional_mean(RetailTables(spark, folder).shop_orders)


def counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return profile.counts_by_year(RetailTables(spark, folder).shop_orders)


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.referential_integrity_report(RetailTables(spark, folder).all_tables())


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_rows_report(RetailTables(spark, folder).all_tables())


# Reference SQL (DuckDB dialect) for the tests.
TABLE_OVERVIEW_SQL = """
SELECT count(*) AS rows, min(created_at) AS first_time, max(created_at) AS last_time,
       min(total) AS min_total, max(total) AS max_total,
       CAST(sum(total) AS DOUBLE) / count(total) AS mean_total
FROM shop_orders"""

COLUMN_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", CAST(count(*) AS INTEGER) AS columns "
    f"FROM (DESCRIBE SELECT * FROM {name})" for name in ERP_TABLES)

DISTRIBUTION_SUMMARY_SQL = """
WITH v AS (SELECT CAST(total AS DOUBLE) AS x FROM shop_orders WHERE total IS NOT NULL)
SELECT min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.99) AS p99, max(x) AS max,
       avg(x) AS mean, stddev_samp(x) AS stddev,
       CASE WHEN avg(x) = 0 THEN NULL ELSE stddev_samp(x) / avg(x) END AS cv
FROM v"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM shop_orders"
    for c in ("id", "order_number", "channel", "customer_id", "salesperson_id", "location_id",
              "status", "subtotal", "discount_amount", "total", "placed_at", "created_at",
              "updated_at"))

NULLS_BY_GROUP_SQL = """
SELECT channel, count(*) AS rows, count(*) FILTER (WHERE salesperson_id IS NULL) AS null_salesperson,
       CAST(row_number() OVER (ORDER BY count(*) DESC, channel ASC NULLS LAST) AS INTEGER) AS position
FROM shop_orders GROUP BY channel"""

VALUE_SHARES_SQL = """
SELECT status, count(*) AS orders,
       CAST(floor((count(*) * 2000 + sum(count(*)) OVER ()) / (2 * sum(count(*)) OVER ())) / 10.0 AS DOUBLE)
         AS percent,
       CAST(row_number() OVER (ORDER BY count(*) DESC, status ASC NULLS LAST) AS INTEGER) AS position
FROM shop_orders GROUP BY status"""

CONDITIONAL_MEAN_SQL = """
SELECT CAST(sum(total) AS DOUBLE) / count(total) AS mean_all,
       CAST(sum(total) FILTER (WHERE status IN ('paid', 'confirmed')) AS DOUBLE)
         / count(total) FILTER (WHERE status IN ('paid', 'confirmed')) AS mean_paid_confirmed
FROM shop_orders"""

COUNTS_BY_YEAR_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS year, count(*) AS orders FROM shop_orders GROUP BY 1"""

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{key}' AS link, count(*) AS rows,
       count(*) FILTER (WHERE c.{key} IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.{key} IS NOT NULL
                        AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = c.{key})) AS orphans
FROM {child} c""" for child, key, parent in profile.SALES_CHAIN_LINKS)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS "table", (SELECT count(*) FROM {name}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows,
       (SELECT count(DISTINCT {first}) FROM {name}) AS distinct_keys"""
    for name, first in (("shop_orders", "id"), ("order_lines", "id"), ("product_variants", "id"),
                        ("products", "id"), ("categories", "id"), ("brands", "id"),
                        ("locations", "id"), ("customers", "id"), ("addresses", "id"),
                        ("attributes", "id"), ("variant_attribute_values", "product_variant_id")))
