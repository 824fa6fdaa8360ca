"""Calendar jobs: the calendar dimension and the in-store daily and weekday series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import calendar
from bosun.plans.common import CURRENT_ORDERS_SQL, orders
from bosun.sources.tables import RetailTables

STORE_CHANNEL = "pos"


def dim_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.dim_calendar(RetailTables(spark, folder).shop_orders)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return calendar.daily_sales(t.shop_orders, orders(t), STORE_CHANNEL)


def weekday_sales(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.weekday_sales(orders(RetailTables(spark, folder)), STORE_CHANNEL)


# Reference SQL (DuckDB dialect) for the tests.
_WEEKDAY_NAME_SQL = """['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira',
 'Sexta-feira', 'Sábado'][CAST(dayofweek(date) AS INTEGER) + 1]"""

_CALENDAR_CTE_SQL = """
cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(CAST(created_at AS DATE)) lo, max(CAST(created_at AS DATE)) hi FROM shop_orders) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
)"""

DIM_CALENDAR_SQL = "WITH" + _CALENDAR_CTE_SQL + f"""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(date_trunc('month', date) AS DATE) AS month_start,
       CAST(dayofweek(date) AS INTEGER) AS weekday_number, {_WEEKDAY_NAME_SQL} AS weekday_name,
       ['Jan','Fev','Mar','Abr','Mai','Jun','Jul','Ago','Set','Out','Nov','Dez'][month(date)] AS month_name,
       dayofweek(date) IN (0, 6) AS is_weekend
FROM cal"""

DAILY_SALES_SQL = "WITH" + CURRENT_ORDERS_SQL + "," + _CALENDAR_CTE_SQL + f""",
days AS (SELECT CAST(created_at AS DATE) AS date, sum(total) AS sales
         FROM orders WHERE channel = 'pos' GROUP BY 1)
SELECT c.date, CAST(dayofweek(c.date) AS INTEGER) AS weekday_number,
       {_WEEKDAY_NAME_SQL.replace('(date)', '(c.date)')} AS weekday_name,
       CAST(coalesce(d.sales, 0) AS DECIMAL(38,2)) AS sales, d.sales IS NULL AS no_sales
FROM cal c LEFT JOIN days d ON c.date = d.date"""

WEEKDAY_SALES_SQL = "WITH" + CURRENT_ORDERS_SQL + f""",
pos AS (SELECT * FROM orders WHERE channel = 'pos'),
cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(CAST(created_at AS DATE)) lo, max(CAST(created_at AS DATE)) hi FROM pos) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
days AS (SELECT CAST(created_at AS DATE) AS date, sum(total) AS sales FROM pos GROUP BY 1),
filled AS (SELECT c.date, coalesce(d.sales, 0) AS sales FROM cal c LEFT JOIN days d ON c.date = d.date),
agg AS (
  SELECT CAST(dayofweek(date) AS INTEGER) AS weekday_number, count(*) AS days,
         count(*) FILTER (WHERE sales = 0) AS zero_days,
         CAST(sum(sales) AS DOUBLE) / count(*) AS mean_sales,
         CAST(sum(sales) FILTER (WHERE sales > 0) AS DOUBLE) / count(*) FILTER (WHERE sales > 0)
           AS mean_positive_sales
  FROM filled GROUP BY 1)
SELECT ['Domingo', 'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado'][weekday_number + 1] AS weekday_name,
       weekday_number, days, zero_days, mean_sales, mean_positive_sales,
       CAST(row_number() OVER (ORDER BY mean_sales, weekday_number) AS INTEGER) AS position
FROM agg"""
