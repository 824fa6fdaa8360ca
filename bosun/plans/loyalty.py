"""Loyalty jobs over the current orders and bought rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import loyalty
from bosun.plans.common import CURRENT_ORDERS_SQL, SALES_CTES_SQL, orders, sales
from bosun.sources.tables import RetailTables


def customer_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.customer_metrics(orders(RetailTables(spark, folder)))


def category_diversity(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.category_diversity(sales(RetailTables(spark, folder)))


def loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return loyalty.loyal_customers(orders(t), sales(t))


def cohort_categories(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    cohort = loyalty.loyal_customers(orders(t), sales(t))
    return loyalty.cohort_categories(sales(t), t.categories, cohort)


def loyalty_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return loyalty.loyalty_by_scenario(orders(t), sales(t))


def stable_loyal_customers(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.stable_loyal_customers(loyalty_by_scenario(spark, folder))


def top_category_by_scenario(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    rankings = loyalty.loyalty_by_scenario(orders(t), sales(t))
    return loyalty.top_category_by_scenario(sales(t), t.categories, rankings)


def category_consumption(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return loyalty.category_units(sales(t), t.categories)


def diversity_pass_rate(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.diversity_pass_rate(category_diversity(spark, folder))


def ticket_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.ticket_by_frequency(customer_metrics(spark, folder))


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return loyalty.time_to_next_order(t.shop_orders, orders(t))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts over current orders (all statuses)."""
    return loyalty.cohort_retention(orders(RetailTables(spark, folder)))


# Reference SQL (DuckDB dialect) for the tests.
CUSTOMER_METRICS_SQL = "WITH" + CURRENT_ORDERS_SQL + """
SELECT customer_id, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS frequency,
       CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value
FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CATEGORY_DIVERSITY_SQL = SALES_CTES_SQL + """
SELECT customer_id, count(DISTINCT category_id) AS categories
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_LOYAL_CTES_SQL = SALES_CTES_SQL + """,
metrics AS (
  SELECT customer_id, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS frequency,
         CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value
  FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
diversity AS (
  SELECT customer_id, count(DISTINCT category_id) AS categories
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
loyal AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_order_value DESC NULLS FIRST, m.customer_id) AS INTEGER)
           AS position, m.customer_id, revenue, frequency, avg_order_value, categories
  FROM metrics m JOIN diversity d ON m.customer_id = d.customer_id
  WHERE categories >= 13
  QUALIFY position <= 10)"""

LOYAL_CUSTOMERS_SQL = _LOYAL_CTES_SQL + """
SELECT * FROM loyal"""

COHORT_CATEGORIES_SQL = _LOYAL_CTES_SQL + """,
units AS (
  SELECT c.name AS category, CAST(sum(s.quantity) AS BIGINT) AS units
  FROM sales s JOIN categories c ON s.category_id = c.id
  WHERE s.customer_id IN (SELECT customer_id FROM loyal)
  GROUP BY c.name)
SELECT category, units, CAST(row_number() OVER (ORDER BY units DESC, category) AS INTEGER) AS position
FROM units"""

CATEGORY_CONSUMPTION_SQL = SALES_CTES_SQL + """,
units AS (
  SELECT c.name AS category, CAST(sum(s.quantity) AS BIGINT) AS units
  FROM sales s JOIN categories c ON s.category_id = c.id GROUP BY c.name)
SELECT category, units, CAST(row_number() OVER (ORDER BY units DESC, category) AS INTEGER) AS position
FROM units"""

_SCENARIO_CTES_SQL = SALES_CTES_SQL + """,
scen(scenario, st) AS (VALUES ('all', NULL), ('paid_confirmed', 'paid'),
                              ('paid_confirmed', 'confirmed'), ('paid', 'paid')),
so AS (SELECT DISTINCT s.scenario, o.* FROM orders o JOIN scen s ON s.st IS NULL OR o.status = s.st),
ss AS (SELECT DISTINCT s.scenario, x.* FROM sales x JOIN scen s ON s.st IS NULL OR x.status = s.st),
metrics AS (
  SELECT scenario, customer_id, CAST(sum(total) AS DECIMAL(38,2)) AS revenue, count(*) AS frequency,
         CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value
  FROM so WHERE customer_id IS NOT NULL GROUP BY scenario, customer_id),
diversity AS (
  SELECT scenario, customer_id, count(DISTINCT category_id) AS categories
  FROM ss WHERE customer_id IS NOT NULL GROUP BY scenario, customer_id),
ranked AS (
  SELECT m.scenario,
         CAST(row_number() OVER (PARTITION BY m.scenario
                                 ORDER BY avg_order_value DESC NULLS FIRST, m.customer_id) AS INTEGER)
           AS position,
         m.customer_id, revenue, frequency, avg_order_value, categories
  FROM metrics m JOIN diversity d ON m.scenario = d.scenario AND m.customer_id = d.customer_id
  WHERE categories >= 13
  QUALIFY position <= 10)"""

LOYALTY_BY_SCENARIO_SQL = _SCENARIO_CTES_SQL + """
SELECT * FROM ranked"""

STABLE_LOYAL_CUSTOMERS_SQL = _SCENARIO_CTES_SQL + """
SELECT customer_id FROM ranked GROUP BY customer_id HAVING count(DISTINCT scenario) = 3"""

TOP_CATEGORY_BY_SCENARIO_SQL = _SCENARIO_CTES_SQL + """,
units AS (
  SELECT r.scenario, c.name AS category, CAST(sum(s.quantity) AS BIGINT) AS units
  FROM ss s JOIN ranked r ON s.scenario = r.scenario AND s.customer_id = r.customer_id
  JOIN categories c ON s.category_id = c.id
  GROUP BY r.scenario, c.name)
SELECT scenario, category, units FROM units
QUALIFY row_number() OVER (PARTITION BY scenario ORDER BY units DESC, category) = 1"""

DIVERSITY_PASS_RATE_SQL = SALES_CTES_SQL + """,
diversity AS (
  SELECT customer_id, count(DISTINCT category_id) AS categories
  FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
counts AS (SELECT categories >= 13 AS passes, count(*) AS customers FROM diversity GROUP BY 1)
SELECT passes, customers,
       CAST(floor((customers * 2000 + sum(customers) OVER ()) / (2 * sum(customers) OVER ())) / 10.0 AS DOUBLE)
         AS percent
FROM counts"""

TICKET_BY_FREQUENCY_SQL = "WITH" + CURRENT_ORDERS_SQL + """,
metrics AS (
  SELECT customer_id, count(*) AS frequency, CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value
  FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT frequency, count(*) AS customers, avg(avg_order_value) AS mean_ticket
FROM metrics GROUP BY frequency"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH" + CURRENT_ORDERS_SQL + """,
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month
           FROM orders WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
counts AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM active a JOIN cohorts c ON a.customer_id = c.customer_id GROUP BY 1, 2)
SELECT n.cohort_month, n.months_since, n.customers, z.customers AS cohort_customers,
       n.customers / z.customers AS retention
FROM counts n JOIN counts z ON z.cohort_month = n.cohort_month AND z.months_since = 0"""

TIME_TO_NEXT_ORDER_SQL = "WITH" + CURRENT_ORDERS_SQL + """,
numbered AS (
  SELECT least(row_number() OVER own, 10) AS orders_so_far, CAST(created_at AS DATE) AS date, CAST(lead(created_at) OVER own AS DATE) AS next
  FROM orders WHERE customer_id IS NOT NULL WINDOW own AS (PARTITION BY customer_id ORDER BY created_at)),
waits AS (
  SELECT orders_so_far, coalesce(next, (SELECT max(CAST(created_at AS DATE)) FROM shop_orders)) - date AS day, next IS NOT NULL AS ended
  FROM numbered),
days AS (
  SELECT orders_so_far, day, count(*) AS waits, count(*) FILTER (WHERE ended) AS returned FROM waits GROUP BY 1, 2),
risks AS (
  SELECT *, sum(waits) OVER (PARTITION BY orders_so_far ORDER BY day DESC) AS at_risk FROM days)
SELECT CAST(orders_so_far AS INTEGER) AS orders_so_far, CAST(day AS INTEGER) AS day, CAST(at_risk AS BIGINT) AS at_risk, returned,
       product(1 - returned / at_risk) OVER (PARTITION BY orders_so_far ORDER BY day) AS share_waiting
FROM risks WHERE returned > 0"""
