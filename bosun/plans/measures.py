"""Dashboard measure and catalogue audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import loyalty, measures, star
from bosun.plans.common import SALES_CTES_SQL, orders, sales
from bosun.sources.tables import RetailTables


def _products_dim(t: RetailTables) -> DataFrame:
    return star.dim_products(t.products, t.categories, t.brands)


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return measures.sales_kpis(sales(RetailTables(spark, folder)))


def product_margin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return measures.product_margin_ranking(sales(t), _products_dim(t))


def category_margin_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return measures.category_margin_ranking(sales(t), _products_dim(t))


def category_margin_spread(spark: SparkSession, folder: str) -> DataFrame:
    return measures.category_margin_spread(category_margin_ranking(spark, folder))


def below_cost_sales(spark: SparkSession, folder: str) -> DataFrame:
    return measures.below_cost_sales(sales(RetailTables(spark, folder)))


def invalid_name_margin(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return measures.invalid_name_margin(sales(t), _products_dim(t))


def duplicate_product_names(spark: SparkSession, folder: str) -> DataFrame:
    return measures.duplicate_product_names(RetailTables(spark, folder).products)


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return measures.customer_value(loyalty.customer_metrics(orders(t)), sales(t))


# Reference SQL (DuckDB dialect) for the tests.
_PCT_SQL = "CASE WHEN {r} <> 0 THEN CAST({m} AS DOUBLE) / CAST({r} AS DOUBLE) END"

SALES_KPIS_SQL = SALES_CTES_SQL + """,
g AS (
  SELECT 'all' AS grouping, NULL::DATE AS month, NULL::VARCHAR AS channel, sum(revenue) r, sum(margin) m FROM sales
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', date) AS DATE), NULL, sum(revenue), sum(margin) FROM sales GROUP BY 2
  UNION ALL
  SELECT 'channel', NULL, channel, sum(revenue), sum(margin) FROM sales GROUP BY 3)
SELECT grouping, month, channel, CAST(r AS DECIMAL(38,2)) AS revenue, CAST(m AS DECIMAL(38,2)) AS margin,
       """ + _PCT_SQL.format(r="r", m="m") + """ AS margin_pct
FROM g"""

_PRODUCT_SUMS_SQL = SALES_CTES_SQL + """,
ps AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
              CAST(sum(margin) AS DECIMAL(38,2)) AS margin
       FROM sales GROUP BY product_id)"""

PRODUCT_MARGIN_RANKING_SQL = _PRODUCT_SUMS_SQL + """
SELECT ps.product_id, p.name AS product, revenue, margin,
       """ + _PCT_SQL.format(r="revenue", m="margin") + """ AS margin_pct,
       CAST(row_number() OVER (ORDER BY margin DESC NULLS LAST, ps.product_id) AS INTEGER) AS position
FROM ps LEFT JOIN products p ON p.id = ps.product_id"""

_CATEGORY_SUMS_SQL = SALES_CTES_SQL + """,
cs AS (SELECT c.name AS category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
              CAST(sum(margin) AS DECIMAL(38,2)) AS margin
       FROM sales s LEFT JOIN categories c ON c.id = s.category_id GROUP BY c.name),
ranked AS (
  SELECT category, revenue, margin, """ + _PCT_SQL.format(r="revenue", m="margin") + """ AS margin_pct,
         CAST(row_number() OVER (ORDER BY margin DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER)
           AS position
  FROM cs)"""

CATEGORY_MARGIN_RANKING_SQL = _CATEGORY_SUMS_SQL + """
SELECT * FROM ranked"""

CATEGORY_MARGIN_SPREAD_SQL = _CATEGORY_SUMS_SQL + """
SELECT count(*) AS categories, min(margin_pct) AS min_pct, max(margin_pct) AS max_pct,
       100 * (max(margin_pct) - min(margin_pct)) AS spread_points
FROM ranked WHERE category IS NOT NULL AND margin_pct IS NOT NULL"""

BELOW_COST_SALES_SQL = SALES_CTES_SQL + """
SELECT count(*) AS items, count(*) FILTER (WHERE unit_price < cost_price) AS below_cost_items,
       CAST(coalesce(sum((cost_price - unit_price) * quantity) FILTER (WHERE unit_price < cost_price), 0)
            AS DECIMAL(38,2)) AS loss
FROM sales"""

INVALID_NAME_MARGIN_SQL = _PRODUCT_SUMS_SQL + """,
r AS (SELECT product_id, margin,
             CASE WHEN margin IS NULL THEN NULL ELSE rank() OVER (ORDER BY margin DESC NULLS LAST) END AS rank
      FROM ps)
SELECT p.id AS product_id, p.name AS product, r.margin, r.rank
FROM products p LEFT JOIN r ON r.product_id = p.id
WHERE p.is_active AND p.name IS NOT NULL AND NOT regexp_matches(p.name, '[0-9]$')"""

DUPLICATE_PRODUCT_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS products, count(DISTINCT category_id) AS categories
FROM products WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) > 1"""

CUSTOMER_VALUE_SQL = SALES_CTES_SQL + """,
metrics AS (
  SELECT customer_id, count(*) AS frequency, CAST(sum(total) AS DOUBLE) / count(total) AS avg_order_value
  FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
lm AS (SELECT customer_id, CAST(sum(margin) AS DECIMAL(38,2)) AS lifetime_margin
       FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT m.customer_id, lm.lifetime_margin, m.frequency, m.avg_order_value
FROM metrics m LEFT JOIN lm ON lm.customer_id = m.customer_id"""
