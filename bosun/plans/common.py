"""Inputs shared by the jobs: current orders and the bought rows of the sales chain."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bosun.operators.cleaning import latest_orders
from bosun.operators.star import fact_sales, fact_sales_named
from bosun.sources.tables import RetailTables


def orders(t: RetailTables) -> DataFrame:
    return latest_orders(t.shop_orders)


def sales(t: RetailTables) -> DataFrame:
    return fact_sales(t.shop_orders, t.order_lines, t.product_variants, t.products)


def named_sales(t: RetailTables) -> DataFrame:
    return fact_sales_named(t.shop_orders, t.order_lines, t.product_variants, t.products)


# Reference SQL (DuckDB dialect) used by the tests to check the jobs. The CTEs
# below define the current orders, the unique lines and the bought rows with
# their fact columns; each query's SQL starts from them.
CURRENT_ORDERS_SQL = """
orders AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)"""

SALES_CTES_SQL = "WITH" + CURRENT_ORDERS_SQL + """,
lines AS (
  SELECT * FROM order_lines
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
sales AS (
  SELECT l.id AS item_id, l.order_id, o.customer_id, o.location_id, o.salesperson_id,
         p.id AS product_id, p.category_id, p.brand_id, CAST(o.created_at AS DATE) AS date,
         o.channel, o.status, l.quantity, l.unit_price, v.cost_price,
         l.line_total AS revenue,
         CAST(v.cost_price * l.quantity AS DECIMAL(38,2)) AS cost,
         CAST((l.unit_price - v.cost_price) * l.quantity AS DECIMAL(38,2)) AS margin,
         p.name AS product
  FROM lines l
  JOIN orders o ON l.order_id = o.id
  JOIN product_variants v ON l.product_variant_id = v.id
  JOIN products p ON v.product_id = p.id
)"""
