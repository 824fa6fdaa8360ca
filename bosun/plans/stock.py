"""Stock and returns jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import stock
from bosun.plans.common import SALES_CTES_SQL, named_sales, sales
from bosun.sources.tables import RetailTables


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return stock.stock_cover_days(t.table("stock_levels"), t.shop_orders, t.order_lines)


def stock_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return stock.stock_at_sale(t.shop_orders, t.order_lines, t.table("stock_levels"))


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return stock.replenishment_plan(t.table("stock_levels"), t.locations)


def net_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return stock.net_sales(sales(t), t.shop_orders, t.table("returns"), t.table("return_items"))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return stock.return_rates(named_sales(t), t.table("returns"), t.table("return_items"))


# Reference SQL (DuckDB dialect) over the Parquet tables for these jobs.
STOCK_COVER_DAYS_SQL = SALES_CTES_SQL + """,
recent AS (
  SELECT l.product_variant_id, o.location_id, sum(l.quantity) AS units
  FROM lines l JOIN orders o ON l.order_id = o.id
  WHERE CAST(o.created_at AS DATE) > (SELECT max(CAST(created_at AS DATE)) FROM orders) - 90
  GROUP BY 1, 2
),
stock AS (
  SELECT * FROM stock_levels
  QUALIFY row_number() OVER (PARTITION BY product_variant_id, location_id ORDER BY updated_at DESC) = 1
)
SELECT s.product_variant_id, s.location_id, s.quantity_on_hand AS on_hand,
       CAST(coalesce(r.units, 0) AS BIGINT) AS recent_units, coalesce(r.units, 0) / 90.0 AS daily_demand,
       CASE WHEN r.units > 0 THEN CAST(s.quantity_on_hand AS DOUBLE) / (r.units / 90.0) END AS cover_days
FROM stock s LEFT JOIN recent r ON s.product_variant_id = r.product_variant_id AND s.location_id = r.location_id"""

RETURN_RATE_BY_PRODUCT_SQL = SALES_CTES_SQL + """,
items AS (
  SELECT order_item_id, quantity FROM return_items
  WHERE return_id IN (SELECT id FROM returns)
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
back AS (
  SELECT s.product, date_trunc('month', s.date) AS month, sum(i.quantity) AS units
  FROM items i JOIN sales s ON i.order_item_id = s.item_id GROUP BY 1, 2
),
sold AS (
  SELECT product, CAST(date_trunc('month', date) AS DATE) AS month, CAST(sum(quantity) AS BIGINT) AS units
  FROM sales WHERE product IS NOT NULL GROUP BY 1, 2
)
SELECT d.product, d.month, d.units AS sold_units, CAST(coalesce(b.units, 0) AS DECIMAL(38,3)) AS returned_units,
       CASE WHEN d.units > 0 THEN CAST(coalesce(b.units, 0) AS DOUBLE) / d.units END AS return_rate
FROM sold d LEFT JOIN back b ON d.product = b.product AND d.month = b.month"""

STOCK_AT_SALE_SQL = SALES_CTES_SQL + """,
sold AS (
  SELECT l.id AS item_id, l.product_variant_id, o.location_id, o.created_at AS sold_at, l.quantity
  FROM lines l JOIN orders o ON l.order_id = o.id),
counts AS (SELECT DISTINCT product_variant_id, location_id, updated_at, quantity_on_hand FROM stock_levels),
counted AS (
  SELECT s.*, c.updated_at AS counted_at, c.quantity_on_hand AS on_hand
  FROM sold s LEFT JOIN counts c ON c.product_variant_id = s.product_variant_id AND c.location_id = s.location_id AND c.updated_at < s.sold_at
  QUALIFY row_number() OVER (PARTITION BY s.item_id ORDER BY c.updated_at DESC NULLS LAST) = 1),
since AS (
  SELECT c.item_id, CAST(sum(s.quantity) AS BIGINT) AS sold_since
  FROM counted c JOIN sold s ON s.product_variant_id = c.product_variant_id AND s.location_id = c.location_id
   AND s.sold_at > c.counted_at AND s.sold_at <= c.sold_at GROUP BY 1)
SELECT c.item_id, c.product_variant_id, c.location_id, c.sold_at, c.counted_at, c.on_hand, s.sold_since,
       c.on_hand - s.sold_since AS remaining
FROM counted c LEFT JOIN since s ON s.item_id = c.item_id"""

REPLENISHMENT_PLAN_SQL = """
WITH stock AS (
  SELECT s.product_variant_id, s.location_id, l.location_type, s.quantity_on_hand AS held,
         CASE WHEN regexp_full_match(trim(s.reorder_point), '[0-9]+') THEN CAST(trim(s.reorder_point) AS DECIMAL(28,3)) END AS point
  FROM (SELECT * FROM stock_levels
        QUALIFY row_number() OVER (PARTITION BY product_variant_id, location_id ORDER BY updated_at DESC) = 1) s
  JOIN locations l ON l.id = s.location_id AND l.is_active),
lacking AS (
  SELECT *, sum(amount) OVER (PARTITION BY product_variant_id ORDER BY location_id) AS upto
  FROM (SELECT product_variant_id, location_id, point - held AS amount FROM stock WHERE location_type = 'store') WHERE amount > 0),
spare AS (
  SELECT *, sum(amount) OVER (PARTITION BY product_variant_id ORDER BY location_id) AS upto
  FROM (SELECT product_variant_id, location_id, held - coalesce(point, 0) AS amount FROM stock WHERE location_type = 'warehouse') WHERE amount > 0)
SELECT product_variant_id, w.location_id AS from_location_id, s.location_id AS to_location_id,
       least(w.upto, s.upto) - greatest(w.upto - w.amount, s.upto - s.amount) AS quantity
FROM spare w JOIN lacking s USING (product_variant_id)
WHERE least(w.upto, s.upto) > greatest(w.upto - w.amount, s.upto - s.amount)"""

# Running revenue in cents times the discount, divided by the order's revenue and rounded down.
NET_SALES_SQL = SALES_CTES_SQL + """,
shared AS (
  SELECT s.item_id, s.order_id, s.product_id, s.date, s.revenue, CAST(coalesce(o.discount_amount, 0) * 100 AS HUGEINT) AS discount,
         CAST(s.revenue * 100 AS HUGEINT) AS cents, sum(CAST(s.revenue * 100 AS HUGEINT)) OVER (PARTITION BY s.order_id) AS whole,
         sum(CAST(s.revenue * 100 AS HUGEINT)) OVER (PARTITION BY s.order_id ORDER BY s.item_id) AS upto,
         row_number() OVER (PARTITION BY s.order_id ORDER BY s.item_id) AS place
  FROM sales s JOIN orders o ON o.id = s.order_id),
split AS (
  SELECT *, CASE WHEN whole > 0 THEN
      (discount * upto - ((discount * upto) % whole + whole) % whole) // whole
      - (discount * (upto - cents) - ((discount * (upto - cents)) % whole + whole) % whole) // whole
    WHEN place = 1 THEN discount ELSE 0 END / 100 AS discount_share
  FROM shared),
refunds AS (
  SELECT order_item_id, sum(quantity * unit_refund_amount) AS refund
  FROM (SELECT * FROM return_items QUALIFY row_number() OVER (PARTITION BY id) = 1)
  WHERE return_id IN (SELECT id FROM returns) GROUP BY 1)
SELECT item_id, order_id, product_id, date, revenue, discount_share, coalesce(refund, 0) AS refund,
       revenue - discount_share - coalesce(refund, 0) AS net_revenue
FROM split LEFT JOIN refunds ON order_item_id = item_id"""
