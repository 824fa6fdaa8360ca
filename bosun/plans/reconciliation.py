"""The monthly bridge between order totals and fact revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import reconciliation
from bosun.plans.common import SALES_CTES_SQL
from bosun.session import warehouse_path
from bosun.sources.sinks import publish_table
from bosun.sources.tables import RetailTables


def revenue_reconciliation(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Explain each month's difference; orders that don't add up are stored as ``orders_with_gaps``."""
    t = RetailTables(spark, folder)
    balances = reconciliation.order_balances(t.shop_orders, t.order_lines, t.product_variants, t.products)
    publish_table(balances.where("subtotal_gap != 0"), "orders_with_gaps", published or warehouse_path(spark, "bosun", "reconciliation"))
    return reconciliation.revenue_reconciliation(balances)


# Reference SQL (DuckDB dialect) for the tests.
REVENUE_RECONCILIATION_SQL = SALES_CTES_SQL + """,
line_sums AS (SELECT order_id, sum(line_total) AS line_sum FROM lines GROUP BY 1),
revenue AS (SELECT order_id, sum(revenue) AS revenue FROM sales GROUP BY 1),
balances AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, o.total, o.subtotal,
         coalesce(o.discount_amount, 0) AS discount, coalesce(l.line_sum, 0) AS line_sum, coalesce(r.revenue, 0) AS revenue
  FROM orders o LEFT JOIN line_sums l ON l.order_id = o.id LEFT JOIN revenue r ON r.order_id = o.id)
SELECT month, sum(total) AS order_total, sum(discount) AS discounts, sum(total - subtotal + discount) AS other_charges,
       sum(subtotal - line_sum) AS subtotal_gap, sum(line_sum - revenue) AS dropped_lines, sum(revenue) AS fact_revenue,
       count(*) FILTER (WHERE subtotal <> line_sum) AS gap_orders
FROM balances GROUP BY month"""
