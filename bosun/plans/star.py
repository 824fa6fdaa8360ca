"""Star-schema jobs: the sales fact and the dimensions the dashboard reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import star
from bosun.plans.common import SALES_CTES_SQL, sales
from bosun.session import warehouse_path
from bosun.sources.sinks import publish_table
from bosun.sources.tables import RetailTables


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales fact, which any session then reads as ``fact_sales``, and return it."""
    return publish_table(sales(RetailTables(spark, folder)), "fact_sales", warehouse_path(spark, "bosun", "star"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return star.dim_products(t.products, t.categories, t.brands)


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return star.dim_customers(t.customers, t.addresses)


def dim_locations(spark: SparkSession, folder: str) -> DataFrame:
    return star.dim_locations(RetailTables(spark, folder).locations)


# Reference SQL (DuckDB dialect) for the tests.
FACT_SALES_SQL = SALES_CTES_SQL + """
SELECT item_id, order_id, customer_id, location_id, salesperson_id, product_id, category_id,
       brand_id, date, channel, status, quantity, unit_price, cost_price, revenue, cost, margin
FROM sales"""

DIM_PRODUCTS_SQL = """
SELECT p.id AS product_id, p.name AS product, c.name AS category, b.name AS brand,
       p.unit_of_measure AS unit, p.is_active,
       CASE WHEN p.name IS NULL THEN NULL
            ELSE regexp_matches(p.name, '[0-9]$') END AS has_valid_name
FROM products p
LEFT JOIN categories c ON p.category_id = c.id
LEFT JOIN brands b ON p.brand_id = b.id"""

DIM_CUSTOMERS_SQL = """
WITH cust AS (SELECT DISTINCT ON (id) * FROM customers),
addr AS (
  SELECT customer_id, city, state FROM addresses
  QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY CASE WHEN is_primary THEN 0 WHEN NOT is_primary THEN 1 ELSE 2 END, id) = 1
)
SELECT c.id AS customer_id, c.legal_name AS customer, c.trade_name, c.person_type, c.is_active,
       a.city, a.state
FROM cust c LEFT JOIN addr a ON a.customer_id = c.id"""

DIM_LOCATIONS_SQL = """
SELECT id AS location_id, name AS location, location_type, city, state, is_active FROM locations"""
