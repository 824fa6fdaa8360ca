"""Data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import quality
from bosun.session import warehouse_path
from bosun.sources.sinks import publish_tables
from bosun.sources.tables import RetailTables


def quarantine_invalid_lines(spark: SparkSession, folder: str, published: str | None = None) -> DataFrame:
    """Store clean lines and quarantined lines (with reasons) as tables; return the quarantine."""
    t = RetailTables(spark, folder)
    published = published or warehouse_path(spark, "bosun", "quality")
    failures = quality.line_failures(t.order_lines, t.shop_orders, t.product_variants)
    clean, quarantined = quality.split_lines(failures, t.order_lines.columns)
    return publish_tables(spark, {"order_lines_clean": clean, "order_lines_quarantine": quarantined},
                          published)["order_lines_quarantine"]


def attribute_value_conformance(spark: SparkSession, folder: str) -> DataFrame:
    t = RetailTables(spark, folder)
    return quality.attribute_value_conformance(t.variant_attribute_values, t.attributes)


# Reference SQL (DuckDB dialect) for the tests.
QUARANTINE_INVALID_LINES_SQL = """
WITH lines AS (SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY id) = 1),
r AS (
  SELECT id, order_id, product_variant_id, 'unknown_order' AS reason FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = l.order_id)
  UNION ALL
  SELECT id, order_id, product_variant_id, 'unknown_variant' FROM lines l
  WHERE NOT EXISTS (SELECT 1 FROM product_variants v WHERE v.id = l.product_variant_id)
  UNION ALL
  SELECT id, order_id, product_variant_id, 'nonpositive_quantity' FROM lines WHERE quantity <= 0
  UNION ALL
  SELECT id, order_id, product_variant_id, 'missing_price' FROM lines WHERE unit_price IS NULL)
SELECT * FROM r"""
