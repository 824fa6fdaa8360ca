"""Approximate-answer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bosun.operators import approx
from bosun.plans.common import named_sales
from bosun.sources.tables import RetailTables


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_quantiles(RetailTables(spark, folder).shop_orders)


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers(named_sales(RetailTables(spark, folder)))
