"""The split of an order's discount over its sales."""

import os

import pytest
from pyspark.sql import functions as F

from bosun.operators.cleaning import latest_orders
from bosun.plans.stock import net_sales
from bosun.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_discount_parts_are_fair_and_sum_to_the_discount(spark, folder):
    path = os.path.join(data_dir(), folder)
    discounts = latest_orders(read_table(spark, path, "shop_orders")).select(F.col("id").alias("order_id"), F.coalesce("discount_amount", F.lit(0)).alias("discount"))
    sales = net_sales(spark, path)
    orders = sales.groupBy("order_id").agg(F.sum("discount_share").alias("parts"), F.sum("revenue").alias("whole")).join(discounts, "order_id")
    assert orders.where("discount > 0").count() > 100 and orders.where("parts != discount").count() == 0
    fair = F.col("discount").cast("double") * F.col("revenue").cast("double") / F.col("whole").cast("double")
    off = F.abs(F.col("discount_share").cast("double") - fair)
    assert sales.join(orders.where("whole > 0"), "order_id").where(off > 0.01 + 1e-7).count() == 0
