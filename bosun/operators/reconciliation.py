"""Why order totals and the revenue of the sales fact differ, with every cent assigned to one cause."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.operators.cleaning import latest_orders, unique_lines
from bosun.operators.star import MONEY_SUM, catalogue


def order_balances(shop_orders: DataFrame, order_lines: DataFrame, product_variants: DataFrame,
                   products: DataFrame) -> DataFrame:
    """One row per order: its stated amounts beside the sums of its lines.

    ``line_sum`` splits into ``fact_revenue`` (lines whose variant and product
    exist, so that the fact holds them) and ``dropped_lines``. Lines are summed
    before they meet the orders.
    """
    known = catalogue(product_variants, products).select("product_variant_id", F.lit(True).alias("known"))
    lines = (unique_lines(order_lines).select("order_id", "product_variant_id", "line_total").join(known, "product_variant_id", "left")
             .groupBy("order_id").agg(F.sum("line_total").alias("line_sum"), F.sum(F.when(F.col("known"), F.col("line_total"))).alias("fact_revenue")))
    zero = F.lit(0).cast(MONEY_SUM)
    amount = lambda c: F.coalesce(F.col(c).cast(MONEY_SUM), zero)
    return (latest_orders(shop_orders).select(F.col("id").alias("order_id"), "created_at", "total", "subtotal", "discount_amount")
            .join(lines, "order_id", "left")
            .select("order_id", "created_at", amount("total").alias("total"), amount("subtotal").alias("subtotal"),
                    amount("discount_amount").alias("discount"), amount("line_sum").alias("line_sum"), amount("fact_revenue").alias("fact_revenue"))
            .withColumn("subtotal_gap", (F.col("subtotal") - F.col("line_sum")).cast(MONEY_SUM)))


def revenue_reconciliation(balances: DataFrame) -> DataFrame:
    """Monthly bridge from order totals to fact revenue.

    order_total = fact_revenue + dropped_lines + subtotal_gap - discounts + other_charges,
    exactly. ``gap_orders`` counts the orders whose subtotal isn't the sum of their lines.
    """
    total = lambda c, name: F.sum(c).cast(MONEY_SUM).alias(name)
    return balances.groupBy(F.trunc("created_at", "month").alias("month")).agg(
        total("total", "order_total"), total("discount", "discounts"),
        total(F.col("total") - F.col("subtotal") + F.col("discount"), "other_charges"), total("subtotal_gap", "subtotal_gap"),
        total(F.col("line_sum") - F.col("fact_revenue"), "dropped_lines"), total("fact_revenue", "fact_revenue"),
        F.count_if(F.col("subtotal_gap") != 0).alias("gap_orders"))
