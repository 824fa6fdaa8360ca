"""Data-quality operators: quarantine of unusable lines and conformance of untyped attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.functions.values import value_class
from bosun.operators.cleaning import unique_lines


def line_failures(order_lines: DataFrame, shop_orders: DataFrame, product_variants: DataFrame) -> DataFrame:
    """Each unique line with the list of reasons it cannot enter the sales chain (empty if none).

    Reasons: unknown_order, unknown_variant, nonpositive_quantity, missing_price.
    """
    orders = shop_orders.select(F.col("id").alias("order_id")).distinct().withColumn("_order", F.lit(True))
    variants = (product_variants.select(F.col("id").alias("product_variant_id")).distinct()
                .withColumn("_variant", F.lit(True)))
    lines = unique_lines(order_lines).join(orders, "order_id", "left").join(variants, "product_variant_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_order").isNull(), F.lit("unknown_order")),
        F.when(F.col("_variant").isNull(), F.lit("unknown_variant")),
        F.when(~(F.col("quantity") > 0), F.lit("nonpositive_quantity")),
        F.when(F.col("unit_price").isNull(), F.lit("missing_price"))))
    return lines.withColumn("reasons", reasons).drop("_order", "_variant")


def split_lines(failures: DataFrame, columns) -> tuple[DataFrame, DataFrame]:
    """(clean lines with their original columns, one row per failing line and reason)."""
    clean = failures.where(F.size("reasons") == 0).select(*columns)
    quarantined = (failures.where(F.size("reasons") > 0)
                   .select("id", "order_id", "product_variant_id", F.explode("reasons").alias("reason")))
    return clean, quarantined


def attribute_value_conformance(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per attribute: values, empty, conforming and non-conforming against its declared type.

    Numbers conform when they class as integer or numeric, booleans when they
    class as boolean; any non-empty value conforms to text.
    """
    attrs = attributes.select(F.col("id").alias("attribute_id"), F.col("name").alias("attribute"), "data_type")
    cls = value_class(F.col("value"))
    empty = cls == "empty"
    conforms = (F.when(F.col("data_type") == "number", cls.isin("integer", "numeric"))
                .when(F.col("data_type") == "boolean", cls == "boolean")
                .when(F.col("data_type") == "text", F.lit(True))
                .otherwise(F.lit(False)))
    return (values.join(attrs, "attribute_id")
            .groupBy("attribute_id", "attribute", "data_type")
            .agg(F.count(F.lit(1)).alias("values"), F.count_if(empty).alias("empty"),
                 F.count_if(~empty & conforms).alias("conforming"),
                 F.count_if(~empty & ~conforms).alias("nonconforming"))
            .drop("attribute_id"))
