"""Dashboard measures and catalogue audits over the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.operators.ordering import number_rows, rank_from_positions
from bosun.operators.star import MONEY_SUM


def margin_pct(margin: F.Column, revenue: F.Column) -> F.Column:
    """margin / revenue as a double; NULL when revenue is 0 or NULL."""
    return F.when(revenue != 0, margin.cast("double") / revenue.cast("double"))


def _money_sums() -> list[F.Column]:
    return [F.sum("revenue").cast(MONEY_SUM).alias("revenue"),
            F.sum("margin").cast(MONEY_SUM).alias("margin")]


def sales_kpis(sales: DataFrame) -> DataFrame:
    """Revenue, margin and margin percent overall, per month and per channel, in one aggregate.

    The grouping sets share one scan and one shuffle; ``grouping_id`` tells a
    NULL channel group from the rows where channel is not a key.
    """
    keyed = sales.select(F.trunc("date", "month").alias("month"), "channel", "revenue", "margin")
    sums = (keyed.groupingSets([[], ["month"], ["channel"]], "month", "channel")
            .agg(*_money_sums(), F.grouping_id().alias("_gid")))
    label = (F.when(F.col("_gid") == 3, "all").when(F.col("_gid") == 1, "month").otherwise("channel"))
    return sums.select(label.alias("grouping"), "month", "channel", "revenue", "margin",
                       margin_pct(F.col("margin"), F.col("revenue")).alias("margin_pct"))


def product_margins(sales: DataFrame) -> DataFrame:
    """Summed revenue and margin per product with at least one sale."""
    return sales.groupBy("product_id").agg(*_money_sums())


def product_margin_ranking(sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Products from most to least margin (NULL margin last, ties by id), numbered in parallel."""
    sums = product_margins(sales).join(products_dim.select("product_id", "product"), "product_id", "left")
    ranked = number_rows(sums, [F.col("margin").desc_nulls_last(), F.col("product_id").asc()])
    return ranked.select("product_id", "product", "revenue", "margin",
                         margin_pct(F.col("margin"), F.col("revenue")).alias("margin_pct"),
                         F.col("position").cast("int").alias("position"))


def category_margin_ranking(sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Categories (by name, NULL as one group) from most to least margin.

    One row per category name, a small fixed domain, so one window numbers them.
    """
    sums = (sales.join(products_dim.select("product_id", "category"), "product_id", "left")
            .groupBy("category").agg(*_money_sums()))
    order = Window.orderBy(F.col("margin").desc_nulls_last(), F.col("category").asc_nulls_last())
    return sums.select("category", "revenue", "margin",
                       margin_pct(F.col("margin"), F.col("revenue")).alias("margin_pct"),
                       F.row_number().over(order).alias("position"))


def category_margin_spread(ranking: DataFrame) -> DataFrame:
    """Lowest and highest category margin percent and the gap in percentage points."""
    rows = ranking.where(F.col("category").isNotNull() & F.col("margin_pct").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("categories"), F.min("margin_pct").alias("min_pct"),
                    F.max("margin_pct").alias("max_pct"),
                    (100 * (F.max("margin_pct") - F.min("margin_pct"))).alias("spread_points"))


def below_cost_sales(sales: DataFrame) -> DataFrame:
    """Items sold below the variant's cost, out of all items, and the margin they lost."""
    below = F.col("unit_price") < F.col("cost_price")
    loss = F.when(below, (F.col("cost_price") - F.col("unit_price")) * F.col("quantity"))
    return sales.agg(F.count(F.lit(1)).alias("items"),
                     F.count_if(F.coalesce(below, F.lit(False))).alias("below_cost_items"),
                     F.coalesce(F.sum(loss), F.lit(0)).cast(MONEY_SUM).alias("loss"))


def invalid_name_margin(sales: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Margin of active products with invalid names and their rank among all sold products.

    rank = 1 + products with a strictly greater margin; NULL margins get no rank.
    """
    numbered = number_rows(product_margins(sales).select("product_id", "margin"),
                           [F.col("margin").desc_nulls_last(), F.col("product_id").asc()])
    ranked = rank_from_positions(numbered, "margin")
    flagged = products_dim.where(F.col("is_active") & ~F.col("has_valid_name")).select("product_id", "product")
    return flagged.join(ranked, "product_id", "left").select("product_id", "product", "margin", "rank")


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Names held by more than one product id, with the ids and categories sharing each."""
    return (products.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count_distinct("id").alias("products"),
                 F.count_distinct("category_id").alias("categories"))
            .where(F.col("products") > 1))


def customer_value(metrics: DataFrame, sales: DataFrame) -> DataFrame:
    """Per customer: lifetime margin from the fact, frequency and mean order value from orders."""
    margins = (sales.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(F.sum("margin").cast(MONEY_SUM).alias("lifetime_margin")))
    return metrics.join(margins, "customer_id", "left").select(
        "customer_id", "lifetime_margin", "frequency", "avg_order_value")
