"""Sales star schema: the sales fact and the product, customer and location dimensions.

Joins carry no broadcast hints for tables that grow: Spark broadcasts a side only
when its measured size is under ``autoBroadcastJoinThreshold`` (statically from
file sizes, or at run time under adaptive execution) and falls back to a
sort-merge join otherwise, with adaptive skew splitting for hot variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.functions.catalog import has_valid_name
from bosun.operators.cleaning import latest_orders, unique_customers, unique_lines

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def catalogue(product_variants: DataFrame, products: DataFrame, *product_cols: str) -> DataFrame:
    """Variant to product lookup: variant id, product id, current cost, category and brand.

    The two catalogue tables are joined once, before the fact-sized join, so the
    lines meet a single lookup instead of two.
    """
    variants = product_variants.select(
        F.col("id").alias("product_variant_id"), "product_id", "cost_price")
    prods = products.select(F.col("id").alias("product_id"), "category_id", "brand_id",
                            *[F.col(c).alias(f"product_{c}") for c in product_cols])
    return variants.join(prods, "product_id")


def bought_rows(shop_orders: DataFrame, order_lines: DataFrame, product_variants: DataFrame,
                products: DataFrame, product_cols: tuple[str, ...] = ()) -> DataFrame:
    """Current orders joined to unique lines and their variant and product.

    Lines whose order, variant or product is missing drop out. ``product_cols``
    adds product columns (prefixed ``product_``), such as the name the forecast
    and recommendation models key on.
    """
    orders = latest_orders(shop_orders).select(
        F.col("id").alias("order_id"), "customer_id", "location_id", "salesperson_id",
        "channel", "status", "created_at", "total")
    lines = unique_lines(order_lines).select(
        F.col("id").alias("item_id"), "order_id", "product_variant_id", "quantity",
        "unit_price", "line_total")
    return (lines.join(orders, "order_id")
            .join(catalogue(product_variants, products, *product_cols), "product_variant_id"))


def fact_columns(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact columns from joined line, order and catalogue rows."""
    return rows.select(
        "item_id", "order_id", "customer_id", "location_id", "salesperson_id", "product_id",
        "category_id", "brand_id", F.to_date("created_at").alias("date"), "channel", "status",
        "quantity", "unit_price", "cost_price",
        F.col("line_total").alias("revenue"),
        (F.col("cost_price") * F.col("quantity")).cast(MONEY_SUM).alias("cost"),
        ((F.col("unit_price") - F.col("cost_price")) * F.col("quantity")).cast(MONEY_SUM).alias("margin"),
        *extra)


def fact_sales(shop_orders: DataFrame, order_lines: DataFrame, product_variants: DataFrame,
               products: DataFrame) -> DataFrame:
    """One row per order line with its keys, date, channel, status, prices, revenue, cost and margin.

    Revenue is the line total; cost is the variant's current cost times quantity;
    margin is (unit price - cost price) * quantity, which differs from revenue -
    cost when a line carries a discount. Exact decimal arithmetic; a NULL operand
    gives NULL. All statuses stay.
    """
    return fact_columns(bought_rows(shop_orders, order_lines, product_variants, products))


def fact_sales_named(shop_orders: DataFrame, order_lines: DataFrame, product_variants: DataFrame,
                     products: DataFrame) -> DataFrame:
    """``fact_sales`` plus the product name as ``product`` (for name-keyed models)."""
    rows = bought_rows(shop_orders, order_lines, product_variants, products, ("name",))
    return fact_columns(rows, (F.col("product_name").alias("product"),))


def dim_products(products: DataFrame, categories: DataFrame, brands: DataFrame) -> DataFrame:
    """Product with category and brand names, unit, active flag and the naming-rule flag."""
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    brs = brands.select(F.col("id").alias("brand_id"), F.col("name").alias("brand"))
    return (products.join(cats, "category_id", "left").join(brs, "brand_id", "left")
            .select(F.col("id").alias("product_id"), F.col("name").alias("product"), "category",
                    "brand", F.col("unit_of_measure").alias("unit"), "is_active",
                    has_valid_name(F.col("name")).alias("has_valid_name")))


def primary_addresses(addresses: DataFrame) -> DataFrame:
    """Each customer's chosen address: primary first, then non-primary, then unflagged; lowest id wins."""
    flag_rank = (F.when(F.col("is_primary"), 0).when(~F.col("is_primary"), 1).otherwise(2))
    best_first = Window.partitionBy("customer_id").orderBy(flag_rank, F.col("id"))
    return (addresses.select("customer_id", "id", "is_primary", "city", "state")
            .withColumn("_choice", F.row_number().over(best_first))
            .where(F.col("_choice") == 1)
            .select("customer_id", "city", "state"))


def dim_customers(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer with names, person type, active flag and its address's city and state."""
    return (unique_customers(customers)
            .select(F.col("id").alias("customer_id"), F.col("legal_name").alias("customer"),
                    "trade_name", "person_type", "is_active")
            .join(primary_addresses(addresses), "customer_id", "left"))


def dim_locations(locations: DataFrame) -> DataFrame:
    """Stores and warehouses as stored."""
    return locations.select(F.col("id").alias("location_id"), F.col("name").alias("location"),
                            "location_type", "city", "state", "is_active")
