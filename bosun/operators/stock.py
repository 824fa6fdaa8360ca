"""Stock cover and returns: how long the stock lasts, and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.functions.values import trimmed
from bosun.operators.cleaning import latest_orders, unique_lines


def current_stock(stock_levels: DataFrame) -> DataFrame:
    """The newest count of each variant at each location."""
    newest_first = Window.partitionBy("product_variant_id", "location_id").orderBy(F.desc("updated_at"))
    return (stock_levels.withColumn("_count", F.row_number().over(newest_first))
            .where(F.col("_count") == 1).drop("_count"))


def stock_cover_days(stock_levels: DataFrame, shop_orders: DataFrame, order_lines: DataFrame, days: int = 90) -> DataFrame:
    """Days that the current stock lasts at the demand of the last ``days`` days with orders in the data."""
    orders = latest_orders(shop_orders).select(F.col("id").alias("order_id"), "location_id", F.to_date("created_at").alias("day"))
    last = orders.agg(F.max("day").alias("day")).scalar()
    demand = (unique_lines(order_lines).select("order_id", "product_variant_id", "quantity")
              .join(orders.where(F.col("day") > F.date_sub(last, days)), "order_id")
              .groupBy("product_variant_id", "location_id").agg(F.sum("quantity").alias("recent_units")))
    stock = current_stock(stock_levels).select("product_variant_id", "location_id", F.col("quantity_on_hand").alias("on_hand"))
    units = F.coalesce("recent_units", F.lit(0)).cast("bigint")
    return (stock.join(demand, ["product_variant_id", "location_id"], "left")
            .select("product_variant_id", "location_id", "on_hand", units.alias("recent_units"), (units / days).alias("daily_demand"))
            .withColumn("cover_days", F.when(F.col("daily_demand") > 0, F.col("on_hand").cast("double") / F.col("daily_demand"))))


def return_rates(named_sales: DataFrame, returns: DataFrame, return_items: DataFrame) -> DataFrame:
    """Units returned per unit sold, by product name and month of sale, whenever the goods came back."""
    known = returns.select(F.col("id").alias("return_id")).distinct()
    returned = (return_items.dropDuplicates(["id"]).join(known, "return_id", "left_semi")
                .groupBy(F.col("order_item_id").alias("item_id")).agg(F.sum("quantity").alias("returned")))
    units = F.sum("quantity").cast("bigint")
    return (named_sales.where(F.col("product").isNotNull()).join(returned, "item_id", "left")
            .groupBy("product", F.trunc("date", "month").alias("month"))
            .agg(units.alias("sold_units"), F.coalesce(F.sum("returned"), F.lit(0)).cast("decimal(38,3)").alias("returned_units"))
            .withColumn("return_rate", F.when(F.col("sold_units") > 0, F.col("returned_units").cast("double") / F.col("sold_units"))))


def stock_at_sale(shop_orders: DataFrame, order_lines: DataFrame, stock_levels: DataFrame, span: str = "month") -> DataFrame:
    """The last stock count before each sale, and what was left of it after the sale.

    Each line meets the latest earlier count of its variant at the order's
    location. ``sold_since`` sums the units sold there after that count, this
    sale and others of the same moment included. Lines without an earlier count
    or without a location keep NULLs.

    Lines and counts of a variant and location are looked up within one ``span``
    of time each, so a variant with a tenth of all sales is spread over many
    tasks. What earlier spans leave behind (units sold and the last count) is
    carried over in one short row per span.
    """
    orders = latest_orders(shop_orders).select(F.col("id").alias("order_id"), "location_id", F.col("created_at").alias("at"))
    sold = (unique_lines(order_lines).select(F.col("id").alias("item_id"), "order_id", "product_variant_id", "quantity")
            .join(orders, "order_id").drop("order_id"))
    place = ["product_variant_id", "location_id"]
    counts = (stock_levels.select(*place, F.col("updated_at").alias("at"), F.col("quantity_on_hand").alias("on_hand"))
              .dropDuplicates([*place, "at"]).withColumn("is_count", F.lit(True)))
    placed = F.col("product_variant_id").isNotNull() & F.col("location_id").isNotNull()
    events = (sold.where(placed).withColumn("is_count", F.lit(False)).unionByName(counts, allowMissingColumns=True)
              .withColumn("span", F.date_trunc(span, "at")))

    by_span = Window.partitionBy(*place, "span")
    sold_before = F.coalesce(F.sum("quantity").over(by_span.orderBy("at")), F.lit(0))  # sales of the same moment included
    count = F.when(F.col("is_count"), F.struct(F.col("at").alias("counted_at"), "on_hand", "sold"))
    # A count of the same moment stands behind the sale and is not seen by it.
    seen = events.withColumn("sold", sold_before).withColumn("count", F.max(count).over(by_span.orderBy("at", "is_count").rowsBetween(Window.unboundedPreceding, 0)))

    earlier = Window.partitionBy(*place).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (seen.groupBy(*place, "span").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"), F.max("count").alias("last"))
             .withColumn("before", F.coalesce(F.sum("units").over(earlier), F.lit(0)))
             .withColumn("carried", F.max(F.when(F.col("last").isNotNull(), F.struct(
                 "last.counted_at", "last.on_hand", (F.col("last.sold") + F.col("before")).alias("sold")))).over(earlier))
             .select(*place, "span", "before", "carried"))
    total = F.col("sold") + F.col("before")
    found = (seen.where("NOT is_count").join(spans, [*place, "span"])
             .withColumn("last", F.coalesce(F.when(F.col("count").isNotNull(), F.struct(
                 "count.counted_at", "count.on_hand", (F.col("count.sold") + F.col("before")).alias("sold"))), "carried"))
             .select("item_id", *place, F.col("at").alias("sold_at"), "last.counted_at", "last.on_hand",
                     (total - F.col("last.sold")).alias("sold_since")))
    rest = sold.where(~placed).select("item_id", *place, F.col("at").alias("sold_at"))
    return found.unionByName(rest, allowMissingColumns=True).withColumn(
        "remaining", (F.col("on_hand") - F.col("sold_since")).cast("decimal(38,3)"))


def replenishment_plan(stock_levels: DataFrame, locations: DataFrame) -> DataFrame:
    """Which warehouse sends how much of each variant to which store that is below its reorder point.

    Stores are served in order of their ids, each from the warehouses in order of
    theirs. Laid end to end in that order, what stores lack and what warehouses can
    spare are two rows of intervals, and a transfer is where two of them overlap.
    Inactive locations and unknown quantities take no part; a reorder point that
    is no whole number is none.
    """
    active = locations.where("is_active").select(F.col("id").alias("location_id"), "location_type")
    point = trimmed(F.col("reorder_point"))
    point = F.when(point.rlike("^[0-9]+$"), point.try_cast("decimal(28,3)"))
    stock = current_stock(stock_levels).where("quantity_on_hand IS NOT NULL").join(active, "location_id")

    def row_of(kind: str, amount: F.Column, name: str) -> DataFrame:
        upto = F.sum("amount").over(Window.partitionBy("product_variant_id").orderBy("location_id"))
        return (stock.where(F.col("location_type") == kind).select("product_variant_id", "location_id", amount.cast("decimal(28,3)").alias("amount"))
                .where("amount > 0").withColumn("end", upto)
                .select("product_variant_id", F.col("location_id").alias(f"{name}_location_id"), (F.col("end") - F.col("amount")).alias(f"{name}_start"), F.col("end").alias(f"{name}_end")))

    lacking = row_of("store", point - F.col("quantity_on_hand"), "to")
    spare = row_of("warehouse", F.col("quantity_on_hand") - F.coalesce(point, F.lit(0)), "from")
    quantity = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    return (spare.join(lacking, "product_variant_id").withColumn("quantity", quantity.cast("decimal(38,3)")).where("quantity > 0")
            .select("product_variant_id", "from_location_id", "to_location_id", "quantity"))


def net_sales(sales: DataFrame, shop_orders: DataFrame, returns: DataFrame, return_items: DataFrame) -> DataFrame:
    """Each sale's revenue after its part of the order's discount and the refunds for goods sent back.

    The discount is split over an order's sales by revenue, in whole cents: each
    sale gets the difference of two running totals rounded down, so every part is
    less than a cent off and all parts sum to the discount. Without revenue above
    0 the first sale carries it.
    """
    cents = lambda c: (F.col(c) * 100).cast("decimal(19,0)")
    discounts = latest_orders(shop_orders).select(F.col("id").alias("order_id"), F.coalesce("discount_amount", F.lit(0)).alias("discount"))
    order = Window.partitionBy("order_id")
    known = returns.select(F.col("id").alias("return_id")).distinct()
    refunds = (return_items.dropDuplicates(["id"]).join(known, "return_id", "left_semi")
               .groupBy(F.col("order_item_id").alias("item_id")).agg(F.sum(F.col("quantity") * F.col("unit_refund_amount")).alias("refund")))
    sold = (sales.select("item_id", "order_id", "product_id", "date", "revenue").join(discounts, "order_id")
            .withColumn("whole", F.sum(cents("revenue")).over(order).cast("decimal(19,0)"))
            .withColumn("upto", F.sum(cents("revenue")).over(order.orderBy("item_id")).cast("decimal(19,0)"))
            .withColumn("first", F.row_number().over(order.orderBy("item_id")) == 1))
    product = lambda upto: (cents("discount") * upto).cast("decimal(38,0)")
    floor = lambda a: F.call_function("div", a - F.pmod(a, F.col("whole")), F.col("whole"))
    before = (F.col("upto") - cents("revenue")).cast("decimal(19,0)")
    share = (F.when(F.col("whole") > 0, (floor(product(F.col("upto"))) - floor(product(before))).cast("decimal(19,0)"))
             .when(F.col("first"), cents("discount")).otherwise(0))
    return (sold.withColumn("discount_share", (share / 100).cast("decimal(18,2)")).join(refunds, "item_id", "left")
            .withColumn("refund", F.coalesce("refund", F.lit(0)).cast("decimal(38,5)"))
            .select("item_id", "order_id", "product_id", "date", "revenue", "discount_share", "refund",
                    (F.col("revenue") - F.col("discount_share") - F.col("refund")).cast("decimal(38,5)").alias("net_revenue")))
