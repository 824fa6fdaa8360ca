"""Customer loyalty: order-grain metrics, category diversity and loyal-customer rankings.

Metrics are aggregated from orders alone, before any line join, so an order
counts once however many lines it has. Diversity is a distinct count over the
bought rows; its partial aggregation collapses a heavy customer's rows on the
map side before the shuffle. Top-n cuts use ``row_number() <= n``, which Spark
turns into a WindowGroupLimit that keeps at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.operators.star import MONEY_SUM

# Order-status scenarios: name and the statuses that count (None means every order).
STATUS_SCENARIOS: tuple[tuple[str, tuple[str, ...] | None], ...] = (
    ("all", None),
    ("paid_confirmed", ("paid", "confirmed")),
    ("paid", ("paid",)),
)


def _mean(values: F.Column) -> F.Column:
    """Mean of the non-NULL values as a double: exact decimal sum over the count."""
    return F.sum(values).cast("double") / F.count(values)


def customer_metrics(orders: DataFrame) -> DataFrame:
    """Revenue, order count (NULL totals included) and mean order value per non-NULL customer."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.sum("total").cast(MONEY_SUM).alias("revenue"),
                 F.count(F.lit(1)).alias("frequency"),
                 _mean(F.col("total")).alias("avg_order_value")))


def category_diversity(sales: DataFrame) -> DataFrame:
    """Distinct non-NULL category ids bought per non-NULL customer (0 when none is known)."""
    return (sales.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_distinct("category_id").alias("categories")))


def _ranked(candidates: DataFrame, n: int, partition: Sequence[str] = ()) -> DataFrame:
    order = [F.col("avg_order_value").desc_nulls_first(), F.col("customer_id").asc()]
    window = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return (candidates.withColumn("position", F.row_number().over(window))
            .where(F.col("position") <= n))


def loyal_customers(orders: DataFrame, sales: DataFrame, min_categories: int = 13,
                    n: int = 10) -> DataFrame:
    """Top ``n`` customers by mean order value among those with ``min_categories`` or more categories.

    Ties go to the lower customer id; a NULL mean ranks first.
    """
    candidates = (customer_metrics(orders).join(category_diversity(sales), "customer_id")
                  .where(F.col("categories") >= min_categories))
    return _ranked(candidates, n).select(
        "position", "customer_id", "revenue", "frequency", "avg_order_value", "categories")


def _scenario_flag(status: F.Column, statuses: tuple[str, ...] | None) -> F.Column:
    return F.lit(True) if statuses is None else status.isin(*statuses)


def _stack(df: DataFrame, keys: Sequence[str], scenarios, fields: Sequence[str]) -> DataFrame:
    """Turn per-scenario column groups ``<field>__<i>`` into one row per scenario."""
    structs = [F.struct(F.lit(name).alias("scenario"),
                        *[F.col(f"{f}__{i}").alias(f) for f in fields])
               for i, (name, _) in enumerate(scenarios)]
    return (df.select(*keys, F.explode(F.array(*structs)).alias("_s"))
            .select(*keys, "_s.*"))


def scenario_metrics(orders: DataFrame, scenarios=STATUS_SCENARIOS) -> DataFrame:
    """``customer_metrics`` under each status scenario, computed in one pass over the orders.

    Yields a row per (scenario, customer) that has at least one order in that scenario.
    """
    aggs = []
    for i, (_, statuses) in enumerate(scenarios):
        keep = _scenario_flag(F.col("status"), statuses)
        total = F.when(keep, F.col("total"))
        aggs += [F.sum(total).cast(MONEY_SUM).alias(f"revenue__{i}"),
                 F.count(F.when(keep, F.lit(1))).alias(f"frequency__{i}"),
                 _mean(total).alias(f"avg_order_value__{i}")]
    wide = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)
    return (_stack(wide, ["customer_id"], scenarios, ["revenue", "frequency", "avg_order_value"])
            .where(F.col("frequency") > 0))


def scenario_diversity(sales: DataFrame, scenarios=STATUS_SCENARIOS) -> DataFrame:
    """``category_diversity`` under each status scenario.

    The rows are first reduced to one per (customer, category) with a flag per
    scenario, so no bought row is copied per scenario before the shuffle.
    """
    flags = [F.max(_scenario_flag(F.col("status"), st)).alias(f"hit__{i}")
             for i, (_, st) in enumerate(scenarios)]
    per_category = (sales.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id", "category_id").agg(*flags))
    counts = []
    for i in range(len(scenarios)):
        hit = F.col(f"hit__{i}")
        counts += [F.count(F.when(hit & F.col("category_id").isNotNull(), F.lit(1))).alias(f"categories__{i}"),
                   F.max(hit.cast("int")).alias(f"bought__{i}")]
    wide = per_category.groupBy("customer_id").agg(*counts)
    return (_stack(wide, ["customer_id"], scenarios, ["categories", "bought"])
            .where(F.col("bought") == 1).drop("bought"))


def loyalty_by_scenario(orders: DataFrame, sales: DataFrame, scenarios=STATUS_SCENARIOS,
                        min_categories: int = 13, n: int = 10) -> DataFrame:
    """``loyal_customers`` recomputed with each scenario's orders only (metrics and diversity)."""
    candidates = (scenario_metrics(orders, scenarios)
                  .join(scenario_diversity(sales, scenarios), ["scenario", "customer_id"])
                  .where(F.col("categories") >= min_categories))
    return _ranked(candidates, n, ["scenario"]).select(
        "scenario", "position", "customer_id", "revenue", "frequency", "avg_order_value",
        "categories")


def stable_loyal_customers(rankings: DataFrame, scenario_count: int = len(STATUS_SCENARIOS)) -> DataFrame:
    """Customers present in the top list of every scenario."""
    return (rankings.groupBy("customer_id")
            .agg(F.count_distinct("scenario").alias("_scenarios"))
            .where(F.col("_scenarios") == scenario_count).select("customer_id"))


def _named_units(sales: DataFrame, categories: DataFrame, keys: Sequence[str]) -> DataFrame:
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (sales.join(names, "category_id")
            .groupBy(*keys, "category").agg(F.sum("quantity").cast("bigint").alias("units")))


def _position_by_units(units: DataFrame, partition: Sequence[str] = ()) -> Window:
    order = [F.col("units").desc(), F.col("category").asc()]
    return Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)


def category_units(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Units per category name, most first; products without a known category drop out.

    The result has one row per category name, a small fixed domain, so the
    final position is numbered in a single window.
    """
    units = _named_units(sales, categories, [])
    return units.withColumn("position", F.row_number().over(_position_by_units(units)))


def cohort_categories(sales: DataFrame, categories: DataFrame, cohort: DataFrame) -> DataFrame:
    """Units per category name bought by a cohort of customers (a top-n list, so broadcast)."""
    members = F.broadcast(cohort.select("customer_id").distinct())
    return category_units(sales.join(members, "customer_id", "left_semi"), categories)


def top_category_by_scenario(sales: DataFrame, categories: DataFrame, rankings: DataFrame,
                             scenarios=STATUS_SCENARIOS) -> DataFrame:
    """Leading category of each scenario's cohort, counting only rows that pass its status filter."""
    passes = F.lit(False)
    for name, statuses in scenarios:
        passes = F.when(F.col("scenario") == name, _scenario_flag(F.col("status"), statuses)).otherwise(passes)
    cohort = F.broadcast(rankings.select("scenario", "customer_id").distinct())
    rows = sales.join(cohort, "customer_id").where(passes)
    units = _named_units(rows, categories, ["scenario"])
    return (units.withColumn("_rank", F.row_number().over(_position_by_units(units, ["scenario"])))
            .where(F.col("_rank") == 1).select("scenario", "category", "units"))


def diversity_pass_rate(diversity: DataFrame, threshold: int = 13) -> DataFrame:
    """Customers passing and failing the diversity threshold, with their share to one decimal."""
    counts = diversity.groupBy((F.col("categories") >= threshold).alias("passes")).agg(
        F.count(F.lit(1)).alias("customers"))
    return counts.withColumn("percent", percent_of_total(F.col("customers"),
                                                         F.sum("customers").over(Window.partitionBy())))


def percent_of_total(part: F.Column, whole: F.Column) -> F.Column:
    """100 * part / whole rounded to one decimal, halves away from zero, in exact integer arithmetic."""
    tenths = F.floor((part * 2000 + whole) / (whole * 2))
    return (tenths / 10.0).cast("double")


def ticket_by_frequency(metrics: DataFrame) -> DataFrame:
    """Mean of customers' average order value per order-frequency level."""
    return (metrics.groupBy("frequency")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("avg_order_value").alias("mean_ticket")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month still buying 0, 1, 2, ... months later.

    Each customer's cohort is the month of its first order; a customer counts as
    retained in a later month when it orders in that month. ``retention`` is the
    share of the cohort's customers. Every step is an aggregate or an equi-join
    on customer, so a heavy customer is one row after map-side combining; the
    final share divides by the cohort's month-0 count, a group of at most one
    row per elapsed month.
    """
    active = (orders.where(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
              .distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offsets = (active.join(cohorts, "customer_id")
               .select("cohort_month",
                       F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                       "customer_id"))
    counts = offsets.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_customers"))
    return (counts.join(sizes, "cohort_month")
            .withColumn("retention", F.col("customers") / F.col("cohort_customers")))


def time_to_next_order(shop_orders: DataFrame, orders: DataFrame, most: int = 10) -> DataFrame:
    """Share of customers still waiting for their next order, by orders so far and days waited.

    A survival (Kaplan-Meier) estimate: the wait after a customer's last order is
    still open and counts as at risk for as long as it has lasted, up to the last
    day in ``shop_orders``. ``orders_so_far`` stops at ``most``, which stands for
    that many or more.

    Orders are counted per customer and day before anything is numbered, so a
    walk-in customer has at most one row per calendar day.
    """
    last_day = shop_orders.agg(F.max(F.to_date("created_at"))).scalar()
    days = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.to_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("n")))
    own = Window.partitionBy("customer_id").orderBy("date")
    numbered = days.select("date", F.lead("date").over(own).alias("next"), F.sum("n").over(own).alias("last"), "n").withColumn("first", F.col("last") - F.col("n") + 1)
    level = F.explode(F.sequence(F.least("first", F.lit(most)), F.least("last", F.lit(most))))
    levels = numbered.withColumn("level", level).withColumn("level", F.col("level").cast("int"))
    top = F.col("level") == F.least("last", F.lit(most))
    held = F.when(F.col("level") < most, 1).otherwise(F.col("last") - F.greatest("first", F.lit(most)) + 1)
    # All orders of a day but the last are followed by another on the same day.
    same_day = F.struct(F.lit(0).alias("day"), (held - top.cast("int")).alias("waits"), F.lit(True).alias("ended"))
    last = F.struct(F.date_diff(F.coalesce("next", last_day), "date").alias("day"), top.cast("long").alias("waits"), F.col("next").isNotNull().alias("ended"))
    waits = (levels.select("level", F.explode(F.array(same_day, last)).alias("wait")).groupBy(F.col("level").alias("orders_so_far"), "wait.day")
             .agg(F.sum("wait.waits").alias("waits"), F.coalesce(F.sum(F.when(F.col("wait.ended"), F.col("wait.waits"))), F.lit(0)).alias("returned")))
    # At most one row per level and calendar day from here on.
    longer = Window.partitionBy("orders_so_far").orderBy(F.desc("day"))
    shorter = Window.partitionBy("orders_so_far").orderBy("day")
    return (waits.withColumn("at_risk", F.sum("waits").over(longer)).where("returned > 0")
            .withColumn("share_waiting", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
            .select("orders_so_far", "day", "at_risk", "returned", "share_waiting"))
