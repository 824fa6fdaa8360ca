"""Fact arithmetic, naming rule, address choice and order-grain metrics, with hand-made rows."""

from decimal import Decimal

from pyspark.sql import functions as F
from bosun.operators import loyalty, star
from bosun.operators.cleaning import latest_orders
from tests import builders as b


def test_margin_is_price_gap_times_quantity(spark):
    o = b.orders(spark, [(1, 7, "pos", "paid", 19, "2024-01-01 10:00:00")])
    ln = b.lines(spark, [(10, 1, 100, 2, 10, 19), (11, 1, 101, 1, 5, 5), (11, 1, 101, 1, 5, 5)])
    v = b.variants(spark, [(100, 1, 6), (101, 1, 4)])
    p = b.products(spark, [(1, "Rope 12", 3, 4)])
    fact = {r["item_id"]: r for r in star.fact_sales(o, ln, v, p).collect()}
    assert set(fact) == {10, 11}
    assert fact[10]["margin"] == Decimal("8.00") and fact[10]["revenue"] == Decimal("19.00")
    assert fact[10]["cost"] == Decimal("12.00")
    assert {r["product_id"] for r in fact.values()} == {1}


def test_latest_order_version_wins(spark):
    o = b.orders(spark, [(1, 7, "pos", "draft", 10, "2024-01-01 10:00:00", "2024-01-01 10:00:00"),
                         (1, 7, "pos", "paid", 10, "2024-01-01 10:00:00", "2024-01-02 10:00:00"),
                         (1, 7, "pos", "paid", 10, "2024-01-01 10:00:00", "2024-01-02 10:00:00")])
    rows = latest_orders(o).collect()
    assert len(rows) == 1 and rows[0]["status"] == "paid"


def test_primary_address_choice(spark):
    customers = spark.createDataFrame(
        [(1, "A", None, "individual", True), (2, "B", None, "company", True), (3, "C", None, None, False),
         (3, "C", None, None, False)],
        "id bigint, legal_name string, trade_name string, person_type string, is_active boolean")
    addresses = spark.createDataFrame(
        [(10, 1, None, "Nulltown", "SP"), (11, 1, False, "Falsetown", "RJ"), (12, 1, True, "Truetown", "MG"),
         (20, 2, True, "Second", "BA"), (21, 2, True, "First", "PR")],
        "id bigint, customer_id bigint, is_primary boolean, city string, state string")
    rows = {r["customer_id"]: r for r in star.dim_customers(customers, addresses).collect()}
    assert len(rows) == 3
    assert rows[1]["city"] == "Truetown" and rows[2]["city"] == "Second" and rows[3]["city"] is None


def test_metrics_use_order_grain(spark):
    o = b.orders(spark, [(1, 5, "pos", "paid", 100, "2024-01-01 10:00:00"),
                         (2, 5, "pos", "paid", 200, "2024-01-02 10:00:00"),
                         (3, 5, "pos", "paid", None, "2024-01-03 10:00:00"),
                         (4, None, "pos", "paid", 50, "2024-01-03 10:00:00")])
    rows = loyalty.customer_metrics(o).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["revenue"] == Decimal("300.00") and r["frequency"] == 3 and r["avg_order_value"] == 150.0


def test_loyal_ranking_breaks_ties_by_id_and_puts_null_first(spark):
    metrics = spark.createDataFrame(
        [(1, Decimal("10"), 1, 5.0), (2, Decimal("10"), 1, 5.0), (3, None, 1, None), (4, Decimal("1"), 1, 9.0)],
        "customer_id bigint, revenue decimal(38,2), frequency bigint, avg_order_value double")
    diversity = spark.createDataFrame([(1, 13), (2, 14), (3, 13), (4, 12)], "customer_id bigint, categories bigint")
    ranked = loyalty._ranked(metrics.join(diversity, "customer_id").where("categories >= 13"), 10)
    assert [r["customer_id"] for r in ranked.orderBy("position").collect()] == [3, 1, 2]


def test_percent_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, 16), (3, 8), (1, 3)], "part bigint, whole bigint")
    got = [r[0] for r in df.select(loyalty.percent_of_total(F.col("part"), F.col("whole"))).collect()]
    assert got == [6.3, 37.5, 33.3]
