"""Small hand-made retail tables for unit tests (all rows are made up for the tests)."""

from datetime import datetime
from decimal import Decimal

ORDERS_SCHEMA = ("id bigint, order_number string, channel string, customer_id bigint, "
                 "salesperson_id bigint, location_id bigint, status string, subtotal decimal(18,2), "
                 "discount_amount decimal(18,2), total decimal(18,2), placed_at timestamp_ntz, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz")
LINES_SCHEMA = ("id bigint, order_id bigint, product_variant_id bigint, quantity int, "
                "unit_price decimal(18,2), icms_rate decimal(5,2), ipi_rate decimal(5,2), "
                "line_total decimal(18,2)")
VARIANTS_SCHEMA = "id bigint, product_id bigint, cost_price decimal(18,2)"
PRODUCTS_SCHEMA = "id bigint, name string, category_id bigint, brand_id bigint"


def dec(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def ts(text):
    return datetime.fromisoformat(text)


def orders(spark, rows):
    """rows: (id, customer_id, channel, status, total, created_at[, updated_at])."""
    out = []
    for r in rows:
        oid, cust, channel, status, total, created = r[:6]
        updated = r[6] if len(r) > 6 else created
        out.append((oid, f"N{oid}", channel, cust, None, 1, status, dec(total), None, dec(total),
                    ts(created), ts(created), ts(updated)))
    return spark.createDataFrame(out, ORDERS_SCHEMA)


def lines(spark, rows):
    """rows: (id, order_id, variant_id, quantity, unit_price, line_total)."""
    return spark.createDataFrame([(i, o, v, q, dec(p), None, None, dec(t)) for i, o, v, q, p, t in rows],
                                 LINES_SCHEMA)


def variants(spark, rows):
    """rows: (id, product_id, cost_price)."""
    return spark.createDataFrame([(i, p, dec(c)) for i, p, c in rows], VARIANTS_SCHEMA)


def products(spark, rows):
    """rows: (id, name, category_id, brand_id)."""
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)
