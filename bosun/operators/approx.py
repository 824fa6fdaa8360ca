"""Approximate answers for order and catalogue sizes where exact ones cost too much.

Each keeps every input row; only the statistic is estimated, with a stated bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.operators.profile import PERCENTILE_FRACTIONS

# percentile_approx accuracy: rank error at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# Hashed values that a distinct-count sketch holds, as a power of two.
SKETCH_LOG_ENTRIES = 14


def approx_quantiles(df: DataFrame, value_col: str = "total",
                     fractions: Sequence[float] = PERCENTILE_FRACTIONS,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Quantiles from mergeable sketches: every result is an input value within 1/accuracy in rank."""
    v = F.col(value_col).cast("double")
    sketch = F.percentile_approx(v, list(fractions), accuracy).alias("q")
    names = [f"p{round(f * 100)}" for f in fractions]
    return df.agg(sketch).select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_buyers(named_sales: DataFrame, log_entries: int = SKETCH_LOG_ENTRIES) -> DataFrame:
    """Distinct customers per product name from one theta sketch per product.

    A sketch holds up to 2^log_entries hashed customers and is exact until it is
    full; beyond that its standard error is about 1 / sqrt(2^log_entries). Partial
    sketches merge, so distinct pairs are never shuffled.
    """
    rows = named_sales.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
    sketch = F.theta_sketch_agg("customer_id", log_entries)
    return rows.groupBy("product").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("buyers"))
