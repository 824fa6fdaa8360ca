"""Profiling of loaded tables: overviews, distributions, NULLs, shares, integrity and repeats.

Every profile scans the table as loaded, repeats and versions included. Counts
for many columns are computed in one aggregate, never one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bosun.operators.loyalty import percent_of_total
from bosun.operators.ordering import exact_percentiles

PERCENTILE_FRACTIONS = (0.25, 0.5, 0.75, 0.99)


def _mean(c: F.Column) -> F.Column:
    return F.sum(c).cast("double") / F.count(c)


def table_overview(df: DataFrame, time_col: str = "created_at", value_col: str = "total") -> DataFrame:
    """Row count, first and last time, and least, greatest and mean value."""
    v = F.col(value_col)
    return df.agg(F.count(F.lit(1)).alias("rows"), F.min(time_col).alias("first_time"),
                  F.max(time_col).alias("last_time"), F.min(v).alias(f"min_{value_col}"),
                  F.max(v).alias(f"max_{value_col}"), _mean(v).alias(f"mean_{value_col}"))


def column_count(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Number of columns of each table, read from its schema (no data is scanned)."""
    rows = [(name, len(df.columns)) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table string, columns int")


def distribution_summary(df: DataFrame, value_col: str = "total",
                         fractions: Sequence[float] = PERCENTILE_FRACTIONS) -> DataFrame:
    """Extremes, exact interpolated percentiles, mean, sample deviation and coefficient of variation.

    The values are sorted in parallel rather than buffered in one aggregate, so
    the exact answer stays affordable for order tables of any size.
    """
    stats = exact_percentiles(df, value_col, fractions)
    mean, sd = stats["mean"], stats["stddev"]
    cv = sd / mean if (sd is not None and mean) else None
    names = [f"p{round(f * 100)}" for f in fractions]
    schema = ", ".join(["min double", *[f"{n} double" for n in names],
                        "max double, mean double, stddev double, cv double"])
    row = (stats["min"], *stats["percentiles"], stats["max"], mean, sd, cv)
    return df.sparkSession.createDataFrame([row], schema)


def null_counts(df: DataFrame) -> DataFrame:
    """NULLs per column, all counted in one scan, as one row per column."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], [F.col(f"`{c}`") for c in df.columns], "column", "nulls")


def nulls_by_group(df: DataFrame, group_col: str = "channel", col: str = "salesperson_id") -> DataFrame:
    """Rows and NULLs of ``col`` per group value, largest group first (NULL group last on ties)."""
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("rows"),
                                      F.count_if(F.col(col).isNull()).alias(f"null_{col.removesuffix('_id')}"))
    largest_first = Window.orderBy(F.col("rows").desc(), F.col(group_col).asc_nulls_last())
    return counts.withColumn("position", F.row_number().over(largest_first))


def value_shares(df: DataFrame, col: str = "status", count_name: str = "orders") -> DataFrame:
    """Count and percent of all rows per value (one decimal, halves away from zero), largest first.

    The result has one row per distinct value of a categorical column, so the
    share and the position are taken over that small aggregate.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    largest_first = Window.orderBy(F.col(count_name).desc(), F.col(col).asc_nulls_last())
    return counts.select(col, count_name,
                         percent_of_total(F.col(count_name), F.sum(count_name).over(Window.partitionBy()))
                         .alias("percent"),
                         F.row_number().over(largest_first).alias("position"))


def conditional_mean(df: DataFrame, value_col: str = "total",
                     statuses: Sequence[str] = ("paid", "confirmed")) -> DataFrame:
    """Mean value over all rows beside the mean over rows with the given statuses."""
    v = F.col(value_col)
    kept = F.when(F.col("status").isin(*statuses), v)
    return df.agg(_mean(v).alias("mean_all"), _mean(kept).alias("mean_paid_confirmed"))


def counts_by_year(df: DataFrame, time_col: str = "created_at", count_name: str = "orders") -> DataFrame:
    """Rows per calendar year that occurs."""
    return df.groupBy(F.year(time_col).alias("year")).agg(F.count(F.lit(1)).alias(count_name))


def link_integrity(name: str, child: DataFrame, key: str, parent: DataFrame,
                   parent_key: str = "id") -> DataFrame:
    """Child rows, NULL keys and orphan keys of one foreign-key link.

    Children are first counted per key, so a hot key is a single row before
    the join with the distinct parent keys.
    """
    per_key = child.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(parent_key).alias("_key")).distinct().withColumn("_found", F.lit(True))
    joined = per_key.join(parents, "_key", "left")
    return joined.agg(
        F.lit(name).alias("link"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                   F.lit(0)).cast("bigint").alias("orphans"))


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Links of the sales chain: child table, key column, parent table.
SALES_CHAIN_LINKS = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_variant_id", "product_variants"),
    ("product_variants", "product_id", "products"),
    ("products", "category_id", "categories"),
    ("products", "brand_id", "brands"),
    ("shop_orders", "customer_id", "customers"),
    ("shop_orders", "location_id", "locations"),
    ("addresses", "customer_id", "customers"),
)


def referential_integrity_report(tables: Mapping[str, DataFrame], links=SALES_CHAIN_LINKS) -> DataFrame:
    """One row per link: child rows, NULL keys and keys matching no parent id."""
    return _union_all([link_integrity(f"{child}.{key}", tables[child], key, tables[parent])
                       for child, key, parent in links])


def repeat_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (NULLs equal) and distinct non-NULL first-column values.

    Grouping by every column yields the distinct rows with their multiplicity,
    from which all three counts follow in one more aggregate.
    """
    first = df.columns[0]
    cols = [F.col(f"`{c}`") for c in df.columns]
    distinct_rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return distinct_rows.agg(F.lit(name).alias("table"),
                             F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                             F.count(F.lit(1)).alias("distinct_rows"),
                             F.count_distinct(F.col(f"`{first}`")).alias("distinct_keys"))


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _union_all([repeat_profile(name, df) for name, df in tables.items()])
