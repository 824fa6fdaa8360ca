"""Access to the retailer's exported tables stored as one Parquet dataset per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# The ERP tables the analyses and the ingest work on.
ERP_TABLES = (
    "shop_orders", "order_lines", "product_variants", "products", "categories", "brands",
    "locations", "customers", "addresses", "attributes", "variant_attribute_values",
)

# Counts of stock and goods taken back, which come in exports of their own.
RETURN_TABLES = ("stock_levels", "returns", "return_items")


# Beside ingested tables lies a log that says where the current version of each is stored.
INGEST_LOG = "_ingest_log"
INGEST_LOG_SCHEMA = ("table string, path string, length bigint, modified timestamp, columns int, "
                     "rows bigint, stored string, run_id string, logged_at timestamp")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(hadoop_path)


def ingested_tables(spark: SparkSession, folder: str) -> dict[str, Row]:
    """The last log entry of each table ingested into ``folder``; empty if none was."""
    path = f"{folder.rstrip('/')}/{INGEST_LOG}"
    if not path_exists(spark, path):
        return {}
    log = spark.read.schema(INGEST_LOG_SCHEMA).parquet(path)
    last = log.groupBy("table").agg(F.max_by(F.struct(*log.columns), F.struct("logged_at", "stored")).alias("last"))
    return {r["table"]: r["last"] for r in last.collect()}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RetailTables:
    """Lazily opened tables of one export folder, read at most once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def ingested(self) -> dict[str, Row]:
        return ingested_tables(self.spark, self.folder)

    def table(self, name: str) -> DataFrame:
        """The table of this name: its current ingested version, or else ``<folder>/<name>.parquet``."""
        if name in self.ingested:
            return self.spark.read.parquet(self.ingested[name].stored)
        return read_table(self.spark, self.folder, name)

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self.table("order_lines")

    @cached_property
    def product_variants(self) -> DataFrame:
        return self.table("product_variants")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def brands(self) -> DataFrame:
        return self.table("brands")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("locations")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def addresses(self) -> DataFrame:
        return self.table("addresses")

    @cached_property
    def attributes(self) -> DataFrame:
        return self.table("attributes")

    @cached_property
    def variant_attribute_values(self) -> DataFrame:
        return self.table("variant_attribute_values")

    def all_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in ERP_TABLES}
