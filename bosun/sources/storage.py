"""Tables that a job writes part way, in the folder the whole cluster shares.

A written table cuts the lineage: when an executor is lost, later stages read
the files again instead of repeating the work behind them.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bosun.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no earlier run has used, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and return a reader of it."""
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
