"""Session settings the library is tuned for, and shared-storage locations.

The caller owns the session. ``recommended_conf`` lists the settings the jobs
rely on (ANSI arithmetic, adaptive execution with skew-join splitting), and
``build_session`` applies them for local runs and tests.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "bosun", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; shuffle partitions stay the cluster's unless given."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder that the cluster names in ``spark.checkpoint.dir``.

    On one machine, where every folder is shared, one under the warehouse serves if none is set.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(configured or warehouse_path(spark, "_checkpoints"))
    return context.getCheckpointDir()


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    """A location under the session's warehouse folder, the shared home of stored tables."""
    return "/".join([spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), *parts])
