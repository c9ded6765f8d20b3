"""Session settings and the shared work folder of a job.

Jobs that write intermediate tables or streaming progress put them under the
folder the cluster names in ``spark.checkpoint.dir``; this module reads it
from the session and never picks a machine-local folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing
# of shuffle partitions, skew-join splitting, broadcast conversion from
# measured sizes) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply :data:`RECOMMENDED_CONF` to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session has none, rather than guessing
    a folder that other executors could not see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/tracelens/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage like ``checkpoint()``, but in one pass and in a
    columnar format: readers of the result get column pruning and filter
    push-down, and losing an executor afterwards costs no recomputation of
    the plan behind ``df``.  The table lives under :func:`work_dir`; ``name``
    labels it.
    """
    path = work_dir(spark, name)
    sc = spark.sparkContext
    sc.setJobDescription(f"materialise {name}")
    try:
        df.write.parquet(path)
    finally:
        sc.setJobDescription(None)
    return spark.read.schema(df.schema).parquet(path)
