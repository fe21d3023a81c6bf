"""Session helpers: a tuned local session and the shared scratch folder.

Jobs that need to cut lineage or stage files write under the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared storage
(HDFS, S3, ...); only a local-mode session without the setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "vidlake", memory: str = "12g"
) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    scratch_root(spark)
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a new local folder only in local mode when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running vidlake jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="vidlake-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A folder name under the scratch root that no other run uses."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, computed once into a new scratch folder.

    Unlike after a checkpoint, Spark knows their size: it joins a large table with a short list without moving the table.
    """
    place = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)
