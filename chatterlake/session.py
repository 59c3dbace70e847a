"""Session-level helpers: UTC time handling and lineage cuts in the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Make every date, weekday and hour derived from a timestamp a UTC value.

    All platform times are UTC instants; the session zone decides how Spark renders them, so
    jobs pin it to UTC before building any plan. The machine's zone then never matters.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode runs every executor on this machine, so a local folder is shared by all.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all executors"
        )
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Iterative jobs (tree walks, PageRank) call this every round so that plans stay small and a
    lost executor recomputes at most one round. Writing a table computes the plan once (an RDD
    checkpoint of an unpersisted Dataset computes it twice: once to count, once to save).
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder, for jobs given no output location."""
    return f"{checkpoint_root(spark).rstrip('/')}/chatterlake-{purpose}-{uuid.uuid4().hex}"
