"""Session helpers: a local session for tests and benchmarks, and the shared output root.

Jobs never write to a machine-local temporary folder.  Every job output goes under the
shared folder the cluster names in ``spark.checkpoint.dir`` (or the SparkContext's
checkpoint directory).  Without either a cluster job stops with an error; a local session, whose
driver and executors are one process, uses the SQL warehouse folder.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "spendlens", checkpoint_dir: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, streaming checkpoints and lineage cuts."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        root = spark.conf.get("spark.sql.warehouse.dir")  # driver and executors are one process
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def job_output(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh output folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/spendlens/{job}/{run_id or uuid.uuid4().hex}"


def store_location(spark: SparkSession, store: str) -> str:
    """A stable location for an append-only store (for example the prediction log)."""
    return f"{shared_root(spark)}/spendlens/stores/{store}"


def materialize(df):
    """Cut the lineage of a frame that several jobs reuse: a reliable checkpoint in the
    session's checkpoint directory when one is set, else an in-memory cache."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.cache()
