"""Session settings and working folders for the jobs.

Jobs compute UTC dates and UTC batch ids, so every job pins the session time
zone to UTC. Jobs that write layers (raw, operational, marts, stage tables)
write under a run folder inside the shared folder the cluster names in
``spark.checkpoint.dir``; that same folder receives ``checkpoint()`` output.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.quakeline.lake.root"


def build_session(master: str = "local[*]", app: str = "quakeline", **conf: str) -> SparkSession:
    """Build a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; the UI stays off for batch runs.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session to UTC, so dates and batch ids are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It comes from ``spark.checkpoint.dir``. Only when the session names none
    and runs in local mode is a local folder taken; a cluster must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quakeline-ckpt-"))
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root under which jobs keep their layers: a setting, else the checkpoint folder."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/lake"


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, unique to this run."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
