"""Spark session settings the library relies on."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution with skew handling.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "profitloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts, stream checkpoints and staged tables.

    Read from the session's ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context).  Only a local-mode session without one gets a
    fresh local folder; on a cluster a missing setting is an error, so state is
    never written to a machine-local folder."""
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc._jsc.sc().getCheckpointDir()
        path = current.get() if current.isDefined() else None
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="profitloom-ckpt-")
    sc.setCheckpointDir(path)
    return path.rstrip("/")


def local_test_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """Session for tests and local runs: small shuffle fan-out, no UI, and a
    fresh local checkpoint folder unless one is given."""
    return build_session(
        f"local[{cores}]",
        **{
            "spark.checkpoint.dir": checkpoint_dir or tempfile.mkdtemp(prefix="profitloom-ckpt-"),
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.driver.memory": os.environ.get("PROFITLOOM_DRIVER_MEMORY", "8g"),
            "spark.sql.execution.arrow.pyspark.enabled": "true",
        },
    )
