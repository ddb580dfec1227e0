"""Session construction and the shared folder that stage outputs live in."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session setting naming the folder where jobs write their tables.
WORKSPACE_CONF = "spark.panelcast.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelcast") -> SparkSession:
    """A session tuned for the pipeline: AQE on, UI off, UTC, Arrow transfer, a checkpoint folder."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # The panel is dealt out by item, which also serves joins on item and month.
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("PANELCAST_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context; only when neither names a
    folder is a fresh one made and registered. That works for a local master only:
    a cluster's executors can't share a folder of the driver's machine.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="panelcast-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def workspace(spark: SparkSession) -> str:
    """Folder for tables written by jobs: the session setting, else a folder under the checkpoint root."""
    configured = spark.conf.get(WORKSPACE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_root(spark).rstrip("/") + "/panelcast-workspace"
    spark.conf.set(WORKSPACE_CONF, base)
    return base


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Path of a named output table under ``root`` or the workspace."""
    return f"{(root or workspace(spark)).rstrip('/')}/{name}"
