"""Session settings the jobs rely on, and where jobs may write scratch data."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job assumes.

    Times are read and bucketed in UTC, and ANSI mode stays on so that an
    overflowing 64-bit total raises instead of wrapping. JSON objects may repeat a
    member, and the last one counts. Stream state lives on disk,
    since some jobs remember every message. Python workers get texts a few megabytes at a
    time, however long they are.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``; it must be
    reachable by every executor. Only when the session leaves it unset (local
    runs and tests) is a private temporary folder created and registered; any
    other session without the setting raises ValueError.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"{CHECKPOINT_DIR_KEY} must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="streamlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
