"""Where jobs keep their result tables and checkpoints.

Result tables go to a folder the caller names. When none is given, jobs use a fresh
folder under the session's `spark.checkpoint.dir`, the shared location a cluster
names for this purpose; nothing is ever written to a machine-local temporary path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
    return root.rstrip("/")


def default_warehouse(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/portico/{job}-{uuid.uuid4().hex[:12]}"
