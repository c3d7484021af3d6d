"""Disk space that a running job no longer needs."""

from __future__ import annotations

import gc

from pyspark.sql import SparkSession


def free_disk(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and checkpoints that nothing refers to any more.

    It does so when its driver collects garbage, which a job with large files but few objects on
    the driver may otherwise not see until it ends.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
