"""Where jobs keep their tables: folders under the cluster's shared checkpoint folder.

Jobs never use a machine-local temporary folder.  The shared folder is the one the
cluster names in ``spark.checkpoint.dir``; it is read from the running session.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with setCheckpointDir)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def stable_location(spark: SparkSession, *parts: str) -> str:
    """A fixed folder under the shared root; reruns of a job find their own earlier state."""
    return "/".join([shared_root(spark), "larder", *parts])


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the shared root, unique to this call."""
    tag = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    return "/".join([shared_root(spark), "larder", *parts, tag])
