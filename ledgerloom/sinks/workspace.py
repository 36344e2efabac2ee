"""Where jobs write their tables.

Jobs that materialise results write under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), one fresh sub-folder per run, so that
lineage is cut by a written table that every executor can read.  Nothing is
ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerloom/{job}/{uuid.uuid4().hex}"
