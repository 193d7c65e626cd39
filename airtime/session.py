"""Session-level settings the jobs rely on: the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_token() -> str:
    """A fresh, time-ordered token for folder names (UTC microseconds + random suffix)."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a folder of this run is created and set;
    on a cluster the setting is required, since executors must share the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="airtime-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/airtime/{purpose}-{new_token()}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write to a new folder in the shared scratch space and read it back.

    Later steps then start from files that outlive any executor, and read only the columns they use.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
