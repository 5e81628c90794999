"""Where tables are read from and where jobs may write their intermediate output.

Jobs that must write (staging, archives, round trips, stream checkpoints) write
below the session's checkpoint folder, which on a cluster is a shared
filesystem that every executor and a restarted driver can see. Each run takes a
fresh sub-folder, so no run ever overwrites another run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a table folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named Parquet table from a table folder."""
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a
    local-mode session without one gets a fresh temporary folder, since there a
    single machine is the whole cluster; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        # Make DataFrame.checkpoint() use the named folder as well.
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
            "that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="trendlake-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/trendlake/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a Parquet table below the session's checkpoint folder and read
    back, so that later steps neither repeat its work nor depend on the executors that did it."""
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
