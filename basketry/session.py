"""Session-level helpers: reading named tables and choosing shared scratch space.

Jobs that write intermediate tables or checkpoints use the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).  It is read from the session;
only when the session names none is a folder under the warehouse used, which
is also a location the cluster shares.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables of a folder, read by name (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt out over as many tasks as the session's ``spark.basketry.inputPartitions`` says; unset, unchanged.

    For inputs stored as a few large row groups, which few tasks would read,
    where costly per-row work starts.  Larger tables need no such setting.
    """
    tasks = df.sparkSession.conf.get("spark.basketry.inputPartitions", None)
    return df.repartition(int(tasks)) if tasks and not df.isStreaming else df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session without one gets a folder under its warehouse in local mode;
    on a cluster that folder may lie on one machine, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = posixpath.join(warehouse, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder (not created)."""
    return posixpath.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once as Parquet in the shared folder and read back.

    Cuts the lineage like a checkpoint, in compressed columns: later steps
    read what they need, and a lost executor repeats none of the work.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
