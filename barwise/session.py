"""Session-level helpers: where jobs may write intermediate and output tables.

Jobs write to the shared folder that the cluster names in `spark.checkpoint.dir`, never to a
machine-local folder.  Each run takes a fresh sub-folder, so concurrent or retried runs never
overwrite each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads `spark.checkpoint.dir` (or the context's checkpoint folder).  A session without one
    uses a folder under its SQL warehouse, which a cluster keeps on shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_barwise_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set `fallback` only where none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = fallback
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/barwise/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of an intermediate by writing it as Parquet to the shared folder.

    The plan runs once (a reliable `checkpoint()` would run it twice unless cached), a lost
    executor does not force the upstream plan to be recomputed, and later plans start from a
    short lineage with Parquet pushdown and pruning.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/barwise/stages/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
