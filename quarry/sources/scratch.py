"""Shared scratch space for checkpoints, stream sinks and staged tables.

Everything a job writes outside the catalog goes under the folder named by
``spark.checkpoint.dir``: on a cluster that is shared storage every executor
can reach, so lineage cuts, stream checkpoints and sink tables survive the
loss of an executor.  Each run takes a fresh, uniquely named sub-folder, so
no job ever needs to delete an earlier run's files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's scratch files.

    Reads ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    SparkContext).  A local-mode session with neither gets a private folder,
    which is also registered as its checkpoint folder; a cluster session
    without the setting is an error, because node-local folders would not
    survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at shared storage "
                    "(for example an HDFS or object-store folder)"
                )
            root = tempfile.mkdtemp(prefix="quarry-")
            sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never-used path under the work root, named after its purpose."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under the work root and read again: later
    steps neither repeat its work nor carry its plan along."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
