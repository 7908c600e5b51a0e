"""Lineage cuts for intermediates that several branches of a plan reuse.

A DataFrame used by several downstream branches is re-planned and
re-computed once per branch.  For multi-pass plans this multiplies both
planning time and work, so those intermediates are written once with
``checkpoint()`` to the session's checkpoint folder
(``spark.checkpoint.dir``, a shared, reliable location on a cluster).  The
written copy also survives the loss of executors without recomputation.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session in local mode without one gets a new temporary folder.  On a
    cluster the folder has to be shared by all machines, so a missing setting
    is an error there.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="clickpath-checkpoints-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading the written copy."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    Takes less room than :func:`cut_lineage` for wide rows, and later steps read
    only the columns they need.
    """
    path = os.path.join(ensure_checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
