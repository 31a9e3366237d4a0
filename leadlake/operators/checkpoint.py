"""Reliable checkpoints in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str:
    """The session's checkpoint folder: the one set on the context, else ``spark.checkpoint.dir``."""
    sc = df.sparkSession.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read more than once (a table and an aggregate over it), so it
    is computed once; lost executors then re-read the stored files instead of recomputing.
    """
    checkpoint_dir(df)
    return df.checkpoint(eager=True)
