"""Intermediate results on the session's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tiffin.session import checkpoint_root, new_run_folder


def checkpointed(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage; for small or row-wise results."""
    context = frame.sparkSession.sparkContext
    root = checkpoint_root(frame.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return frame.checkpoint()


def staged(frame: DataFrame, label: str) -> DataFrame:
    """Write a frame as a Parquet table under the checkpoint folder and read it back."""
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
