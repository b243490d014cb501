"""Intermediate results in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import checkpoint_root, run_folder


def kept(frame: DataFrame) -> DataFrame:
    """Compute a frame once and cut its lineage, so that a lost executor costs no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The same for wide or large frames: a Parquet copy, read back by column."""
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
