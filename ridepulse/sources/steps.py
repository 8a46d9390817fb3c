"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridepulse.session import work_dir


def saved(frame: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The frame written to the shared work folder and read back, and its path.

    This computes it once and ends its lineage, so a lost executor costs no earlier step.
    """
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path), path
