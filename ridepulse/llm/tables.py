"""Joins against lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.sources.steps import saved

BROADCAST_ROWS = 1_000_000


def without_ids(docs: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """The rows of ``docs`` whose id is not in ``ids``; rows without an id stay.

    Up to a million ids are sent to every executor, so that the texts stay where they are. More
    are joined by a shuffle.
    """
    listed, _ = saved(ids.select(id_column).where(F.col(id_column).isNotNull()).distinct(), "ids")
    small = listed.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(listed) if small else listed, id_column, "left_anti").select(*docs.columns)
