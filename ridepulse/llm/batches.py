"""Text functions over Arrow batches, shared by the operators of this package."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 256  # so that a task holds few texts in Python at a time

ROWS_HANDED_OVER = 1024  # from Spark to Python at a time; both sides hold that many texts
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"

TextFunction = Callable[[str | None], tuple]
TextsFunction = Callable[[list[str | None]], list[tuple]]

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, build: Callable[[], object]) -> object:
    """What ``build`` gives, kept in this Python worker for later tasks that ask for the same key.

    A worker keeps one thing only. Workers outlive a job, and the tables of an earlier one would
    take the memory that the next one needs.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = build()
    return _kept[key]


def forget_others(key: Hashable = None) -> None:
    """Drop what the worker keeps, unless it is for ``key``, and return unused memory."""
    if key not in _kept:
        _kept.clear()
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc holds on to freed memory
        trim(0)


def without(docs: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns of ``docs`` but for those that results will take the names of."""
    taken = {name.lower() for name in names}
    return [name for name in docs.columns if name.lower() not in taken]


def add_columns(docs: DataFrame, fields: str, start: Callable[[], TextFunction],
                text_column: str = "text", keeps: Hashable = None) -> DataFrame:
    """Each row with new columns computed from its text.

    ``fields`` is the DDL of the new columns. ``start`` runs once in a task and returns the
    function from a text (or None) to the new values. The other columns pass through; one named
    like a new column is replaced by it. ``keeps`` is the key under which ``start`` keeps things.
    The step is opaque to the optimizer, so a later filter never makes it run twice.
    """
    def start_all() -> TextsFunction:
        function = start()
        return lambda texts: [function(text) for text in texts]

    return add_columns_at_once(docs, fields, start_all, text_column, keeps)


def add_columns_at_once(docs: DataFrame, fields: str, start: Callable[[], TextsFunction],
                        text_column: str = "text", keeps: Hashable = None) -> DataFrame:
    """Like ``add_columns``, with a function that takes a list of texts and gives a list of values.

    Lowers the session's number of rows in an Arrow batch, which is made for short rows.
    """
    settings = docs.sparkSession.conf
    if not 0 < int(settings.get(ARROW_ROWS)) <= ROWS_HANDED_OVER:
        settings.set(ARROW_ROWS, str(ROWS_HANDED_OVER))
    new = StructType.fromDDL(fields)
    passed = without(docs, new.names)
    types = [to_arrow_type(field.dataType) for field in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(keeps)
        function = start()
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches
                      for at in range(0, len(whole), ROWS_AT_ONCE)):
            rows = function(batch.column(text_column).to_pylist())
            values = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, passed), *values], names=[*passed, *new.names])

    return docs.mapInArrow(run, StructType([*(docs.schema[name] for name in passed), *new]))
