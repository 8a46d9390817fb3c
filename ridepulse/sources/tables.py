"""Readers of the landed tables, in batch and as file streams, always with a declared schema.

A table lives at ``<data_dir>/<name>.parquet``, which may be one file or a folder of files.
Declaring the schema skips footer inference over many files and keeps a stream's schema fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ridepulse.schemas import (
    DRIVER_UPDATE_SCHEMA,
    HOUR_RULES_SCHEMA,
    MESSAGE_SCHEMA,
    RATE_CARD_SCHEMA,
    RIDE_SCHEMA,
    ROSTER_SCHEMA,
)
from ridepulse.sources import fs

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "rides": RIDE_SCHEMA,
    "driver_updates": DRIVER_UPDATE_SCHEMA,
    "ride_messages": MESSAGE_SCHEMA,
    "driver_messages": MESSAGE_SCHEMA,
    "drivers": ROSTER_SCHEMA,
    "rate_card": RATE_CARD_SCHEMA,
    "hour_rules": HOUR_RULES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Batch read of a landed Parquet table with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one of the project's tables from a data folder."""
    return parquet_scan(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table as a file stream: new files become new micro-batches.

    A file source watches a folder or a glob; a table stored as a single file is read through a
    one-file glob of its own name.
    """
    source = path.rstrip("/")
    if fs.is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def stream_named_table(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name], max_files_per_trigger)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of several batches aligned by column name: repeats stay, and a column missing
    from a batch is null in its rows."""
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
