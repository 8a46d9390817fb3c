"""Readers and maintenance of landed Parquet folders: prefix reads, file inventories, the
driver roster, compaction and date-partitioned landing."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.schemas import ROSTER_SCHEMA
from ridepulse.sources import fs

# Glob of file names ending in .parquet in any letter case.
ANY_CASE_PARQUET = "*.[pP][aA][rR][qQ][uU][eE][tT]"
DEFAULT_TARGET_FILE_BYTES = 128 * 1024 * 1024


def prefix_scan(spark: SparkSession, prefix: str, schema: T.StructType) -> DataFrame:
    """Every Parquet file under ``prefix`` at any depth, whatever the case of its extension.

    Other files (logs, markers) are ignored. No matching file, or no folder at all, gives an
    empty table with ``schema``.
    """
    if not fs.exists(spark, prefix):
        return spark.createDataFrame([], schema)
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", ANY_CASE_PARQUET)
        .parquet(prefix)
    )
    return df


def file_inventory(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One row per data file of a landed table, also of a partitioned one: file name, size on
    storage and row count, 0 for a file without rows.

    Files are listed without reading their content, and rows are counted by the path of their
    file. Markers, logs and checkpoints are left out, as in any read of the folder.
    """
    where = F.col("_metadata.file_path").alias("path")
    files = spark.read.format("binaryFile").option("pathGlobFilter", ANY_CASE_PARQUET).load(path).select(
        where, F.col("_metadata.file_name").alias("file_name"), F.col("length").alias("file_size"))
    counts = spark.read.schema(schema).parquet(path).select(where).groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"))
    return files.join(counts, "path", "left").select(
        "file_name", "file_size", F.coalesce("rows", F.lit(0)).alias("rows"))


def roster_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The driver roster with its nested location, from Parquet or a multi-line JSON array."""
    reader = spark.read.schema(ROSTER_SCHEMA)
    if fmt == "json":
        return reader.option("multiLine", "true").json(path)
    return reader.parquet(path)


def _versions_path(path: str) -> str:
    return f"{path.rstrip('/')}.compacted"


def _newest_version(spark: SparkSession, path: str) -> str | None:
    """The last compacted version whose list of source files, written last, is complete."""
    root = _versions_path(path)
    complete = [name for name in fs.list_names(spark, root) if fs.exists(spark, f"{root}/{name}/sources/_SUCCESS")]
    return f"{root}/{max(complete)}" if complete else None


def _compacted_and_new(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Every row of the folder, from the newest version and the files that came after it, and the
    files of the folder that these rows stand for."""
    base = path.rstrip("/")
    files = [unquote(file) for file in spark.read.schema(schema).parquet(base).inputFiles()]
    version = _newest_version(spark, base)
    known = {row["file"] for row in spark.read.parquet(f"{version}/sources").collect()} if version else set()
    new = [file for file in files if file not in known]
    parts = [spark.read.schema(schema).parquet(f"{version}/rows")] if version else []
    if new:
        parts.append(spark.read.schema(schema).option("basePath", base).parquet(*new))
    if not parts:
        return spark.createDataFrame([], schema), files
    return reduce(DataFrame.unionByName, [part.select(*schema.names) for part in parts]), files


def compact_folder(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = (),
                   target_file_bytes: int = DEFAULT_TARGET_FILE_BYTES) -> str:
    """Copy the rows of a folder of many small Parquet files into a new version of few large files.

    ``read_compacted`` reads the newest complete version and the files that landed since, so a
    reader sees one file set or the next, never a mix. The folder itself is not touched: streams go
    on landing into it, with their log, and nothing that arrives meanwhile is lost. Only names of
    files pass through the driver, as in any listing of the folder.

    The version keeps the partition columns named in ``partition_by``. Otherwise its number of
    files follows the data size, without a shuffle. Returns the version's folder.
    """
    rows, files = _compacted_and_new(spark, path, schema)
    version = f"{_versions_path(path)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        rows.hint("rebalance", *map(F.col, partition_by)).write.partitionBy(*partition_by).parquet(f"{version}/rows")
    else:
        count = max(1, -(-fs.total_size(spark, path) // target_file_bytes))
        rows.coalesce(count).write.parquet(f"{version}/rows")
    spark.createDataFrame([(file,) for file in files], "file string").coalesce(1).write.parquet(f"{version}/sources")
    return version


def read_compacted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row of a landed folder once, read from its newest compacted version where there is one."""
    return _compacted_and_new(spark, path, schema)[0]


def land_by_date(df: DataFrame, path: str, date_col: str = "ride_date",
                 max_records_per_file: int = 5_000_000) -> None:
    """Write a table partitioned by a date column into a new folder; rows with a null date land
    in the default (unknown) partition.

    Rows are rebalanced by date first: adaptive execution splits a busy day over several tasks and
    merges small days, so the number of files follows the data and not tasks times dates. Files
    are capped at ``max_records_per_file`` rows.
    """
    (df.hint("rebalance", F.col(date_col)).write.option("maxRecordsPerFile", str(max_records_per_file))
       .partitionBy(date_col).parquet(path))
