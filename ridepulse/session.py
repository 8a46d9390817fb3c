"""Session settings and the shared work folder of the jobs.

Jobs that write intermediate tables, streaming checkpoints or landed output take their folder
from ``spark.checkpoint.dir``, which a cluster points at shared storage. Only a local-mode
session without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and partition counts from
# runtime sizes and splits skewed shuffle partitions; RocksDB keeps large streaming state off
# the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


LOCAL_MEMORY = "4g"  # a local session runs its tasks in the driver, whose default is 1 GB


def build_session(master: str | None = None, app_name: str = "ridepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` is for local runs only."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local["):
        builder = builder.config("spark.driver.memory", LOCAL_MEMORY)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    In local mode without that setting, a new temporary folder is taken and registered as
    the session's checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="ridepulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)  # DataFrame.checkpoint() writes here
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ridepulse/{name}-{uuid.uuid4().hex[:12]}"
