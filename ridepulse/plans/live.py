"""Streaming jobs run over a data folder until its input is used up.

Each job streams its input table(s) through the same query a live deployment runs, with an
``availableNow`` trigger, into a fresh folder under the session's shared checkpoint folder,
then returns the job's output table. On a live feed the same ``start_*`` calls run with a
processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.operators.service import daily_service_report
from ridepulse.schemas import DRIVER_UPDATE_SCHEMA, RIDE_SCHEMA
from ridepulse.session import work_dir
from ridepulse.sources.tables import read_table, stream_named_table
from ridepulse.streaming import jobs, publish
from ridepulse.streaming.jobs import DRAIN, StreamPaths


def _or_empty(spark: SparkSession, df: DataFrame | None, schema: T.StructType | str) -> DataFrame:
    return df if df is not None else spark.createDataFrame([], schema)


def ingest_ride_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the ride topic table as 19-field rows; undecodable messages go to quarantine."""
    root = work_dir(spark, "ingest_ride_feed")
    q = jobs.start_ride_feed_landing(stream_named_table(spark, data_dir, "ride_messages"), root, trigger=DRAIN)
    q.awaitTermination()
    return jobs.landed_ride_table(spark, root)


def ingest_driver_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the driver topic table as positions with the message time as ``sent_at``."""
    root = work_dir(spark, "ingest_driver_feed")
    q = jobs.start_driver_feed_landing(stream_named_table(spark, data_dir, "driver_messages"), root, trigger=DRAIN)
    q.awaitTermination()
    return jobs.landed_driver_table(spark, root)


def dual_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landings as two named queries at once, listed by name, stopped and resumed from their
    own checkpoints; per feed: messages read, rows landed and messages quarantined."""
    root = work_dir(spark, "dual_feed_ingest")
    running = jobs.start_dual_feed_landing(
        stream_named_table(spark, data_dir, "ride_messages"),
        stream_named_table(spark, data_dir, "driver_messages"), root)
    jobs.stop_all({name: jobs.running_queries(spark)[name] for name in (q.name for q in running.values())})
    resumed = jobs.start_dual_feed_landing(
        stream_named_table(spark, data_dir, "ride_messages"),
        stream_named_table(spark, data_dir, "driver_messages"), root, trigger=DRAIN)
    for q in resumed.values():
        q.awaitTermination()
    tagged = []
    for feed_name, table, folder, landed_table in (
        ("rides", "ride_messages", f"{root}/ride_feed", jobs.landed_ride_table),
        ("drivers", "driver_messages", f"{root}/driver_feed", jobs.landed_driver_table),
    ):
        for kind, rows in (("read", read_table(spark, data_dir, table)), ("landed", landed_table(spark, folder)),
                           ("quarantined", jobs.quarantine_table(spark, folder, feed_name == "rides"))):
            tagged.append(rows.select(F.lit(feed_name).alias("feed"), F.lit(kind).alias("kind")))
    # one seed row per feed, so that a feed with no messages still reports zeros
    counts = spark.createDataFrame([("rides", "seed"), ("drivers", "seed")], "feed string, kind string")
    for part in tagged:
        counts = counts.unionByName(part)
    return counts.groupBy("feed").agg(
        F.count_if(F.col("kind") == "read").alias("messages_read"),
        F.count_if(F.col("kind") == "landed").alias("rows_landed"),
        F.count_if(F.col("kind") == "quarantined").alias("messages_quarantined"),
    )


def windowed_ride_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride metrics per one-hour event-time window, computed on the ride stream."""
    root = work_dir(spark, "windowed_ride_metrics")
    q = jobs.start_windowed_ride_metrics(stream_named_table(spark, data_dir, "rides"), root, trigger=DRAIN)
    q.awaitTermination()
    return _or_empty(spark, jobs.windowed_table(spark, root),
                     "window_start timestamp_ntz, window_end timestamp_ntz, rides bigint, avg_eta double, "
                     "avg_fare double, avg_traffic double, avg_rating double")


def windowed_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests against distinct reporting drivers per one-hour window, on both streams."""
    root = work_dir(spark, "windowed_demand_supply")
    q = jobs.start_windowed_demand_supply(stream_named_table(spark, data_dir, "rides"),
                                          stream_named_table(spark, data_dir, "driver_updates"), root,
                                          trigger=DRAIN)
    q.awaitTermination()
    return _or_empty(spark, jobs.demand_supply_table(spark, root),
                     "window_start timestamp_ntz, window_end timestamp_ntz, requests bigint, drivers bigint, "
                     "gap bigint")


def live_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly metrics report kept current by a stream over the rides."""
    root = work_dir(spark, "live_hourly_metrics")
    q = jobs.start_live_hourly_metrics(stream_named_table(spark, data_dir, "rides"), root, trigger=DRAIN)
    q.awaitTermination()
    table = _or_empty(spark, jobs.snapshot_table(spark, root),
                      "hour int, Total_Rides bigint, Avg_ETA_to_Pickup double, Avg_Fare double, "
                      "Avg_Traffic_Congest double")
    return table.orderBy("hour")


def live_coverage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coverage grid kept current from the raw driver feed."""
    root = work_dir(spark, "live_coverage_grid")
    q = jobs.start_live_coverage_grid(stream_named_table(spark, data_dir, "driver_messages"), root, trigger=DRAIN)
    q.awaitTermination()
    return _or_empty(spark, jobs.snapshot_table(spark, root), "cell_y bigint, cell_x bigint, positions bigint")


def live_fare_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare anomaly alerts raised on the raw ride feed."""
    root = work_dir(spark, "live_fare_anomaly_alerts")
    q = jobs.start_live_fare_anomaly_alerts(stream_named_table(spark, data_dir, "ride_messages"), root,
                                            trigger=DRAIN)
    q.awaitTermination()
    return jobs.alerts_table(spark, root)


def deduplicated_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ride feed landed with producer retries removed."""
    root = work_dir(spark, "deduplicated_ride_stream")
    q = jobs.start_deduplicated_ride_landing(stream_named_table(spark, data_dir, "ride_messages"), root,
                                             trigger=DRAIN)
    q.awaitTermination()
    return spark.read.schema(RIDE_SCHEMA).parquet(StreamPaths.under(root).output)


def driver_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the landed driver updates, batch by batch, into the current-state table."""
    root = work_dir(spark, "driver_current_state")
    q = jobs.start_driver_state(stream_named_table(spark, data_dir, "driver_updates"), root, trigger=DRAIN)
    q.awaitTermination()
    return _or_empty(spark, jobs.snapshot_table(spark, root), DRIVER_UPDATE_SCHEMA)


def live_driver_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current driver state kept from the raw driver feed."""
    root = work_dir(spark, "live_driver_state")
    q = jobs.start_live_driver_state(stream_named_table(spark, data_dir, "driver_messages"), root, trigger=DRAIN)
    q.awaitTermination()
    return _or_empty(spark, jobs.snapshot_table(spark, root), DRIVER_UPDATE_SCHEMA)


def live_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rides and driver updates to their topics by two named queries, listed, stopped and
    resumed from their checkpoints, and return all messages. Folders stand in for the broker."""
    root = work_dir(spark, "live_feed_publish")
    sink = publish.folder_topic(root)

    def start(trigger: dict) -> list[str]:
        return [publish.start_ride_publishing(stream_named_table(spark, data_dir, "rides"), sink,
                                              f"{root}/checkpoints/rides", trigger=trigger).name,
                publish.start_driver_publishing(stream_named_table(spark, data_dir, "driver_updates"), sink,
                                                f"{root}/checkpoints/driver_updates", trigger=trigger).name]

    names = start(jobs.CONTINUOUS)
    running = jobs.running_queries(spark)
    jobs.stop_all({name: running[name] for name in names})
    start(DRAIN)
    for name, query in jobs.running_queries(spark).items():
        if name in names:
            query.awaitTermination()
    return publish.folder_messages(spark, root, publish.RIDE_TOPIC).union(
        publish.folder_messages(spark, root, publish.DRIVER_TOPIC))


def report_from_topics(spark: SparkSession, options: dict[str, str], root: str,
                       source: jobs.Source = jobs.kafka_source) -> DataFrame:
    """Land what both topics hold and report on all that has landed under ``root`` so far, per day.

    Run it again with the same ``root`` to go on from where the last run stopped, also after a
    failure: each message lands once. ``options`` are those of the broker, with the offsets to start
    from at the first run.
    """
    for query in jobs.start_topics_landing(spark, options, root, trigger=DRAIN, source=source).values():
        query.awaitTermination()
    rides, drivers = (f"{root.rstrip('/')}/{feed}" for feed in ("ride_feed", "driver_feed"))
    return daily_service_report(jobs.landed_ride_table(spark, rides), jobs.landed_driver_table(spark, drivers))


def topics_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily service report from both raw topics, read from their tables."""
    tables = {publish.RIDE_TOPIC: "ride_messages", publish.DRIVER_TOPIC: "driver_messages"}
    return report_from_topics(
        spark, {"startingOffsets": "earliest"}, work_dir(spark, "topics_to_daily_report"),
        source=lambda session, topic, options: stream_named_table(session, data_dir, tables[topic]))
