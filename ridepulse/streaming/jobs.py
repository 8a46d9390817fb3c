"""Structured Streaming jobs: feed landing, live dashboards, alerts and state tables.

Each ``start_*`` function builds and starts one named, checkpointed streaming query and
returns its handle; ``trigger`` is ``{"processingTime": "5 seconds"}`` for a long-running job
or ``{"availableNow": True}`` to drain what is there and stop. The ``*_table`` readers give the
current result of a job's output folder. Sources are any streaming DataFrames with the message
or table schema: a Kafka topic through ``sources.kafka.kafka_source`` or a folder of landed
Parquet files through ``sources.tables.stream_table``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridepulse.functions.core import bucket_start, no_nan
from ridepulse.functions.geo import grid_cell
from ridepulse.operators import feed
from ridepulse.operators.audits import fare_anomalies
from ridepulse.operators.drivers import upsert_driver_state
from ridepulse.operators.metrics import hourly_metrics
from ridepulse.operators.rides import EARLIEST_PLAUSIBLE_TIME, PARSED_RIDES_SQL, filter_rides, with_event_time
from ridepulse.schemas import (
    DRIVER_COLUMNS,
    DRIVER_RECORD_SCHEMA,
    DRIVER_UPDATE_SCHEMA,
    QUARANTINE_SCHEMA,
    RIDE_COLUMNS,
    RIDE_SCHEMA,
)
from ridepulse.sources import fs
from ridepulse.sources.kafka import kafka_source
from ridepulse.streaming.sinks import SummedBatches, VersionedTable, replace_by_key

CONTINUOUS = {"processingTime": "5 seconds"}
DRAIN = {"availableNow": True}


# Opens a topic as a stream of messages: (session, topic, broker options).
Source = Callable[[SparkSession, str, dict[str, str]], DataFrame]


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its output and its checkpoint."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        root = root.rstrip("/")
        return cls(output=f"{root}/output", checkpoint=f"{root}/checkpoint")


def _start(writer, name: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.queryName(name).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ------------------------------------------------------------------ feed landing


LANDED, QUARANTINED = "landed", "quarantined"


def _landing_rows(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """One output row per message: envelope (its time as ``message_time``, apart from the ride
    record's own ``timestamp``), decoded fields (null when the payload does not decode), the
    raw value and reason only for rejects, and the ``outcome`` and ``message_date`` partitions
    (a date-bounded read of a long-running landing only lists the days it needs)."""
    ok = F.col("record.ok")
    return decoded.select(
        "topic", "partition", "offset", F.col("timestamp").alias("message_time"),
        *[F.col(f"record.{c}").alias(c) for c in fields],
        F.when(~ok, F.col("value")).alias("value"),
        F.col("record.reason").alias("reason"),
        F.when(ok, F.lit(LANDED)).otherwise(F.lit(QUARANTINED)).alias("outcome"),
        F.to_date("timestamp").alias("message_date"),
    )


def _start_landing(decoded: DataFrame, fields: list[str], root: str, name: str, trigger: dict) -> StreamingQuery:
    root = root.rstrip("/")
    rows = _landing_rows(decoded, fields)
    writer = rows.writeStream.format("parquet").option("path", f"{root}/landed").partitionBy(
        "outcome", "message_date")
    return _start(writer, name, f"{root}/checkpoint", trigger)


def start_ride_feed_landing(messages: DataFrame, root: str, name: str = "land_ride_feed",
                            trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Decode the ride topic and land every message under ``root/landed``: decoded rides in
    ``outcome=landed``, undecodable messages with envelope, raw value and reason in
    ``outcome=quarantined``; checkpoint at ``root/checkpoint``. Producer retries are landed as
    they come.

    The file sink records each micro-batch's files in its commit log, so a batch replayed after
    a failure is written once, and folder readers see only committed files."""
    return _start_landing(feed.decode_ride_messages(messages), RIDE_COLUMNS, root, name, trigger)


def start_driver_feed_landing(messages: DataFrame, root: str, name: str = "land_driver_feed",
                              trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Decode the driver topic and land it like the ride topic; the message time becomes the
    position's ``sent_at``."""
    return _start_landing(feed.decode_driver_messages(messages), DRIVER_COLUMNS, root, name, trigger)


def landing_schema(record: T.StructType) -> T.StructType:
    """Schema of a landing folder for a record type, with its two partition columns."""
    return T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
         T.StructField("offset", T.LongType()), T.StructField("message_time", T.TimestampNTZType())]
        + list(record.fields)
        + [T.StructField("value", T.BinaryType()), T.StructField("reason", T.StringType()),
           T.StructField("outcome", T.StringType()), T.StructField("message_date", T.DateType())]
    )


def _landing(spark: SparkSession, root: str, outcome: str, record: T.StructType) -> DataFrame | None:
    path = f"{root.rstrip('/')}/landed"
    if not fs.exists(spark, path):
        return None
    return spark.read.schema(landing_schema(record)).parquet(path).where(F.col("outcome") == outcome)


def landed_ride_table(spark: SparkSession, root: str, with_envelope: bool = False) -> DataFrame:
    """Rides landed from the ride topic (optionally with topic, partition and offset)."""
    rows = _landing(spark, root, LANDED, RIDE_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], RIDE_SCHEMA)
    extra = ["topic", "partition", "offset"] if with_envelope else []
    return rows.select(*RIDE_COLUMNS, *extra)


def landed_driver_table(spark: SparkSession, root: str) -> DataFrame:
    """Positions landed from the driver topic, timed by their message."""
    rows = _landing(spark, root, LANDED, DRIVER_RECORD_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], DRIVER_UPDATE_SCHEMA)
    return rows.select(*DRIVER_COLUMNS, F.col("message_time").alias("sent_at"))


def quarantine_table(spark: SparkSession, root: str, ride_record: bool = True) -> DataFrame:
    """Messages of a landing that did not decode: envelope, raw value and reason."""
    rows = _landing(spark, root, QUARANTINED, RIDE_SCHEMA if ride_record else DRIVER_RECORD_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return rows.select("topic", "partition", "offset", F.col("message_time").alias("timestamp"), "value", "reason")


def start_dual_feed_landing(ride_messages: DataFrame, driver_messages: DataFrame, root: str,
                            trigger: dict = CONTINUOUS) -> dict[str, StreamingQuery]:
    """Both landings at once, each under its own query name, folder and checkpoint."""
    root = root.rstrip("/")
    return {
        "rides": start_ride_feed_landing(ride_messages, f"{root}/ride_feed", "land_ride_feed", trigger),
        "drivers": start_driver_feed_landing(driver_messages, f"{root}/driver_feed", "land_driver_feed", trigger),
    }


def start_topics_landing(spark: SparkSession, options: dict[str, str], root: str, ride_topic: str = "ride-requests",
                         driver_topic: str = "driver-updates", trigger: dict = CONTINUOUS,
                         source: Source = kafka_source) -> dict[str, StreamingQuery]:
    """Subscribe to both topics, decode them and land them as Parquet under ``root``.

    ``options`` are those of the broker (``sources.kafka.kafka_options``). ``source`` opens a topic
    as a stream of messages; another one may read them from elsewhere.
    """
    return start_dual_feed_landing(source(spark, ride_topic, options), source(spark, driver_topic, options), root, trigger)


def running_queries(spark: SparkSession) -> dict[str, StreamingQuery]:
    """The session's active streaming queries by name."""
    return {q.name: q for q in spark.streams.active}


def stop_all(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        q.stop()


# ------------------------------------------------------------------ windowed and live reports


def _plausible_times(rides: DataFrame) -> DataFrame:
    t = with_event_time(rides)
    return t.where(F.col("event_time").isNotNull()
                   & (F.col("event_time") >= F.lit(EARLIEST_PLAUSIBLE_TIME).cast("timestamp_ntz")))


def start_windowed_ride_metrics(rides: DataFrame, root: str, name: str = "windowed_ride_metrics",
                                trigger: dict = CONTINUOUS, window_minutes: int = 60) -> StreamingQuery:
    """Per event-time window: rides and mean ETA, fare, traffic and rating.

    Late rows are never dropped, so there is no watermark: the state holds one small aggregate
    per window and every batch upserts the windows it changed.
    """
    paths = StreamPaths.under(root)
    agg = (
        _plausible_times(rides).groupBy(bucket_start("event_time", window_minutes).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(no_nan("pickup_eta_min")).alias("avg_eta"),
            F.avg(no_nan("fare_euros")).alias("avg_fare"),
            F.avg(no_nan("traffic_delay_multiplier")).alias("avg_traffic"),
            F.avg(no_nan("driver_rating_given")).alias("avg_rating"),
        )
    )
    table = VersionedTable(rides.sparkSession, paths.output)
    writer = agg.writeStream.outputMode("update").foreachBatch(table.merge_batches(replace_by_key(["window_start"])))
    return _start(writer, name, paths.checkpoint, trigger)


def windowed_table(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame | None:
    table = VersionedTable(spark, StreamPaths.under(root).output).latest()
    if table is None:
        return None
    end = F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))
    cols = [c for c in table.columns if c != "window_start"]
    return table.select("window_start", end.alias("window_end"), *cols).orderBy("window_start")


def start_windowed_demand_supply(rides: DataFrame, updates: DataFrame, root: str,
                                 name: str = "windowed_demand_supply", trigger: dict = CONTINUOUS,
                                 window_minutes: int = 60) -> StreamingQuery:
    """Lands, per event-time window, ride requests and the drivers that reported.

    Each micro-batch adds its own request count and its distinct drivers for each window, and
    ``demand_supply_table`` counts them together on reading. So the stream keeps no state, late
    rows always count, and no window's fleet is ever held in one row. Earlier batches are summed from
    time to time, so that reading does not take longer with each one.
    """
    paths = StreamPaths.under(root)
    ride_rows = _plausible_times(rides).select(F.col("event_time").alias("t"), F.lit(None).cast("string").alias("driver_id"))
    update_rows = updates.where(F.col("sent_at").isNotNull() & F.col("driver_id").isNotNull()).select(
        F.col("sent_at").alias("t"), "driver_id")
    tagged = ride_rows.unionByName(update_rows).select(bucket_start("t", window_minutes).alias("window_start"), "driver_id",
        F.lit(1).cast("bigint").alias("n"))
    table = SummedBatches(rides.sparkSession, paths.output, _reports_added_up)
    return _start(tagged.writeStream.foreachBatch(table.write), name, paths.checkpoint, trigger)


def _reports_added_up(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("window_start", "driver_id").agg(F.sum("n").alias("n"))


def demand_supply_table(spark: SparkSession, root: str, window_minutes: int = 60) -> DataFrame | None:
    """Per window: requests, distinct reporting drivers and the gap, over all landed batches."""
    batches = SummedBatches(spark, StreamPaths.under(root).output, _reports_added_up).folders()
    if not batches:
        return None
    pairs = spark.read.schema("window_start timestamp_ntz, driver_id string, n bigint").parquet(*batches)
    requests = F.coalesce(F.sum(F.when(F.col("driver_id").isNull(), F.col("n"))), F.lit(0))
    end = F.col("window_start") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_minutes))
    return pairs.groupBy("window_start").agg(
        requests.alias("requests"), F.count_distinct("driver_id").alias("drivers")).select(
        "window_start", end.alias("window_end"), "requests", "drivers",
        (F.col("requests") - F.col("drivers")).alias("gap")).orderBy("window_start")


_WINDOWED_RIDES_SQL = f"""WITH {PARSED_RIDES_SQL},
kept AS (SELECT *, date_trunc('hour', event_time) AS window_start FROM parsed_rides
         WHERE event_time IS NOT NULL AND event_time >= TIMESTAMP '2000-01-01 00:00:00')"""


def _sql_mean(c: str) -> str:
    return f"avg(CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c}::DOUBLE END)"


WINDOWED_RIDE_METRICS_SQL = f"""{_WINDOWED_RIDES_SQL}
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS rides,
  {_sql_mean('pickup_eta_min')} AS avg_eta, {_sql_mean('fare_euros')} AS avg_fare,
  {_sql_mean('traffic_delay_multiplier')} AS avg_traffic, {_sql_mean('driver_rating_given')} AS avg_rating
FROM kept GROUP BY window_start ORDER BY window_start"""

WINDOWED_DEMAND_SUPPLY_SQL = f"""{_WINDOWED_RIDES_SQL},
r AS (SELECT window_start, count(*) AS requests FROM kept GROUP BY 1),
d AS (SELECT date_trunc('hour', sent_at) AS window_start, count(DISTINCT driver_id) AS drivers
      FROM driver_updates WHERE sent_at IS NOT NULL GROUP BY 1)
SELECT coalesce(r.window_start, d.window_start) AS window_start,
  coalesce(r.window_start, d.window_start) + INTERVAL 1 HOUR AS window_end,
  coalesce(requests, 0) AS requests, coalesce(drivers, 0) AS drivers,
  coalesce(requests, 0) - coalesce(drivers, 0) AS gap
FROM r FULL OUTER JOIN d ON r.window_start = d.window_start ORDER BY 1"""


def start_live_hourly_metrics(rides: DataFrame, root: str, name: str = "live_hourly_metrics",
                              trigger: dict = CONTINUOUS) -> StreamingQuery:
    """The hourly metrics report by hour of day, republished whole after every batch."""
    paths = StreamPaths.under(root)
    agg = hourly_metrics(filter_rides(rides))
    table = VersionedTable(rides.sparkSession, paths.output)
    writer = agg.writeStream.outputMode("complete").foreachBatch(table.snapshot_batches())
    return _start(writer, name, paths.checkpoint, trigger)


def start_live_coverage_grid(driver_messages: DataFrame, root: str, name: str = "live_coverage_grid",
                             trigger: dict = CONTINUOUS, cell_deg: float = 0.01) -> StreamingQuery:
    """Decoded driver positions per grid cell, republished whole after every batch."""
    paths = StreamPaths.under(root)
    positions = feed.landed_driver_updates(feed.decode_driver_messages(driver_messages))
    agg = positions.select(grid_cell("latitude", cell_deg).alias("cell_y"),
                           grid_cell("longitude", cell_deg).alias("cell_x")).where(
        F.col("cell_y").isNotNull() & F.col("cell_x").isNotNull()).groupBy("cell_y", "cell_x").agg(
        F.count(F.lit(1)).alias("positions"))
    table = VersionedTable(driver_messages.sparkSession, paths.output)
    writer = agg.writeStream.outputMode("complete").foreachBatch(table.snapshot_batches())
    return _start(writer, name, paths.checkpoint, trigger)


def snapshot_table(spark: SparkSession, root: str) -> DataFrame | None:
    return VersionedTable(spark, StreamPaths.under(root).output).latest()


# ------------------------------------------------------------------ alerts, de-duplication, state


def start_live_fare_anomaly_alerts(ride_messages: DataFrame, root: str, name: str = "live_fare_anomaly_alerts",
                                   trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Fare anomaly alerts on the raw ride feed, appended to an alert folder (exactly once
    through the file sink's commit log)."""
    paths = StreamPaths.under(root)
    rides = feed.landed_rides(feed.decode_ride_messages(ride_messages), with_envelope=True)
    alerts = fare_anomalies(rides, keep=("topic", "partition", "offset"))
    writer = alerts.writeStream.format("parquet").option("path", paths.output)
    return _start(writer, name, paths.checkpoint, trigger)


ALERT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("request_id", T.StringType()),
    T.StructField("driver_name", T.StringType()), T.StructField("distance_km", T.DoubleType()),
    T.StructField("traffic_delay_multiplier", T.DoubleType()), T.StructField("fare_euros", T.DoubleType()),
])


def alerts_table(spark: SparkSession, root: str) -> DataFrame:
    path = StreamPaths.under(root).output
    if not fs.exists(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(path)


def start_deduplicated_ride_landing(ride_messages: DataFrame, root: str, name: str = "deduplicated_ride_feed",
                                    trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Land each ride request once however often the producer sent it.

    Retries can arrive at any distance, so the seen request ids are kept in the state store
    (RocksDB with the recommended settings), partitioned by request_id across tasks.
    """
    paths = StreamPaths.under(root)
    rides = feed.landed_rides(feed.decode_ride_messages(ride_messages)).dropDuplicates(["request_id"])
    writer = rides.writeStream.format("parquet").option("path", paths.output)
    return _start(writer, name, paths.checkpoint, trigger)


def start_driver_state(updates: DataFrame, root: str, name: str = "driver_state",
                       trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Upsert driver updates into a current-state table keyed by driver_id; an older update
    never replaces a newer one, whatever order they arrive in."""
    paths = StreamPaths.under(root)
    table = VersionedTable(updates.sparkSession, paths.output)
    writer = updates.writeStream.foreachBatch(table.merge_batches(upsert_driver_state))
    return _start(writer, name, paths.checkpoint, trigger)


def start_live_driver_state(driver_messages: DataFrame, root: str, name: str = "live_driver_state",
                            trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Current driver state straight from the raw driver feed."""
    updates = feed.landed_driver_updates(feed.decode_driver_messages(driver_messages))
    return start_driver_state(updates, root, name, trigger)
