"""Publish landed tables to their topics, continuously and one named query per feed.

A query encodes each row that lands as one unkeyed message. Its checkpoint records which files were
published, so it can be stopped and started again at any time. ``kafka_sink`` writes to a broker, at
least once. ``folder_topic`` stands in for one where none is reachable: a folder of messages, written
exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridepulse.operators import feed
from ridepulse.sources import fs
from ridepulse.sources.kafka import kafka_sink
from ridepulse.streaming.jobs import CONTINUOUS

RIDE_TOPIC = "ride-requests"
DRIVER_TOPIC = "driver-updates"
TOPIC_MESSAGE = "topic string, key binary, value binary"

# Starts publishing a stream of payloads: (payloads, topic, checkpoint folder, query name, trigger).
Sink = Callable[[DataFrame, str, str, str, dict], StreamingQuery]


def broker(options: dict[str, str]) -> Sink:
    """A sink to the topics of the broker that ``sources.kafka.kafka_options`` describes."""
    return lambda payloads, topic, checkpoint, name, trigger: kafka_sink(payloads, topic, options, checkpoint, name, trigger)


def folder_topic(root: str) -> Sink:
    """A sink to a folder of messages per topic under ``root``."""
    def start(payloads: DataFrame, topic: str, checkpoint: str, name: str, trigger: dict) -> StreamingQuery:
        return feed.as_topic_messages(payloads, topic).writeStream.format("parquet").option(
            "path", f"{root.rstrip('/')}/{topic}").option("checkpointLocation", checkpoint).queryName(name).trigger(
            **trigger).start()
    return start


def folder_messages(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """What was published to a ``folder_topic``: topic, key and value."""
    path = f"{root.rstrip('/')}/{topic}"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], TOPIC_MESSAGE)
    return spark.read.schema(TOPIC_MESSAGE).parquet(path)


def start_ride_publishing(rides: DataFrame, sink: Sink, checkpoint: str, topic: str = RIDE_TOPIC,
                          name: str = "publish_rides", trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Publish each ride row as it is, repeats and broken values included."""
    return sink(feed.encode_ride_messages(rides), topic, checkpoint, name, trigger)


def start_driver_publishing(updates: DataFrame, sink: Sink, checkpoint: str, topic: str = DRIVER_TOPIC,
                            name: str = "publish_driver_updates", trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Publish each driver update; its send time is the broker's to record and is not encoded."""
    return sink(feed.encode_driver_messages(updates), topic, checkpoint, name, trigger)
