"""Operators over raw topic messages: decoding into records, rejects, offset bookkeeping,
arrival latency and re-encoding landed rows as payloads. All work on batch tables and streams
alike.

A decoded message keeps its envelope (topic, partition, offset, timestamp = arrival time) and
its record as the struct ``record``; the ride record has a ``timestamp`` field of its own (the
request time as text), so the two stay apart until a job picks what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.avro import decode_values, encode_driver_value, encode_ride_value
from ridepulse.functions.core import parse_request_time, seconds_between
from ridepulse.schemas import DRIVER_COLUMNS, DRIVER_FIELDS, ENVELOPE_COLUMNS, RIDE_COLUMNS, RIDE_FIELDS
from ridepulse.sources.tables import union_batches

LATE_AFTER_SECONDS = 600


def decode_ride_messages(messages: DataFrame) -> DataFrame:
    """Envelope, raw value and ``record``: the 19 ride fields plus ``ok`` and ``reason``."""
    return decode_values(messages, RIDE_FIELDS, [*ENVELOPE_COLUMNS, "value"])


def decode_driver_messages(messages: DataFrame) -> DataFrame:
    """Envelope, raw value and ``record``: the 8 driver fields plus ``ok`` and ``reason``."""
    return decode_values(messages, DRIVER_FIELDS, [*ENVELOPE_COLUMNS, "value"])


def landed_rides(decoded: DataFrame, with_envelope: bool = False) -> DataFrame:
    """Decodable ride messages as ride rows (retries kept), optionally with topic/partition/offset."""
    extra = ["topic", "partition", "offset"] if with_envelope else []
    return decoded.where(F.col("record.ok")).select(*[F.col(f"record.{c}").alias(c) for c in RIDE_COLUMNS],
                                                    *extra)


def landed_driver_updates(decoded: DataFrame) -> DataFrame:
    """Decodable driver messages as position rows, timed by the message: ``sent_at``."""
    return decoded.where(F.col("record.ok")).select(
        *[F.col(f"record.{c}").alias(c) for c in DRIVER_COLUMNS], F.col("timestamp").alias("sent_at"))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages whose payload does not decode, with envelope, raw value and a short reason."""
    return decoded.where(~F.col("record.ok")).select(*ENVELOPE_COLUMNS, "value",
                                                     F.col("record.reason").alias("reason"))


def feed_offset_ranges(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): offset range, message count, missing offsets and time span."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select("topic", "partition", "min_offset", "max_offset", "messages",
                (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
                "first_time", "last_time")
        .orderBy("topic", "partition")
    )


FEED_OFFSET_RANGES_SQL = """WITH m AS (SELECT * FROM ride_messages UNION ALL SELECT * FROM driver_messages)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset, count(*) AS messages,
  max("offset") - min("offset") + 1 - count(*) AS gaps, min("timestamp") AS first_time,
  max("timestamp") AS last_time
FROM m GROUP BY topic, "partition" ORDER BY 1, 2"""


def timed_ride_messages(decoded: DataFrame) -> DataFrame:
    """Landed ride messages whose request time parses: envelope, request_id, event_time,
    arrived (message time) and delay_s. Both times are zone-less, so the difference does not
    depend on the session time zone."""
    rows = decoded.where(F.col("record.ok")).select(
        "topic", "partition", "offset",
        F.col("record.request_id").alias("request_id"),
        parse_request_time(F.col("record.timestamp")).alias("event_time"),
        F.col("timestamp").alias("arrived"),
    )
    delay = seconds_between("event_time", "arrived")
    return rows.where(F.col("event_time").isNotNull()).withColumn("delay_s", delay)


def feed_latency_profile(decoded: DataFrame, late_after_s: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Per request hour of day: messages, mean and max delay to the topic, and late messages."""
    return (
        timed_ride_messages(decoded)
        .groupBy(F.hour("event_time").cast("int").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.avg("delay_s").alias("avg_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
            F.count_if(F.col("delay_s") > late_after_s).alias("late_messages"),
        )
        .orderBy("hour")
    )


def late_ride_messages(decoded: DataFrame, lateness_s: float = LATE_AFTER_SECONDS) -> DataFrame:
    """Ride messages that reached the topic more than ``lateness_s`` after their request time."""
    return timed_ride_messages(decoded).where(F.col("delay_s") > lateness_s).select(
        "topic", "partition", "offset", "request_id", "event_time", "arrived", "delay_s")


def union_ride_sources(rides: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """The landed store and the feed backlog as one history, aligned by column name.

    Store rows get null topic, partition and offset; nothing is de-duplicated.
    """
    return union_batches([rides, landed_rides(decoded_messages, with_envelope=True)])


def encode_ride_messages(rides: DataFrame) -> DataFrame:
    """request_id and the bare Avro payload of each ride row."""
    return rides.select("request_id", encode_ride_value(*RIDE_COLUMNS).alias("value"))


def encode_driver_messages(updates: DataFrame) -> DataFrame:
    """driver_id, sent_at and the bare Avro payload of each driver update (sent_at not encoded)."""
    return updates.select("driver_id", "sent_at", encode_driver_value(*DRIVER_COLUMNS).alias("value"))


def as_topic_messages(payloads: DataFrame, topic: str) -> DataFrame:
    """Payloads shaped for a topic writer: unkeyed ``key``/``value`` plus the topic name."""
    return payloads.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), "value")
