"""Kafka topics as streaming sources and sinks.

These need Spark's Kafka connector package on the cluster. Endpoints and credentials come
from the caller and are never logged. The jobs downstream accept any frame with the message
schema, so a folder of landed messages can stand in for a topic where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridepulse.functions.core import wall_clock
from ridepulse.schemas import MESSAGE_SCHEMA


def kafka_options(bootstrap_servers: str, username: str | None = None, password: str | None = None,
                  security_protocol: str = "SASL_SSL", sasl_mechanism: str = "PLAIN",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Client options for a broker, with SASL/PLAIN credentials when given.

    Only options that Spark hands to the Kafka client carry the ``kafka.`` prefix; Spark's own
    source options (``subscribe``, ``startingOffsets``, ``groupIdPrefix``...) do not.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if username is not None:
        jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{username}" password="{password}";')
        opts.update({
            "kafka.security.protocol": security_protocol,
            "kafka.sasl.mechanism": sasl_mechanism,
            "kafka.sasl.jaas.config": jaas,
        })
    opts.update(extra or {})
    return opts


def kafka_source(spark: SparkSession, topic: str, options: dict[str, str], starting_offsets: str = "latest",
                 group_id_prefix: str | None = None, fail_on_data_loss: bool = True,
                 max_offsets_per_trigger: int | None = None, zone: str = "UTC") -> DataFrame:
    """A topic as a stream in the message shape (topic, partition, offset, timestamp, key, value).

    ``max_offsets_per_trigger`` bounds each micro-batch so that a backlog is drained in
    batches of a known size. ``options`` may name any of these settings as well and then decide.
    The message time becomes the local time of ``zone``, zone-less like the rest of the data.
    """
    settings = {"startingOffsets": starting_offsets, "failOnDataLoss": str(fail_on_data_loss).lower(), **options}
    reader = spark.readStream.format("kafka").options(**settings).option("subscribe", topic)
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(*[
        F.col(f.name).cast(f.dataType).alias(f.name) if f.name != "timestamp"
        else wall_clock("timestamp", zone).alias("timestamp")
        for f in MESSAGE_SCHEMA.fields
    ])


def kafka_sink(payloads: DataFrame, topic: str, options: dict[str, str], checkpoint: str | None = None,
               name: str | None = None, trigger: dict | None = None):
    """Publish unkeyed payloads (a ``value`` column) to a topic.

    A batch frame is written at once; a streaming frame returns a started query, which needs
    a checkpoint folder. It is listed under ``name``, by default one made from the topic, and runs
    by ``trigger``, by default as soon as there are new rows.
    """
    out = payloads.select(F.lit(None).cast("binary").alias("key"), "value")
    if payloads.isStreaming:
        writer: DataStreamWriter = out.writeStream.format("kafka").options(**options).option("topic", topic)
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint folder")
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.queryName(name or f"publish_{topic}").option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").options(**options).option("topic", topic).save()
    return None
