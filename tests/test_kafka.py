"""Kafka adapters: option building, and the topic landing with file streams in place of topics."""

import pytest

from ridepulse.sources.kafka import kafka_options, kafka_sink
from ridepulse.sources.tables import read_table, stream_named_table
from ridepulse.streaming import jobs


def test_client_options_carry_the_kafka_prefix():
    # made-up endpoint and credentials for the test
    opts = kafka_options("broker.example:9093", "user-1", "not-a-real-secret")
    assert opts["kafka.bootstrap.servers"] == "broker.example:9093"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user-1"' in opts["kafka.sasl.jaas.config"]
    assert all(k.startswith("kafka.") for k in opts)


def test_unauthenticated_options_have_no_sasl():
    assert kafka_options("localhost:9092") == {"kafka.bootstrap.servers": "localhost:9092"}


def test_streaming_publish_needs_a_checkpoint(spark):
    stream = spark.readStream.format("rate").load().selectExpr("CAST(CAST(value AS STRING) AS BINARY) AS value")
    with pytest.raises(ValueError):
        kafka_sink(stream, "ride-requests", kafka_options("localhost:9092"))


def test_both_topics_land_every_message(spark, sf0001, scratch):
    tables = {"ride-requests": "ride_messages", "driver-updates": "driver_messages"}
    queries = jobs.start_topics_landing(
        spark, {}, scratch, trigger=jobs.DRAIN,
        source=lambda session, topic, options: stream_named_table(session, sf0001, tables[topic]))
    for query in queries.values():
        query.awaitTermination()
    for folder, table, landed, is_ride in (("ride_feed", "ride_messages", jobs.landed_ride_table, True),
                                           ("driver_feed", "driver_messages", jobs.landed_driver_table, False)):
        root = f"{scratch}/{folder}"
        rejected = jobs.quarantine_table(spark, root, is_ride).count()
        assert landed(spark, root).count() + rejected == read_table(spark, sf0001, table).count()
