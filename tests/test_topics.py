"""Topics and the stored rides: publishing, catching up and reporting survive stops. Rows come from the data folder."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridepulse.functions.core import wall_clock
from ridepulse.operators import feed
from ridepulse.operators.service import daily_service_report
from ridepulse.plans import live
from ridepulse.schemas import MESSAGE_SCHEMA, RIDE_SCHEMA
from ridepulse.sources.tables import read_table, stream_table
from ridepulse.streaming import jobs, publish
from tests.compare import assert_same_rows


def _arrive(src, folder, part, parts):
    """Let one of several equal parts of a table arrive in a folder."""
    table = pq.read_table(src)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(part * size, size), os.path.join(folder, f"part-{part}.parquet"))


def test_published_rows_decode_to_the_table_across_stops(spark, sf0001, scratch):
    for part in range(2):  # the second start finds what landed meanwhile, the third finds nothing new
        _arrive(f"{sf0001}/rides.parquet", f"{scratch}/rides", part, 2)
        for _ in range(part + 1):
            query = publish.start_ride_publishing(stream_table(spark, f"{scratch}/rides", RIDE_SCHEMA), publish.folder_topic(scratch),
                                                  f"{scratch}/checkpoint", topic="rides-out", name="rides_out", trigger=jobs.DRAIN)
            assert query.name == "rides_out"
            query.awaitTermination()
    messages = publish.folder_messages(spark, scratch, "rides-out")
    assert messages.where("key is not null or topic != 'rides-out'").count() == 0
    envelope = messages.select("topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                               F.lit(None).cast("timestamp_ntz").alias("timestamp"), "key", "value")
    decoded = feed.landed_rides(feed.decode_ride_messages(envelope))
    assert_same_rows(decoded.collect(), read_table(spark, sf0001, "rides").collect())


def test_both_feeds_are_published_whole(spark, sf0001):
    counts = {row.topic: row["count"] for row in live.live_feed_publish(spark, sf0001).groupBy("topic").count().collect()}
    assert counts == {"ride-requests": read_table(spark, sf0001, "rides").count(),
                      "driver-updates": read_table(spark, sf0001, "driver_updates").count()}


def _plain_report(spark, folder):
    rides = feed.landed_rides(feed.decode_ride_messages(read_table(spark, folder, "ride_messages"))).dropDuplicates(["request_id"]).toPandas()
    updates = feed.landed_driver_updates(feed.decode_driver_messages(read_table(spark, folder, "driver_messages"))).toPandas()
    good = rides.timestamp.str.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?") & ~rides.timestamp.str.contains("-04-31|-02-3")
    rides["day"] = rides.timestamp.str[:10].where(good)
    updates["day"] = updates.sent_at.dt.strftime("%Y-%m-%d")
    active = updates.groupby("day").driver_id.nunique()
    rows = []
    for day in {*rides.day.dropna(), *active.index, None}:
        own = rides[rides.day.isna() if day is None else rides.day == day]
        if day is None and own.empty:
            continue
        short = own[(own.distance_km.round(2) <= 2) & (own.traffic_delay_multiplier.astype(float).round(2) <= 1.2) & (own.fare_euros.round(2) >= 15)]
        means = [own[c].astype(float).mean() for c in ("fare_euros", "pickup_eta_min", "driver_rating_given")]
        rows.append((day, len(own), int(active.get(day, 0)), own.fare_euros.astype(float).sum() if len(own) else None,
                     *[None if m != m else m for m in means], len(short)))
    return rows


def test_daily_report_resumes_without_losing_or_doubling(spark, sf0001, scratch):
    tables = {"ride-requests": "ride_messages", "driver-updates": "driver_messages"}

    def source(session, topic, options):
        return stream_table(session, f"{scratch}/{topic}", MESSAGE_SCHEMA)

    for part in range(3):
        for topic, table in tables.items():
            _arrive(f"{sf0001}/{table}.parquet", f"{scratch}/{topic}", part, 3)
        report = live.report_from_topics(spark, {}, f"{scratch}/landed", source)
    got = [(None if row[0] is None else row[0].isoformat(), *row[1:]) for row in report.collect()]
    assert_same_rows(got, _plain_report(spark, sf0001), places=4)


def test_report_of_nothing_is_empty(spark, sf0001):
    rides, updates = (read_table(spark, sf0001, name).limit(0) for name in ("rides", "driver_updates"))
    assert daily_service_report(rides, updates).count() == 0


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_message_times_do_not_depend_on_the_session_zone(spark, session_zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        instants = spark.sql("SELECT timestamp_micros(1761440400123456) AS t UNION ALL SELECT timestamp_micros(1761444000123456)")
        got = sorted(str(row[0]) for row in instants.select(wall_clock("t", "Europe/Madrid")).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-10-26 02:00:00.123456", "2025-10-26 03:00:00.123456"]
