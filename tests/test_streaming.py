"""Streaming jobs: restarts lose and double nothing, late rows count, state ignores arrival order."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridepulse.operators import drivers, feed, metrics
from ridepulse.schemas import DRIVER_UPDATE_SCHEMA, MESSAGE_SCHEMA, RIDE_SCHEMA
from ridepulse.sources.tables import stream_table
from ridepulse.streaming import jobs
from ridepulse.streaming.jobs import DRAIN, StreamPaths
from tests.compare import assert_same_rows
from tests.conftest import duck_over_folder


def _split(src: str, dest: str, parts: int, sort_by: str | None = None, descending: bool = False) -> list[str]:
    """Write a table as ``parts`` files, in arrival order or sorted, and return their paths."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if descending else "ascending")])
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _hide(paths):
    for p in paths:
        os.rename(p, os.path.join(os.path.dirname(p), "." + os.path.basename(p)))


def _show(paths):
    for p in paths:
        os.rename(os.path.join(os.path.dirname(p), "." + os.path.basename(p)), p)


def test_ride_landing_survives_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "messages")
    files = _split(f"{sf001}/ride_messages.parquet", src, 4)
    _hide(files[2:])  # only the first two files have arrived
    root = os.path.join(scratch, "landing")
    stream = stream_table(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=1)
    jobs.start_ride_feed_landing(stream, root, trigger=DRAIN).awaitTermination()
    first = jobs.landed_ride_table(spark, root).count()
    _show(files[2:])
    for _ in range(2):  # a restart with new files, then one with nothing new
        stream = stream_table(spark, src, MESSAGE_SCHEMA, max_files_per_trigger=1)
        jobs.start_ride_feed_landing(stream, root, trigger=DRAIN).awaitTermination()
    decoded = feed.decode_ride_messages(spark.read.parquet(f"{sf001}/ride_messages.parquet"))
    landed = jobs.landed_ride_table(spark, root)
    assert 0 < first < landed.count()
    assert landed.exceptAll(feed.landed_rides(decoded)).count() == 0
    assert feed.landed_rides(decoded).exceptAll(landed).count() == 0
    quarantined = jobs.quarantine_table(spark, root)
    assert quarantined.count() == feed.rejected_messages(decoded).count() > 0
    assert landed.count() + quarantined.count() == decoded.count()


def test_windowed_metrics_count_late_rows(spark, sf0001, scratch):
    src = os.path.join(scratch, "rides")
    # arrival in descending time order: every later file holds rows for earlier windows
    _split(f"{sf0001}/rides.parquet", src, 3, sort_by="timestamp", descending=True)
    root = os.path.join(scratch, "windowed")
    stream = stream_table(spark, src, RIDE_SCHEMA, max_files_per_trigger=1)
    jobs.start_windowed_ride_metrics(stream, root, trigger=DRAIN).awaitTermination()
    got = jobs.windowed_table(spark, root).collect()
    assert_same_rows(got, duck_over_folder(sf0001).execute(jobs.WINDOWED_RIDE_METRICS_SQL).fetchall())


def test_windowed_demand_supply_matches_batch(spark, sf0001, scratch):
    rides_src, ups_src = os.path.join(scratch, "rides"), os.path.join(scratch, "updates")
    _split(f"{sf0001}/rides.parquet", rides_src, 2)
    _split(f"{sf0001}/driver_updates.parquet", ups_src, 2)
    root = os.path.join(scratch, "wds")
    q = jobs.start_windowed_demand_supply(stream_table(spark, rides_src, RIDE_SCHEMA, 1),
                                          stream_table(spark, ups_src, DRIVER_UPDATE_SCHEMA, 1), root, trigger=DRAIN)
    q.awaitTermination()
    assert_same_rows(jobs.demand_supply_table(spark, root).collect(),
                     duck_over_folder(sf0001).execute(jobs.WINDOWED_DEMAND_SUPPLY_SQL).fetchall())


def test_driver_state_ignores_arrival_order(spark, sf0001, scratch):
    src = os.path.join(scratch, "updates")
    _split(f"{sf0001}/driver_updates.parquet", src, 4, sort_by="sent_at", descending=True)
    root = os.path.join(scratch, "state")
    jobs.start_driver_state(stream_table(spark, src, DRIVER_UPDATE_SCHEMA, 1), root, trigger=DRAIN).awaitTermination()
    got = jobs.snapshot_table(spark, root).collect()
    assert_same_rows(got, duck_over_folder(sf0001).execute(drivers.DRIVER_CURRENT_STATE_SQL).fetchall())


def test_live_reports_equal_batch_reports(spark, sf0001, scratch):
    src = os.path.join(scratch, "rides")
    _split(f"{sf0001}/rides.parquet", src, 3)
    root = os.path.join(scratch, "live")
    jobs.start_live_hourly_metrics(stream_table(spark, src, RIDE_SCHEMA, 1), root, trigger=DRAIN).awaitTermination()
    batch = metrics.hourly_metrics(spark.read.parquet(f"{sf0001}/rides.parquet"))
    assert_same_rows(jobs.snapshot_table(spark, root).collect(), batch.collect())


def test_deduplicated_landing_keeps_each_request_once(spark, sf001, scratch):
    src = os.path.join(scratch, "messages")
    _split(f"{sf001}/ride_messages.parquet", src, 3)
    root = os.path.join(scratch, "dedup")
    q = jobs.start_deduplicated_ride_landing(stream_table(spark, src, MESSAGE_SCHEMA, 1), root, trigger=DRAIN)
    q.awaitTermination()
    landed = spark.read.parquet(StreamPaths.under(root).output)
    decoded = feed.landed_rides(feed.decode_ride_messages(spark.read.parquet(f"{sf001}/ride_messages.parquet")))
    assert landed.count() == decoded.select("request_id").distinct().count()
    assert landed.groupBy("request_id").count().where(F.col("count") > 1).count() == 0
    assert landed.exceptAll(decoded).count() == 0


@pytest.mark.parametrize("trigger", [DRAIN])
def test_dual_landing_names_both_queries(spark, sf0001, scratch, trigger):
    rides_src, drv_src = os.path.join(scratch, "r"), os.path.join(scratch, "d")
    _split(f"{sf0001}/ride_messages.parquet", rides_src, 2)
    _split(f"{sf0001}/driver_messages.parquet", drv_src, 2)
    running = jobs.start_dual_feed_landing(stream_table(spark, rides_src, MESSAGE_SCHEMA, 1),
                                           stream_table(spark, drv_src, MESSAGE_SCHEMA, 1), scratch, trigger)
    assert {q.name for q in running.values()} == {"land_ride_feed", "land_driver_feed"}
    for q in running.values():
        q.awaitTermination()
    jobs.stop_all(running)
    assert jobs.landed_driver_table(spark, f"{scratch}/driver_feed").count() == \
        feed.landed_driver_updates(feed.decode_driver_messages(
            spark.read.parquet(f"{sf0001}/driver_messages.parquet"))).count()


def test_long_running_landings_can_be_listed_and_stopped(spark, sf0001, scratch):
    rides_src, drv_src = os.path.join(scratch, "r"), os.path.join(scratch, "d")
    _split(f"{sf0001}/ride_messages.parquet", rides_src, 1)
    _split(f"{sf0001}/driver_messages.parquet", drv_src, 1)
    running = jobs.start_dual_feed_landing(stream_table(spark, rides_src, MESSAGE_SCHEMA),
                                           stream_table(spark, drv_src, MESSAGE_SCHEMA), scratch,
                                           {"processingTime": "1 second"})
    try:
        for q in running.values():
            q.processAllAvailable()
        assert {"land_ride_feed", "land_driver_feed"} <= set(jobs.running_queries(spark))
    finally:
        jobs.stop_all(running)
    assert not any(q.isActive for q in running.values())
    assert not {"land_ride_feed", "land_driver_feed"} & set(jobs.running_queries(spark))


def test_late_rows_always_count(spark, sf0001, scratch):
    # newest rows first, so that every later file is late
    rides, updates = os.path.join(scratch, "rides"), os.path.join(scratch, "updates")
    _split(f"{sf0001}/rides.parquet", rides, 3, sort_by="timestamp", descending=True)
    _split(f"{sf0001}/driver_updates.parquet", updates, 3, sort_by="sent_at", descending=True)
    rides, updates = stream_table(spark, rides, RIDE_SCHEMA, 1), stream_table(spark, updates, DRIVER_UPDATE_SCHEMA, 1)
    jobs.start_windowed_ride_metrics(rides, f"{scratch}/metrics", trigger=DRAIN).awaitTermination()
    jobs.start_windowed_demand_supply(rides, updates, f"{scratch}/supply", trigger=DRAIN).awaitTermination()
    duck = duck_over_folder(sf0001)
    assert_same_rows(jobs.windowed_table(spark, f"{scratch}/metrics").collect(),
                     duck.execute(jobs.WINDOWED_RIDE_METRICS_SQL).fetchall())
    assert_same_rows(jobs.demand_supply_table(spark, f"{scratch}/supply").collect(),
                     duck.execute(jobs.WINDOWED_DEMAND_SUPPLY_SQL).fetchall())


def test_landing_prunes_by_message_date(spark, sf0001, scratch):
    src = os.path.join(scratch, "messages")
    _split(f"{sf0001}/ride_messages.parquet", src, 1)
    root = os.path.join(scratch, "landing")
    jobs.start_ride_feed_landing(stream_table(spark, src, MESSAGE_SCHEMA), root, trigger=DRAIN).awaitTermination()
    landed = spark.read.schema(jobs.landing_schema(RIDE_SCHEMA)).parquet(f"{root}/landed")
    one_day = landed.where((F.col("outcome") == "landed") & (F.col("message_date") == "2025-04-20"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "message_date" in plan
    assert one_day.count() == landed.where(F.to_date("message_time") == "2025-04-20").where(
        F.col("outcome") == "landed").count() > 0
