"""Landed-folder jobs: prefix reads, inventories, compaction, date partitions and the roster."""

import json
import os

import pytest
from pyspark.sql import functions as F

from ridepulse.operators import drivers, rides
from ridepulse.schemas import RIDE_SCHEMA
from ridepulse.sources import fs, landed
from ridepulse.sources.tables import read_table, stream_table
from ridepulse.streaming import jobs
from tests.compare import assert_same_rows


def test_prefix_scan_reads_any_case_at_any_depth(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "rides")
    table.repartition(2).write.parquet(f"{scratch}/a")
    table.repartition(2).write.parquet(f"{scratch}/b/c")
    for name in os.listdir(f"{scratch}/b/c"):
        if name.endswith(".parquet"):
            os.rename(f"{scratch}/b/c/{name}", f"{scratch}/b/c/{name[:-8]}.PaRqUeT")
    with open(f"{scratch}/b/notes.log", "w") as fh:
        fh.write("not data\n")
    got = landed.prefix_scan(spark, scratch, RIDE_SCHEMA)
    assert got.count() == 2 * table.count()
    assert got.exceptAll(table.unionByName(table)).count() == 0


def test_prefix_scan_of_missing_or_empty_folder_is_empty(spark, scratch):
    missing = landed.prefix_scan(spark, f"{scratch}/nothing-here", RIDE_SCHEMA)
    assert missing.count() == 0 and missing.schema == RIDE_SCHEMA
    os.makedirs(f"{scratch}/empty")
    with open(f"{scratch}/empty/_SUCCESS", "w"):
        pass
    assert landed.prefix_scan(spark, f"{scratch}/empty", RIDE_SCHEMA).count() == 0


def test_inventory_rows_add_up(spark, sf0001, scratch):
    read_table(spark, sf0001, "rides").repartition(3).write.parquet(f"{scratch}/t")
    inv = landed.file_inventory(spark, f"{scratch}/t", RIDE_SCHEMA).collect()
    assert len(inv) == 3
    assert sum(r.rows for r in inv) == read_table(spark, sf0001, "rides").count()
    for r in inv:
        assert os.path.getsize(f"{scratch}/t/{r.file_name}") == r.file_size


def test_compaction_keeps_rows_and_reduces_files(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "rides")
    folder = f"{scratch}/landed"
    table.repartition(12).write.parquet(folder)
    before = fs.count_data_files(spark, folder)
    version = landed.compact_folder(spark, folder, RIDE_SCHEMA)
    assert fs.count_data_files(spark, f"{version}/rows") < before
    assert fs.count_data_files(spark, folder) == before
    assert_same_rows(landed.read_compacted(spark, folder, RIDE_SCHEMA).collect(), table.collect())

    table.limit(5).write.mode("append").parquet(folder)  # lands after the compaction
    expected = table.unionByName(table.limit(5)).collect()
    assert_same_rows(landed.read_compacted(spark, folder, RIDE_SCHEMA).collect(), expected)
    landed.compact_folder(spark, folder, RIDE_SCHEMA)
    assert_same_rows(landed.read_compacted(spark, folder, RIDE_SCHEMA).collect(), expected)


def test_streams_go_on_landing_into_a_compacted_folder(spark, sf0001, scratch):
    messages = read_table(spark, sf0001, "ride_messages")
    schema = jobs.landing_schema(RIDE_SCHEMA)
    source, root = f"{scratch}/topic", f"{scratch}/feed"

    def land(part):
        part.write.mode("append").parquet(source)
        jobs.start_ride_feed_landing(stream_table(spark, source, messages.schema), root, trigger=jobs.DRAIN).awaitTermination()

    def offsets():
        rows = landed.read_compacted(spark, f"{root}/landed", schema)
        return sorted((row["partition"], row["offset"]) for row in rows.collect())

    early = F.col("offset") % 2 == 0
    land(messages.where(early))
    version = landed.compact_folder(spark, f"{root}/landed", schema, ["outcome", "message_date"])
    assert any(name.startswith("outcome=") for name in os.listdir(f"{version}/rows"))
    assert offsets() == sorted((r["partition"], r["offset"]) for r in messages.where(early).collect())
    land(messages.where(~early))
    assert offsets() == sorted((r["partition"], r["offset"]) for r in messages.collect())


def test_date_partitions_read_back_exactly(spark, sf0001, scratch):
    dated = rides.with_event_time(read_table(spark, sf0001, "rides")).withColumn(
        "ride_date", F.to_date("event_time")).drop("event_time", "hour")
    landed.land_by_date(dated, f"{scratch}/by_date")
    back = spark.read.parquet(f"{scratch}/by_date")
    day = "2025-04-20"
    one_day = back.where(F.col("ride_date") == day)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ride_date" in plan
    assert_same_rows(one_day.collect(), dated.where(F.col("ride_date") == day).collect())
    assert back.where(F.col("ride_date").isNull()).count() == dated.where(F.col("ride_date").isNull()).count()


def test_roster_from_json_equals_roster_from_parquet(spark, sf0001, scratch):
    parquet_roster = landed.roster_scan(spark, f"{sf0001}/drivers.parquet")
    rows = [r.asDict(recursive=True) for r in parquet_roster.collect()]
    with open(f"{scratch}/roster.json", "w", encoding="utf-8") as fh:
        json.dump(rows, fh, ensure_ascii=False, indent=2)
    json_roster = landed.roster_scan(spark, f"{scratch}/roster.json", fmt="json")
    assert_same_rows(drivers.flatten_roster(json_roster).collect(), drivers.flatten_roster(parquet_roster).collect())


@pytest.mark.parametrize("table", ["rides", "driver_updates"])
def test_declared_schemas_match_the_files(spark, sf0001, table):
    declared = read_table(spark, sf0001, table).schema
    inferred = spark.read.parquet(f"{sf0001}/{table}.parquet").schema
    assert [(f.name, f.dataType) for f in declared] == [(f.name, f.dataType) for f in inferred]


def test_jobs_accept_empty_tables(spark, sf0001, scratch):
    import pyarrow.parquet as pq

    from ridepulse.plans import live, reports, storage

    for name in ["rides", "ride_messages", "driver_updates", "driver_messages", "drivers", "rate_card", "hour_rules"]:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        keep = table if name in ("rate_card", "hour_rules") else table.slice(0, 0)
        pq.write_table(keep, f"{scratch}/{name}.parquet")
    assert reports.fare_anomaly_model(spark, scratch).count() == 0
    assert storage.land_rides_by_date(spark, scratch).count() == 0
    assert live.ingest_ride_feed(spark, scratch).count() == 0
    counts = {r.feed: (r.messages_read, r.rows_landed, r.messages_quarantined)
              for r in live.dual_feed_ingest(spark, scratch).collect()}
    assert counts == {"rides": (0, 0, 0), "drivers": (0, 0, 0)}
    assert reports.ride_kpis(spark, scratch).first().total_rides == 0
