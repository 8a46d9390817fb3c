"""Physical plans: pruned scans, pushed filters, bounded broadcasts, no Python outside the codec."""

import re

import pytest

from ridepulse.operators import feed, rides
from ridepulse.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NO_PYTHON = ["hourly_metrics", "driver_workload", "fares", "market_conditions", "ride_driver_position",
             "demand_vs_drivers_on_shift", "cell_demand_supply", "price_rides", "fare_audit",
             "rides_with_market", "clean_rides", "approx_drivers_by_window", "surge_drift"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_reports_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(reports, name)(spark, sf0001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInArrow" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_the_columns_a_report_uses(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(reports.hourly_metrics(spark, sf0001))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for used in ("timestamp", "vehicle_type", "pickup_eta_min", "fare_euros", "traffic_delay_multiplier"):
        assert used in schema
    for unused in ("passenger_name", "payment_method", "destination_latitude"):
        assert unused not in schema


def test_vehicle_filter_reaches_the_scan(spark, sf0001):
    from ridepulse.sources.tables import read_table

    plan = _plan(rides.filter_rides(read_table(spark, sf0001, "rides"), 7, 9, ["XL", "Luxury"]))
    pushed = plan[plan.index("PushedFilters"):].split("\n")[0]
    assert "vehicle_type" in pushed and "In(" in pushed


def test_hour_rules_are_broadcast(spark, sf0001):
    plan = _plan(reports.fares(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_as_of_join_reduces_instants_before_it_shuffles_them(spark, sf0001):
    # with broadcasts off, as for tables too big to broadcast
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.ride_driver_position(spark, sf0001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    lines = plan.split("\n")
    by_name = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(k_name#\d+, \d+\)", line)]
    # only the summary with a row per name and bucket is gathered by name alone
    assert len(by_name) == 1 and re.search(r"Aggregate\(key=\[k_name#\d+, k_bucket#\d+\]", lines[by_name[0] + 1])
    assert "partial_max" in plan and "ReusedExchange" in plan
    assert plan.count("FileScan parquet") == 3  # rides for their instants and for the join back, updates once


def test_streaming_decode_plan_is_arrow_batched(spark, sf0001):
    decoded = feed.decode_driver_messages(spark.read.parquet(f"{sf0001}/driver_messages.parquet"))
    plan = _plan(feed.landed_driver_updates(decoded))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("name, shuffles", [
    ("hourly_metrics", 1), ("driver_workload", 1), ("coverage_grid", 1), ("surge_grid", 1),
    ("cell_demand_supply", 1), ("dedupe_rides", 1), ("supply_by_shift", 1),
])
def test_single_shuffle_reports(spark, sf0001, name, shuffles):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(reports, name)(spark, sf0001))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert plan.count("Exchange hashpartitioning") == shuffles


def test_quality_issues_shuffle_once_on_request_id(spark, sf0001):
    from ridepulse.sources.tables import read_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(rides.ride_quality_issues(read_table(spark, sf0001, "rides")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1 and "hashpartitioning(request_id" in plan
