import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.core import bucket_start, demand_period, parse_request_time, rnd, seconds_between
from ridepulse.functions.geo import ellipsoid_km, grid_cell
from ridepulse.functions.tariff import clamp_rating, fare, ride_minutes, surge_multiplier, traffic_multiplier
from ridepulse.operators.pricing import fares, ride_times, traffic_levels
from tests.builders import hour_rules_df, rate_card_df, ride_frame, rides_df


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2025-04-14T08:15:30", dt.datetime(2025, 4, 14, 8, 15, 30)),
        ("2025-04-14T08:15:30.5", dt.datetime(2025, 4, 14, 8, 15, 30, 500000)),
        ("2025-04-14T08:15:30.123456", dt.datetime(2025, 4, 14, 8, 15, 30, 123456)),
        ("1970-01-01T00:00:00", dt.datetime(1970, 1, 1)),
        ("2024-02-29T23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-04-14T08:15:30.1234567", None),
        ("2025-04-31T10:00:00", None),
        ("2025-02-29T10:00:00", None),
        ("2025-04-14T24:00:00", None),
        ("", None),
        (None, None),
        ("14/04/2025 08:15", None),
        ("2025-04-14 08:15:30", None),
        (" 2025-04-14T08:15:30", None),
        ("2025-04-14T08:15:30Z", None),
        ("2025-04-14T08:15", None),
    ],
)
def test_request_time_parsing(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_request_time("t").alias("e")).first()
    assert row.e == expected


def test_rnd_reads_stored_floats_at_their_decimals(spark):
    df = spark.createDataFrame([(1.05,), (2.675,), (0.125,), (-1.005,)], "x float")
    got = [r.r for r in df.select(rnd("x", 2).alias("r")).collect()]
    assert got == [1.05, 2.67, 0.13, -1.0]  # 2.675 is stored as 2.67499995...


def test_ellipsoid_distance_example_and_symmetry(spark):
    df = spark.createDataFrame([(40.40, -3.72, 40.44, -3.67)], "a double, b double, c double, d double")
    row = df.select(ellipsoid_km("a", "b", "c", "d").alias("ab"), ellipsoid_km("c", "d", "a", "b").alias("ba")).first()
    assert round(row.ab, 6) == 6.142913
    assert math.isclose(row.ab, row.ba, rel_tol=0, abs_tol=1e-12)


def test_grid_cells_round_down_including_negatives(spark):
    df = spark.createDataFrame([(40.41, -3.705), (40.4099995, -3.0), (0.0, -0.000001)], "lat double, lon double")
    got = [(r.y, r.x) for r in df.select(grid_cell("lat").alias("y"), grid_cell("lon").alias("x")).collect()]
    assert got == [(4041, -371), (4041, -300), (0, -1)]


def test_bucket_start_keeps_null_times(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 4, 14, 10, 47, 13),), (None,)], "t timestamp_ntz")
    got = [r.b for r in df.select(bucket_start("t", 15).alias("b")).collect()]
    assert got == [dt.datetime(2025, 4, 14, 10, 45), None]


def test_demand_periods(spark):
    df = spark.createDataFrame([(h,) for h in range(24)] + [(None,)], "h int")
    got = {r.h: r.p for r in df.select("h", demand_period("h").alias("p")).collect()}
    assert {h for h, p in got.items() if p == "rush"} == {6, 7, 8, 9, 17, 18, 19, 20}
    assert {h for h, p in got.items() if p == "night"} == {22, 23, 0, 1}
    assert {h for h, p in got.items() if p == "midday"} == {12, 13, 14}
    assert got[None] is None and got[2] == "quiet"


def test_surge_rule(spark):
    df = spark.createDataFrame([(10, 0, 1.3), (10, 10, 1.0), (1, 10, 1.0), (100, 1, 1.8), (None, 3, 1.0)],
                               "d long, s long, b double")
    got = [r.x for r in df.select(surge_multiplier("d", "s", "b").alias("x")).collect()]
    assert got == [3.5, 1.0, 0.1, 3.5, None]
    floored = df.select(surge_multiplier("d", "s", "b", floor=1.0).alias("x")).collect()
    assert floored[2].x == 1.0


def test_tariff_examples(spark):
    # 3 km, surge 2, pickup 1.5 km, 10 min, hour 8
    cases = {"Standard": 14.70, "XL": 16.14, "Electric": 18.15, "Luxury": 23.90}
    frame = ride_frame([{"vehicle_type": v, "distance_km": 3.0, "surge_multiplier": 2.0,
                         "pickup_distance_km": 1.5, "estimated_ride_time_min": 10.0,
                         "timestamp": "2025-04-14T08:10:00"} for v in cases]
                       + [{"vehicle_type": "Moto"}, {"timestamp": "broken"}])
    rides = rides_df(spark, frame)
    got = [r.fare for r in fares(rides, rate_card_df(spark), hour_rules_df(spark)).orderBy("request_id").collect()]
    assert got == list(cases.values()) + [None, None]


def test_ride_times_and_traffic_examples(spark):
    frame = ride_frame([{"distance_km": 3.0, "traffic_delay_multiplier": 1.5, "pickup_distance_km": 1.5}])
    row = ride_times(rides_df(spark, frame)).first()
    assert (row.ride_time_min, row.eta_min) == (9.0, 3.0)
    frame = ride_frame([{"timestamp": f"2025-04-14T{h:02d}:00:00"} for h in (6, 7, 12, 21)])
    got = [r.traffic for r in traffic_levels(rides_df(spark, frame), hour_rules_df(spark)).orderBy("request_id").collect()]
    assert got == [1.05, 1.70, 1.30, 1.05]


def test_rules_return_null_on_missing_inputs(spark):
    df = spark.createDataFrame([(None, 2.0), (float("nan"), 1.0), (2.5, 1.0), (5.3, 1.0)], "r double, x double")
    got = df.select(
        clamp_rating("r").alias("c"),
        fare(F.lit(None).cast("double"), 0.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0).alias("f"),
        ride_minutes(F.lit(None).cast("double")).alias("m"),
        traffic_multiplier(F.lit(None).cast("double"), 1.1).alias("t"),
    ).collect()
    assert [r.c for r in got] == [None, None, 3.0, 5.0]
    assert all(r.f is None and r.m is None and r.t is None for r in got)


def test_request_time_with_a_trailing_newline_does_not_parse(spark):
    rows = spark.createDataFrame([("2025-04-14T10:00:00",), ("2025-04-14T10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_request_time("t")).collect()] == [False, True]


def test_seconds_between_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        row = spark.sql("select timestamp_ntz'2025-03-30 01:50:00' a, timestamp_ntz'2025-03-30 02:10:00.5' b")
        assert row.select(seconds_between("a", "b"), seconds_between("b", "a")).first()[:] == (1200.5, -1200.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
