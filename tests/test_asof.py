"""The bucketed as-of join against a brute-force scan over every update."""

# Driver names, ids, positions and times built in these tests are made up for the tests.

import datetime as dt
import random

import pytest

from ridepulse.operators.asof import pickup_distances, ride_driver_position
from tests.builders import ride_frame, rides_df, ts, updates_df


def brute_force(ride_rows, update_rows):
    out = []
    for r in ride_rows:
        name, when = r["driver_name"], r["event_time"]
        best = None
        if name is not None and when is not None:
            for _, n, lat, lon, _, sent in update_rows:
                if n == name and sent < when:
                    cand = (sent, lat, lon)
                    if best is None or cand > best:
                        best = cand
        out.append((r["request_id"], name, when, best[1] if best else None, best[2] if best else None,
                    best[0] if best else None))
    return out


def _check(spark, rides_rows, update_rows, bucket="1 hour"):
    rides = rides_df(spark, ride_frame(rides_rows))
    got = ride_driver_position(rides, updates_df(spark, update_rows), bucket).collect()
    timed = {r.request_id: r.event_time for r in
             ride_driver_position(rides, updates_df(spark, update_rows).limit(0)).collect()}
    want = brute_force([{"request_id": f"r-{i:03d}", "driver_name": row.get("driver_name", "Ana Test"),
                         "event_time": timed[f"r-{i:03d}"]} for i, row in enumerate(rides_rows)], update_rows)
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_edge_cases(spark):
    updates = [
        ("d1", "Ana Test", 40.10, -3.10, "available", ts("2025-04-14T06:10:00")),
        ("d1", "Ana Test", 40.30, -3.30, "available", ts("2025-04-14T08:00:00")),  # exactly at a request
        ("d1", "Ana Test", 40.20, -3.20, "busy", ts("2025-04-14T07:59:00")),
        ("d9", "Ana Test", 40.25, -3.25, "busy", ts("2025-04-14T07:59:00")),  # same name, same time
        ("d2", "Bea Test", 40.40, -3.40, "busy", ts("2025-04-13T22:00:00")),  # a day before
        ("d3", "Ana Test ", 40.50, -3.50, "busy", ts("2025-04-14T07:00:00")),  # trailing space: other name
    ]
    rides = [
        {"timestamp": "2025-04-14T08:00:00"},  # update at 08:00 must not count
        {"timestamp": "2025-04-14T08:00:00.000001"},
        {"timestamp": "2025-04-14T06:10:00"},  # nothing strictly before
        {"timestamp": "2025-04-14T12:00:00"},  # carried across empty hours
        {"timestamp": "2025-04-14T10:00:00", "driver_name": "Bea Test"},
        {"timestamp": "2025-04-14T10:00:00", "driver_name": None},
        {"timestamp": "bad"},
        {"timestamp": "2025-04-14T10:00:00", "driver_name": "Nobody"},
        {"timestamp": "2025-04-14T07:30:00", "driver_name": "Ana Test "},
    ]
    _check(spark, rides, updates)
    _check(spark, rides, updates, bucket="15 minutes")


def test_random_against_brute_force(spark):
    rnd = random.Random(7)
    names = ["A", "B", "C"]
    start = dt.datetime(2025, 4, 14)
    updates = [(f"d{i % 4}", rnd.choice(names), round(rnd.uniform(40, 41), 6), round(rnd.uniform(-4, -3), 6),
                "available", start + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 7)))
               for i in range(300)]
    rides = [{"driver_name": rnd.choice(names + [None]),
              "timestamp": (start + dt.timedelta(minutes=rnd.randrange(0, 3 * 24 * 60, 7))).isoformat()}
             for _ in range(300)]
    _check(spark, rides, updates)


def test_one_name_with_most_rides_against_brute_force(spark):
    rnd = random.Random(8)
    start = dt.datetime(2025, 4, 14, 8)
    updates = [("d1", rnd.choice(["Fleet", "Fleet", "A"]), round(rnd.uniform(40, 41), 6), -3.5, "available",
                start + dt.timedelta(seconds=rnd.randrange(0, 3600, 20))) for _ in range(200)]
    rides = [{"driver_name": "A" if i % 10 == 0 else "Fleet",
              "timestamp": (start + dt.timedelta(seconds=rnd.randrange(0, 3600, 10))).isoformat()}
             for i in range(600)]
    _check(spark, rides, updates, bucket="15 minutes")


def test_rides_are_reduced_before_the_search(spark, sf0001):
    from ridepulse.sources.tables import read_table

    found = ride_driver_position(read_table(spark, sf0001, "rides"), read_table(spark, sf0001, "driver_updates"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert len(windows) == 2 and not any("request_id" in line for line in windows)
    assert plan.count("FileScan parquet") == 3  # the updates once, the rides to reduce and to answer


@pytest.mark.parametrize("bucket", ["1 hour", "1 day"])
def test_pickup_distance_is_null_without_position(spark, bucket):
    rides = rides_df(spark, ride_frame([{"driver_name": "Ghost"}, {}]))
    ups = updates_df(spark, [("d1", "Ana Test", 40.41, -3.70, "available", ts("2025-04-14T07:00:00"))])
    got = {r.request_id: r.pickup_km for r in pickup_distances(rides, ups, bucket).collect()}
    assert got["r-000"] is None and got["r-001"] == pytest.approx(0.0)


def test_plan_has_no_cartesian_product(spark):
    rides = rides_df(spark, ride_frame([{}]))
    ups = updates_df(spark, [("d1", "Ana Test", 40.41, -3.70, "available", ts("2025-04-14T07:00:00"))])
    plan = ride_driver_position(rides, ups)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_pickup_eta_accuracy_matches_sql(spark, sf0001):
    from ridepulse.operators.asof import PICKUP_ETA_ACCURACY_SQL, pickup_eta_accuracy
    from ridepulse.sources.tables import read_table
    from tests.compare import assert_same_rows
    from tests.conftest import duck_over_folder

    got = pickup_eta_accuracy(read_table(spark, sf0001, "rides"), read_table(spark, sf0001, "driver_updates"))
    rows = got.collect()
    assert_same_rows(rows, duck_over_folder(sf0001).execute(PICKUP_ETA_ACCURACY_SQL).fetchall())
    assert all(0 <= r.share_within_1_min <= 1 and r.mean_abs_error >= 0 for r in rows)
