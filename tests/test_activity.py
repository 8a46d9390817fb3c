"""Driver status durations, surge drift and passenger repeat rides."""

# Driver names, ids, positions and times built in these tests are made up for the tests.

import datetime as dt

import pytest

from ridepulse.operators import activity, market
from ridepulse.sources.tables import read_table
from tests.builders import ts, updates_df
from tests.compare import assert_same_rows
from tests.conftest import duck_over_folder


def test_status_durations_split_at_midnight_and_cap_gaps(spark):
    ups = updates_df(spark, [
        ("d1", "Ana Test", 40.4, -3.7, "available", ts("2025-04-14T23:50:00")),
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-15T00:05:00")),   # 10 min before, 5 after midnight
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-15T00:05:00")),   # a repeat: zero length
        ("d1", "Ana Test", 40.4, -3.7, "offline", ts("2025-04-15T02:00:00")),  # 30 min cap after 00:05
        ("d2", "Bea Test", 40.5, -3.6, "available", ts("2025-04-14T23:45:00")),  # capped, crosses midnight
    ])
    got = {(r.driver_id, str(r.day), r.status): r.seconds
           for r in activity.driver_status_durations(ups).collect()}
    assert got == {
        ("d1", "2025-04-14", "available"): 600.0,
        ("d1", "2025-04-15", "available"): 300.0,
        ("d1", "2025-04-15", "busy"): 1800.0,
        ("d1", "2025-04-15", "offline"): 1800.0,
        ("d2", "2025-04-14", "available"): 900.0,
        ("d2", "2025-04-15", "available"): 900.0,
    }


def test_status_durations_reject_gaps_of_a_day(spark):
    with pytest.raises(ValueError):
        activity.driver_status_durations(updates_df(spark, []), max_gap_minutes=24 * 60)


def test_status_durations_match_sql(spark, sf0001):
    got = activity.driver_status_durations(read_table(spark, sf0001, "driver_updates")).collect()
    assert_same_rows(got, duck_over_folder(sf0001).execute(activity.DRIVER_STATUS_DURATIONS_SQL).fetchall())
    total = sum(r.seconds for r in got)
    assert total > 0 and all(r.seconds >= 0 for r in got)


def test_surge_drift_and_repeat_rides_match_sql(spark, sf0001):
    rides = read_table(spark, sf0001, "rides")
    surge = market.observed_surge(market.market_conditions(rides, read_table(spark, sf0001, "driver_updates")),
                                  read_table(spark, sf0001, "hour_rules"))
    con = duck_over_folder(sf0001)
    assert_same_rows(activity.surge_drift(rides, surge).collect(), con.execute(activity.SURGE_DRIFT_SQL).fetchall())
    assert_same_rows(activity.passenger_repeat_rides(rides).collect(),
                     con.execute(activity.PASSENGER_REPEAT_RIDES_SQL).fetchall())


def test_repeat_rides_count_replayed_copies_once(spark):
    from tests.builders import ride_frame, rides_df

    frame = ride_frame([{"request_id": "x", "passenger_id": "p"}, {"request_id": "x", "passenger_id": "p"},
                        {"request_id": "y", "passenger_id": "p", "timestamp": "2025-04-16T09:00:00"}])
    row = activity.passenger_repeat_rides(rides_df(spark, frame)).first()
    assert (row.rides, row.first_ride, row.last_ride) == (2, dt.datetime(2025, 4, 14, 8), dt.datetime(2025, 4, 16, 9))
    assert row.total_fare == pytest.approx(2 * 14.7, abs=1e-5)


def test_utilisation_is_the_busy_share_of_online_time(spark):
    ups = updates_df(spark, [
        ("d1", "Ana Test", 40.4, -3.7, "available", ts("2025-04-14T10:00:00")),
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-14T10:10:00")),     # 10 min available
        ("d1", "Ana Test", 40.4, -3.7, "offline", ts("2025-04-14T10:40:00")),  # 30 min busy
        ("d2", "Bea Test", 40.5, -3.6, "offline", ts("2025-04-14T09:00:00")),  # never online
    ])
    got = {r.driver_id: r for r in activity.driver_utilisation(ups).collect()}
    assert (got["d1"].available_s, got["d1"].busy_s, got["d1"].offline_s) == (600.0, 1800.0, 1800.0)
    assert got["d1"].utilisation == pytest.approx(0.75)
    assert got["d2"].utilisation is None and got["d2"].offline_s == 1800.0


def test_utilisation_matches_sql(spark, sf0001):
    got = activity.driver_utilisation(read_table(spark, sf0001, "driver_updates")).collect()
    assert_same_rows(got, duck_over_folder(sf0001).execute(activity.DRIVER_UTILISATION_SQL).fetchall())


def test_shift_adherence_wraps_past_midnight(spark):
    from ridepulse.schemas import ROSTER_SCHEMA

    roster = spark.createDataFrame([("d1", "Ana Test", "XL", None, "busy", 22, 4)], ROSTER_SCHEMA)
    ups = updates_df(spark, [
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-14T23:30:00")),
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-15T01:59:00")),
        ("d1", "Ana Test", 40.4, -3.7, "busy", ts("2025-04-15T02:00:00")),   # shift over
        ("d9", "Nobody", 40.4, -3.7, "busy", ts("2025-04-15T02:00:00")),     # not on the roster
    ])
    rows = activity.driver_shift_adherence(ups, roster).collect()
    assert [(r.driver_id, r.reports, r.in_shift_reports) for r in rows] == [("d1", 3, 2)]
    assert rows[0].in_shift_share == pytest.approx(2 / 3)


def test_shift_adherence_matches_sql(spark, sf0001):
    got = activity.driver_shift_adherence(read_table(spark, sf0001, "driver_updates"),
                                          read_table(spark, sf0001, "drivers")).collect()
    assert_same_rows(got, duck_over_folder(sf0001).execute(activity.DRIVER_SHIFT_ADHERENCE_SQL).fetchall())
