"""Dispatching, occupancy, forecasts, waiting points and settlements. All rows are made up for the tests."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridepulse.functions.geo import ellipsoid_km
from ridepulse.operators import dispatch, drivers, forecast, occupancy, settlements, waiting
from ridepulse.operators.geo import ELLIPSOID_KM_SQL
from ridepulse.plans import storage
from ridepulse.schemas import ROSTER_SCHEMA
from ridepulse.sources.tables import read_table
from tests.builders import odd_ride_rows, ride_frame, rides_df, ts, updates_df
from tests.compare import assert_same_rows
from tests.conftest import duck_over_folder, duck_over_frames


def _time(rng, hours=30):
    moment = ts("2025-04-14T00:00:00") + dt.timedelta(seconds=30 * rng.randrange(hours * 120))
    return moment.isoformat()


@pytest.fixture(scope="module")
def busy_city():
    """Rides of which one shared name has most, ties in place and time, and pickups far away."""
    rng = random.Random(8)
    rides = [{"timestamp": _time(rng), "driver_name": rng.choice(["Fleet Test"] * 5 + ["Ana Test", "Bea Test"]),
              "pickup_latitude": 40 + rng.randrange(60) / 100, "pickup_longitude": -3 - rng.randrange(60) / 100,
              "pickup_eta_min": rng.choice([0.0, 2.5, 7.1, float("nan"), -1.0]),
              "estimated_ride_time_min": rng.choice([0.0, 10.0, 33.3])} for _ in range(400)]
    rides += [{"timestamp": _time(rng), "pickup_latitude": 0.0, "pickup_longitude": 0.0} for _ in range(5)]
    updates = [(f"d{rng.randrange(9)}", "Fleet Test", 40 + rng.randrange(60) / 100, -3 - rng.randrange(60) / 100,
                rng.choice(["available", "available", "busy", "Available"]), ts(_time(rng, 26))) for _ in range(500)]
    return rides + rides[:20], updates + updates[:20]


def _duck(spark, rides, updates):
    return duck_over_frames(rides=ride_frame(rides), driver_updates=updates_df(spark, updates).toPandas())


def test_nearest_free_driver_equals_a_search_of_all(spark, busy_city):
    rides, updates = busy_city
    got = dispatch.nearest_available_driver(rides_df(spark, ride_frame(rides)), updates_df(spark, updates)).collect()
    assert_same_rows(got, _duck(spark, rides, updates).execute(dispatch.NEAREST_AVAILABLE_DRIVER_SQL).fetchall())
    assert any(row.nearest_km and row.nearest_km > 1000 for row in got) and any(row.driver_id is None for row in got)


@pytest.mark.parametrize("part_rows", [dispatch.PART_ROWS, 40])
def test_nearest_of_many_drivers_free_at_once(spark, monkeypatch, part_rows):
    monkeypatch.setattr(dispatch, "PART_ROWS", part_rows)
    rng = random.Random(5)
    places = [(round(40 + rng.random() / 50, 5), round(-3 - rng.random() / 50, 5)) for _ in range(300)] + [(0.0, 0.0)]
    updates = [(f"d{n}", "Ana Test", *rng.choice(places), rng.choice(["available"] * 9 + ["busy"]),
                ts("2025-04-14T08:00:00") + dt.timedelta(seconds=rng.randrange(1200))) for n in range(1000)]
    rides = [{"timestamp": (ts("2025-04-14T08:05:00") + dt.timedelta(seconds=rng.randrange(1200))).isoformat(),
              "pickup_latitude": latitude, "pickup_longitude": longitude}
             for latitude, longitude in [*rng.choices(places, k=200), *[(40.01 + n / 9e3, -3.01) for n in range(100)], (-80.0, 170.0)]]
    got = dispatch.nearest_available_driver(rides_df(spark, ride_frame(rides)), updates_df(spark, updates)).collect()
    assert_same_rows(got, _duck(spark, rides, updates).execute(dispatch.NEAREST_AVAILABLE_DRIVER_SQL).fetchall())


def test_a_ride_is_compared_with_few_of_the_drivers_around_it(monkeypatch):
    """Ten times the rides and drivers in one place and slot must not make a hundred times the distances."""
    compared = []

    def counted(*coordinates):
        km = ellipsoid_km(*coordinates)
        compared.append(km.size)
        return km

    monkeypatch.setattr(dispatch, "ellipsoid_km", counted)
    rng, start = np.random.default_rng(3), np.datetime64("2025-04-14T08:00:00", "us")
    distances = []
    for n in (1000, 10_000):
        compared.clear()
        lat, lon, from_lat, from_lon = rng.random((4, n)) / 100
        since = start + rng.integers(0, 6 * 10**8, n)
        rides = pa.table({"request_id": [str(i) for i in range(n)], "event_time": start + rng.integers(0, 6 * 10**8, n),
                          "pickup_latitude": from_lat, "pickup_longitude": from_lon})
        drivers = pa.table({"driver_id": [str(i) for i in range(n)], "latitude": lat, "longitude": lon,
                            "since": since, "until": since + 18 * 10**8})
        assert len(dispatch.nearest_in_slot(rides, drivers)) > 0.99 * n
        distances.append(sum(compared))
    assert distances[1] < 40 * distances[0] and distances[1] < 0.05 * n * n


def test_a_driver_is_free_after_a_report_and_for_half_an_hour(spark):
    report = ("d1", "Ana Test", 40.41, -3.7, "available", ts("2025-04-14T23:50:00"))
    later = ("d1", "Ana Test", 40.41, -3.7, "busy", ts("2025-04-15T00:05:00"))
    times = ["2025-04-14T23:50:00", "2025-04-14T23:50:00.000001", "2025-04-15T00:05:00", "2025-04-15T00:05:01",
             "2025-04-15T00:20:00", "2025-04-15T00:20:01", "bad"]
    rides = rides_df(spark, ride_frame([{"timestamp": t} for t in times]))
    for updates, free in (([report, later], [False, True, True, False, False, False, False]),
                          ([report], [False, True, True, True, True, False, False])):
        got = dispatch.nearest_available_driver(rides, updates_df(spark, updates)).orderBy("request_id").collect()
        assert [row.driver_id == "d1" for row in got] == free


def test_simultaneous_rides_equal_one_sweep(spark, busy_city):
    rides, updates = busy_city
    rides = rides + odd_ride_rows()
    got = occupancy.simultaneous_rides(rides_df(spark, ride_frame(rides))).collect()
    assert_same_rows(got, _duck(spark, rides, updates).execute(occupancy.SIMULTANEOUS_RIDES_SQL).fetchall())


def test_rides_that_only_touch_do_not_overlap(spark):
    ten = {"pickup_eta_min": 0.0, "estimated_ride_time_min": 10.0}
    rides = [{"timestamp": "2025-04-14T08:50:00", **ten}, {"timestamp": "2025-04-14T09:00:00", **ten}]
    row, = occupancy.simultaneous_rides(rides_df(spark, ride_frame(rides))).collect()
    assert (row.peak_rides, row.peak_at, row.occupied_min) == (1, ts("2025-04-14T08:50:00"), 20.0)


def test_forecast_ignores_what_comes_later_and_beats_the_hourly_mean(spark, sf001):
    rides = read_table(spark, sf001, "rides")
    start = ts("2025-05-05T00:00:00")
    full = forecast.demand_forecast(rides).toPandas()
    past = forecast.demand_forecast(rides.where(F.col("timestamp") < "2025-05-05")).toPandas()
    keys = ["cell_y", "cell_x", "window_start"]
    both = full.merge(past, on=keys, how="outer", suffixes=("", "_past"), validate="one_to_one")
    assert len(both) == len(full) == len(past) and (both.forecast - both.forecast_past).abs().max() < 1e-9
    assert full.groupby(["cell_y", "cell_x"]).size().eq(168).all() and (full.forecast >= 0).all()
    assert full.window_start.min() == start and past.actual.sum() == 0 < full.actual.sum()

    hourly = duck_over_folder(sf001).execute(f"""SELECT CAST(floor(floor(pickup_latitude * 1e6 + 0.5) / 1e4) AS BIGINT) AS cell_y,
        CAST(floor(floor(pickup_longitude * 1e6 + 0.5) / 1e4) AS BIGINT) AS cell_x, hour(t) AS hour, count(*) / 21 AS mean FROM (
        SELECT DISTINCT ON (request_id) *, TRY_CAST("timestamp" AS TIMESTAMP) AS t FROM rides WHERE "timestamp" LIKE '____-__-__T%')
        WHERE t >= TIMESTAMP '{start - dt.timedelta(days=21)}' AND t < TIMESTAMP '{start}' GROUP BY ALL""").df()
    full["hour"] = full.window_start.dt.hour
    full = full.merge(hourly, on=["cell_y", "cell_x", "hour"], how="left").fillna({"mean": 0})
    assert ((full.forecast - full.actual) ** 2).sum() <= 1.1 * ((full["mean"] - full.actual) ** 2).sum()


def test_forecast_without_past_rides_is_empty(spark):
    assert forecast.demand_forecast(rides_df(spark, ride_frame([{"timestamp": "2025-05-06T10:00:00"}]))).count() == 0


def test_waiting_points_are_settled_and_cover_all_pickups(spark, sf0001):
    rides = read_table(spark, sf0001, "rides")
    points = waiting.waiting_points(rides, k=7).toPandas()
    con = duck_over_folder(sf0001)
    con.register("points", points)
    km = ELLIPSOID_KM_SQL
    own = con.execute(f"""WITH p AS (SELECT DISTINCT ON (request_id) pickup_latitude AS lat, pickup_longitude AS lon, request_id FROM rides
        WHERE NOT (pickup_latitude = 0 AND pickup_longitude = 0)),
      near AS (SELECT DISTINCT ON (request_id) p.*, w.*, {km.format(la1='lat', lo1='lon', la2='latitude', lo2='longitude')} AS km
               FROM p, points w ORDER BY request_id, km, point_id),
      m AS (SELECT point_id, any_value(latitude) AS la, any_value(longitude) AS lo, avg(lat) AS mla, avg(lon) AS mlo, count(*) AS n,
              avg(km) AS mean_km FROM near GROUP BY point_id)
      SELECT point_id, n, mean_km, {km.format(la1='la', lo1='lo', la2='mla', lo2='mlo')} AS off FROM m ORDER BY point_id""").df()
    points = points.sort_values("point_id", ignore_index=True)
    assert list(own.point_id) == list(points.point_id) == list(range(1, 8))
    assert (own.n == points.pickups).all() and ((own.mean_km - points.mean_km).abs() < 1e-9).all() and (own.off <= 0.05).all()


def test_fewer_places_than_waiting_points(spark):
    places = [(40.1, -3.1), (40.1, -3.1), (40.2, -3.2), (0.0, 0.0), (float("nan"), -3.0)]
    rides = rides_df(spark, ride_frame([{"pickup_latitude": a, "pickup_longitude": b} for a, b in places]))
    got = waiting.waiting_points(rides).collect()
    assert sorted((row.latitude, row.longitude, row.pickups, row.mean_km) for row in got) == [(40.1, -3.1, 2, 0.0), (40.2, -3.2, 1, 0.0)]
    assert waiting.waiting_points(rides.limit(0)).count() == 0


def _roster(spark):
    names = [("d1", "Ana Test"), ("d2", "Bea Test"), ("d3", "Ñoño Ibáñez"), ("d4", "Twin Test"), ("d5", "Twin Test")]
    return spark.createDataFrame([(i, n, "XL", None, "busy", 6, 24 if n == "Bea Test" else 8) for i, n in names], ROSTER_SCHEMA)


def test_each_ride_is_settled_or_held_back(spark):
    rows = odd_ride_rows() + [{"driver_name": "Twin Test"}, {"driver_name": "Nobody"}, {"fare_euros": float("nan")},
                              {"fare_euros": 0.1, "payment_method": "cash"}, {"fare_euros": 0.2}]
    assigned = settlements.assigned_rides(rides_df(spark, ride_frame(rows)), _roster(spark))
    got = settlements.driver_settlements(assigned).collect()
    con = duck_over_frames(rides=ride_frame(rows), drivers=_roster(spark).drop("location").toPandas())
    assert_same_rows(got, con.execute(settlements.DRIVER_SETTLEMENTS_SQL).fetchall())
    reasons = {row.reason for row in settlements.held_back_rides(assigned).collect()}
    assert reasons == {"no_driver", "unknown_driver", "ambiguous_driver", "bad_time", "no_fare"}
    assert sum(row.rides for row in got) + settlements.held_back_rides(assigned).count() == assigned.count() == len(rows) - 1


def test_settlement_job_and_fleet_share_match_their_sql(spark, sf0001):
    con = duck_over_folder(sf0001)
    assert_same_rows(storage.driver_settlements(spark, sf0001).collect(), con.execute(settlements.DRIVER_SETTLEMENTS_SQL).fetchall())
    share = drivers.fleet_login_share(*[read_table(spark, sf0001, name) for name in ("rides", "driver_updates", "drivers")])
    assert_same_rows(share.collect(), con.execute(drivers.FLEET_LOGIN_SHARE_SQL).fetchall())
