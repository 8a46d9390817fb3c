"""The nearest free driver for each ride request, to judge and improve dispatching.

A driver is free from an available report until the next report, and for ``max_age_min`` at most.
Rides meet free drivers in time slots. Within a slot, drivers are put into blocks of neighbours, and a
ride only looks into blocks that can hold a driver as near as the nearest one it has found so far. So
pairs of rides and drivers are never rows, however many drivers are free at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.core import bucket_start, measure
from ridepulse.functions.geo import WGS84_A_KM, WGS84_E2, ellipsoid_km
from ridepulse.operators.drivers import STATE_ORDER
from ridepulse.operators.geo import ELLIPSOID_KM_SQL
from ridepulse.operators.rides import PARSED_RIDES_SQL, dedupe_rides, with_event_time
from ridepulse.sources.steps import saved

SLOT_MINUTES = 10
PART_ROWS = 50_000  # about as many rides, and as many free drivers, are in a task's memory at once
RIDES_AT_ONCE = 512


def free_periods(updates: DataFrame, max_age_min: int = 30) -> DataFrame:
    """driver_id, latitude, longitude, since (exclusive) and until (inclusive) of each time a driver
    is free by its latest report. Reports of one time count as one, chosen as in the current-state
    table."""
    age = F.make_dt_interval(mins=F.lit(max_age_min))
    reports = updates.where("driver_id is not null and sent_at is not null").groupBy("driver_id", "sent_at").agg(
        F.max(F.struct(*[c for c in STATE_ORDER if c != "sent_at"])).alias("state"))
    # Only a report within the age limit can end a period, so each day needs no more than the reports
    # that follow it so closely. This keeps a driver's reports apart by day.
    day, before = F.date_trunc("day", "sent_at"), F.date_trunc("day", F.col("sent_at") - age)
    daily = reports.withColumn("day", F.explode(F.array_distinct(F.array(day, before))))
    following = F.lead("sent_at").over(Window.partitionBy("driver_id", "day").orderBy("sent_at"))
    return daily.withColumn("next", following).where((F.col("day") == day) & (F.col("state.status") == "available")).select(
        "driver_id", "state.latitude", "state.longitude", F.col("sent_at").alias("since"),
        F.least(F.coalesce("next", F.col("sent_at") + age), F.col("sent_at") + age).alias("until"))


def _least_km(lat: np.ndarray, lon: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """No point of a block is nearer than this to a ride. Blocks are given by their lowest and highest
    coordinates; the result has a row for each ride and a column for each block."""
    lat, lon = lat[:, None], lon[:, None]
    north = np.radians(np.maximum(0, np.maximum(lats[0] - lat, lat - lats[1])))
    east = np.radians(np.maximum(0, np.maximum(lons[0] - lon, lon - lons[1])))
    narrowest = np.cos(np.radians(np.clip((lats[:, None] + lat) / 2, -90, 90))).min(axis=0)
    return WGS84_A_KM * np.hypot((1 - WGS84_E2) * north, narrowest * east) * (1 - 1e-9)


def _free_meanwhile(first, last, lat, lon, since, until) -> np.ndarray:
    """The drivers who may be free for rides from the first to the last time. Of those who are free
    all the time at the very same place, only the first counts."""
    free = np.flatnonzero((since < last) & (until >= first) & np.isfinite(lat) & np.isfinite(lon))
    always = (since[free] < first) & (until[free] >= last)
    order = np.lexsort((~always, lon[free], lat[free]))
    free, always = free[order], always[order]
    again = (lat[free[1:]] == lat[free[:-1]]) & (lon[free[1:]] == lon[free[:-1]]) & always[1:]
    return free[np.append(True, ~again)] if len(free) else free


def _blocks(free: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Drivers sorted by latitude, as rows of neighbours; the last driver may be repeated."""
    size = max(8, int(len(free) ** 0.5))
    strips = max(1, int((len(free) / size) ** 0.5))
    free = free[np.lexsort((lon[free], np.arange(len(free)) * strips // len(free)))]
    return np.append(free, np.repeat(free[-1], -len(free) % size)).reshape(-1, size)


def nearest_in_slot(rides: pa.Table, drivers: pa.Table) -> pa.Table:
    """request_id, km and driver_id of the nearest driver for each ride for which one is free."""
    rides, drivers = rides.sort_by("event_time"), drivers.sort_by("driver_id")
    at, ride_lat, ride_lon = (rides.column(c).to_numpy() for c in ("event_time", "pickup_latitude", "pickup_longitude"))
    lat, lon, since, until = (drivers.column(c).to_numpy() for c in ("latitude", "longitude", "since", "until"))
    best_km, best = np.full(len(at), np.inf), np.full(len(at), len(lat))
    for start in range(0, len(at), RIDES_AT_ONCE):
        some = np.arange(start, min(start + RIDES_AT_ONCE, len(at)))
        free = _free_meanwhile(at[some[0]], at[some[-1]], lat, lon, since, until)
        some = some[np.isfinite(ride_lat[some]) & np.isfinite(ride_lon[some])]
        if not len(free):
            continue
        blocks = _blocks(free, lon)
        least = _least_km(ride_lat[some], ride_lon[some], *(
            np.array([of[blocks].min(axis=1), of[blocks].max(axis=1)]) for of in (lat, lon)))
        while len(some):
            rows, nearest = np.arange(len(some)), least.argmin(axis=1)
            going_on = (least[rows, nearest] <= best_km[some]) & (least[rows, nearest] < np.inf)
            some, least, block = some[going_on], least[going_on], nearest[going_on]
            least[np.arange(len(some)), block] = np.inf
            seen, ride = blocks[block], some[:, None]
            km = ellipsoid_km(lat[seen], lon[seen], ride_lat[ride], ride_lon[ride], np)
            km[(since[seen] >= at[ride]) | (until[seen] < at[ride])] = np.inf
            found_km = km.min(axis=1, initial=np.inf)
            found = np.where(km == found_km[:, None], seen, len(lat)).min(axis=1, initial=len(lat))
            better = (found_km < best_km[some]) | (found_km == best_km[some]) & (found_km < np.inf) & (found < best[some])
            best_km[some[better]], best[some[better]] = found_km[better], found[better]
    done = np.flatnonzero(best < len(lat))
    return pa.table({"request_id": rides.column("request_id").take(pa.array(done)), "km": best_km[done],
                     "driver_id": drivers.column("driver_id").take(pa.array(best[done]))})


def nearest_available_driver(rides: DataFrame, updates: DataFrame, max_age_min: int = 30) -> DataFrame:
    """request_id, driver_id and nearest_km of the nearest free driver, and sent_km, the stored
    pickup distance of the driver really sent.

    One row for each request. driver_id and nearest_km are null if the request time does not parse
    or nobody is free. Equal distances go to the smallest driver_id. Every ride is judged by itself,
    so one driver may be the nearest for several.
    """
    asked, _ = saved(with_event_time(dedupe_rides(rides)).select(
        "request_id", "event_time", "pickup_latitude", "pickup_longitude", measure("pickup_distance_km").alias("sent_km"),
        bucket_start("event_time", SLOT_MINUTES).alias("slot")), "asked-rides")
    periods, _ = saved(free_periods(updates, max_age_min), "free-drivers")
    slots = F.sequence(bucket_start("since", SLOT_MINUTES), F.col("until"), F.make_dt_interval(mins=F.lit(SLOT_MINUTES)))
    free = periods.withColumn("slot", F.explode(slots))

    # A crowded slot is cut into parts of its rides and of its drivers, and each of the first meets each of the second.
    parts = F.ceil(F.count("*") / PART_ROWS)
    sizes = F.broadcast(asked.groupBy("slot").agg(parts.alias("ride_parts")).join(
        free.groupBy("slot").agg(parts.alias("driver_parts")), "slot"))
    keys = ["slot", "ride_part", "driver_part"]
    waiting = asked.drop("sent_km").join(sizes, "slot").withColumn("ride_part", F.expr("pmod(xxhash64(request_id), ride_parts)")).withColumn(
        "driver_part", F.explode(F.expr("sequence(0L, driver_parts - 1)"))).drop("ride_parts", "driver_parts")
    offered = free.join(sizes, "slot").withColumn("driver_part", F.expr("pmod(xxhash64(driver_id), driver_parts)")).withColumn(
        "ride_part", F.explode(F.expr("sequence(0L, ride_parts - 1)"))).drop("ride_parts", "driver_parts")
    found = waiting.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        nearest_in_slot, "request_id string, km double, driver_id string")
    best = found.groupBy("request_id").agg(F.min(F.struct("km", "driver_id")).alias("best"))
    return asked.join(best, "request_id", "left").select(
        "request_id", F.col("best.driver_id").alias("driver_id"), F.col("best.km").alias("nearest_km"), "sent_km")


NEAREST_AVAILABLE_DRIVER_SQL = f"""WITH {PARSED_RIDES_SQL},
asked AS (SELECT DISTINCT ON (request_id) * FROM parsed_rides),
recent AS (
  SELECT a.request_id, u.driver_id, u.status, {ELLIPSOID_KM_SQL.format(
      la1="u.latitude", lo1="u.longitude", la2="a.pickup_latitude", lo2="a.pickup_longitude")} AS km,
    row_number() OVER (PARTITION BY a.request_id, u.driver_id ORDER BY u.sent_at DESC, u.latitude DESC,
      u.longitude DESC, u.status DESC) AS rn
  FROM asked a JOIN driver_updates u
    ON u.sent_at < a.event_time AND u.sent_at >= a.event_time - INTERVAL 30 MINUTE),
nearest AS (
  SELECT request_id, driver_id, km, row_number() OVER (PARTITION BY request_id ORDER BY km, driver_id) AS place
  FROM recent WHERE rn = 1 AND status = 'available')
SELECT a.request_id, n.driver_id, n.km AS nearest_km,
  floor(a.pickup_distance_km::DOUBLE * 1e2 + 5e-1) / 1e2 AS sent_km
FROM asked a LEFT JOIN nearest n ON n.request_id = a.request_id AND n.place = 1"""
