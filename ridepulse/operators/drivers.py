"""Driver-side operators: workload, top drivers, rating gauges, name resolution, the roster
shape and the current-state table of the position feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan, rnd
from ridepulse.operators.rides import PARSED_RIDES_SQL, filter_rides, with_event_time
from ridepulse.schemas import DRIVER_UPDATE_SCHEMA

WORKLOAD_COLUMNS = ["driver_name", "rides_served", "avg_distance_km", "avg_duration_min", "avg_rating"]


def driver_workload(rides: DataFrame) -> DataFrame:
    """Per driver name: rides served and mean distance, ride minutes and rating.

    Rides without a driver are left out before grouping so that they cannot pile up on a null
    key. Drivers sharing a name are one name, as riders see them.
    """
    timed = filter_rides(rides)
    return (
        timed.where(F.col("driver_name").isNotNull())
        .groupBy("driver_name")
        .agg(
            F.count(F.lit(1)).alias("rides_served"),
            F.avg(no_nan("distance_km")).alias("avg_distance_km"),
            F.avg(no_nan("estimated_ride_time_min")).alias("avg_duration_min"),
            F.avg(no_nan("driver_rating_given")).alias("avg_rating"),
        )
    )


DRIVER_WORKLOAD_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT driver_name, count(*) AS rides_served,
  avg(CASE WHEN (CAST(distance_km AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE distance_km::DOUBLE END) AS avg_distance_km,
  avg(CASE WHEN (CAST(estimated_ride_time_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE estimated_ride_time_min::DOUBLE END)
    AS avg_duration_min,
  avg(CASE WHEN (CAST(driver_rating_given AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE driver_rating_given::DOUBLE END) AS avg_rating
FROM timed_rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL AND driver_name IS NOT NULL
GROUP BY driver_name"""


def top_drivers(rides: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest drivers; ties go to the lower name in byte order."""
    if n < 1:
        raise ValueError("n must be a positive integer")
    return driver_workload(rides).orderBy(F.desc("rides_served"), F.asc("driver_name")).limit(n)


TOP_DRIVERS_SQL = f"""WITH workload AS ({DRIVER_WORKLOAD_SQL})
SELECT * FROM workload ORDER BY rides_served DESC, driver_name LIMIT 10"""


def driver_metrics_long(top: DataFrame) -> DataFrame:
    """Two rows per top driver, mean distance and mean duration, for grouped charts; nulls stay."""
    return top.unpivot("driver_name", ["avg_distance_km", "avg_duration_min"], "Metric", "Value")


DRIVER_METRICS_LONG_SQL = f"""WITH top AS ({TOP_DRIVERS_SQL})
SELECT driver_name, 'avg_distance_km' AS Metric, avg_distance_km AS Value FROM top
UNION ALL SELECT driver_name, 'avg_duration_min', avg_duration_min FROM top"""


def driver_rating_bands(top: DataFrame) -> DataFrame:
    """Each top driver's mean rating at 2 decimals and its gauge band: 0-2, 2-4 or 4-5."""
    rating = rnd("avg_rating", 2)
    band = (
        F.when((rating >= 0) & (rating < 2), "0-2")
        .when((rating >= 2) & (rating < 4), "2-4")
        .when((rating >= 4) & (rating <= 5), "4-5")
    )
    return top.select("driver_name", rating.alias("rating"), band.alias("band"))


DRIVER_RATING_BANDS_SQL = f"""WITH top AS ({TOP_DRIVERS_SQL}),
rated AS (SELECT driver_name, floor(avg_rating * 100 + 0.5) / 100 AS rating FROM top)
SELECT driver_name, rating,
  CASE WHEN rating >= 0 AND rating < 2 THEN '0-2' WHEN rating >= 2 AND rating < 4 THEN '2-4'
       WHEN rating >= 4 AND rating <= 5 THEN '4-5' END AS band
FROM rated"""


def roster_names(roster: DataFrame) -> DataFrame:
    """Per roster name: how many drivers carry it and, when exactly one does, its driver_id."""
    return roster.where(F.col("driver_name").isNotNull()).groupBy("driver_name").agg(
        F.count(F.lit(1)).alias("holders"), F.min("driver_id").alias("only_id")
    )


def rides_with_driver_id(rides: DataFrame, roster: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each ride's driver_id where its exact driver name belongs to exactly one roster driver.

    match is 'missing' (no name), 'unique', 'ambiguous' (several drivers) or 'unknown' (none).
    The name table has one row per roster name; adaptive execution broadcasts it when its
    measured size allows and otherwise runs a skew-aware sort-merge join. ``keep`` carries further
    ride columns through.
    """
    names = roster_names(roster)
    joined = rides.select("request_id", "driver_name", *keep).join(names, "driver_name", "left")
    match = (
        F.when(F.col("driver_name").isNull(), "missing")
        .when(F.col("holders") == 1, "unique")
        .when(F.col("holders") > 1, "ambiguous")
        .otherwise("unknown")
    )
    return joined.select(
        "request_id",
        "driver_name",
        F.when(F.col("holders") == 1, F.col("only_id")).alias("driver_id"),
        match.alias("match"),
        *keep,
    )


RIDES_WITH_DRIVER_ID_SQL = """WITH names AS (
  SELECT driver_name, count(*) AS holders, min(driver_id) AS only_id FROM drivers
  WHERE driver_name IS NOT NULL GROUP BY driver_name)
SELECT r.request_id, r.driver_name, CASE WHEN holders = 1 THEN only_id END AS driver_id,
  CASE WHEN r.driver_name IS NULL THEN 'missing' WHEN holders = 1 THEN 'unique'
       WHEN holders > 1 THEN 'ambiguous' ELSE 'unknown' END AS match
FROM rides r LEFT JOIN names n ON r.driver_name = n.driver_name"""


def flatten_roster(roster: DataFrame) -> DataFrame:
    """The roster in the flat driver shape of the position feed; location fields lifted out."""
    return roster.select(
        "driver_id",
        "driver_name",
        "vehicle_type",
        F.col("location.latitude").alias("latitude"),
        F.col("location.longitude").alias("longitude"),
        "status",
        "shift_start",
        "shift_duration",
    )


LOAD_DRIVER_ROSTER_SQL = """SELECT driver_id, driver_name, vehicle_type, location.latitude AS latitude,
  location.longitude AS longitude, status, shift_start, shift_duration FROM drivers"""

_STATE_COLUMNS = [f.name for f in DRIVER_UPDATE_SCHEMA.fields]
# Order that decides the latest update: send time, then position and status as tie-breaks,
# then the remaining fields so that the choice is total and repeatable.
STATE_ORDER = ["sent_at", "latitude", "longitude", "status", "driver_name", "vehicle_type",
                  "shift_start", "shift_duration"]


def latest_driver_state(updates: DataFrame) -> DataFrame:
    """One row per driver_id: its update with the greatest sent_at, whatever the arrival order.

    Ties at that time go to the greatest latitude, then longitude, then status. A max over a
    struct is an associative aggregate, so partial results merge in any order: a batch can be
    folded into an existing state table with the same function, and an older update never
    replaces a newer one.
    """
    latest = F.max(F.struct(*[F.col(c) for c in STATE_ORDER])).alias("latest")
    return updates.groupBy("driver_id").agg(latest).select(
        "driver_id", *[F.col(f"latest.{c}").alias(c) for c in _STATE_COLUMNS if c != "driver_id"]
    ).select(*_STATE_COLUMNS)


def upsert_driver_state(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of updates into a current-state table keyed by driver_id."""
    merged = batch.select(*_STATE_COLUMNS)
    if state is not None:
        merged = state.select(*_STATE_COLUMNS).unionByName(merged)
    return latest_driver_state(merged)


DRIVER_CURRENT_STATE_SQL = """SELECT driver_id, driver_name, vehicle_type, latitude, longitude, status,
  shift_start, shift_duration, sent_at FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY sent_at DESC, latitude DESC,
    longitude DESC, status DESC, driver_name DESC, vehicle_type DESC,
    shift_start DESC, shift_duration DESC) AS rn
  FROM driver_updates) WHERE rn = 1"""


FLEET_LOGIN_HOURS = 24


def fleet_login_share(rides: DataFrame, updates: DataFrame, roster: DataFrame) -> DataFrame:
    """Per day: rides and position reports, how many of each shared fleet logins carry, and their shares.

    A fleet login is a roster name with a shift of 24 hours or more. Repeats count, as they load the
    jobs as well. Rides whose time does not parse form one row without a day. A share is null on a
    day without rides or reports. Rows are added up per day and name before names are looked up, so
    no login's rows gather in one task.
    """
    logins = roster.where(F.col("shift_duration") >= FLEET_LOGIN_HOURS).select("driver_name").distinct().withColumn(
        "fleet", F.lit(True))
    counted = with_event_time(rides).select(
        F.to_date("event_time").alias("day"), "driver_name", F.lit(1).alias("ride"), F.lit(0).alias("report")).unionByName(
        updates.select(F.to_date("sent_at").alias("day"), "driver_name", F.lit(0).alias("ride"), F.lit(1).alias("report"))
    ).groupBy("day", "driver_name").agg(F.sum("ride").alias("ride"), F.sum("report").alias("report"))
    daily = counted.join(logins, "driver_name", "left").groupBy("day").agg(
        F.sum("ride").alias("rides"), F.sum(F.when(F.col("fleet"), F.col("ride")).otherwise(0)).alias("fleet_rides"),
        F.sum("report").alias("reports"), F.sum(F.when(F.col("fleet"), F.col("report")).otherwise(0)).alias("fleet_reports"))
    return daily.select(
        "day", "rides", "fleet_rides", F.try_divide("fleet_rides", "rides").alias("ride_share"),
        "reports", "fleet_reports", F.try_divide("fleet_reports", "reports").alias("report_share"))


FLEET_LOGIN_SHARE_SQL = f"""WITH {PARSED_RIDES_SQL},
logins AS (SELECT DISTINCT driver_name FROM drivers WHERE shift_duration >= 24),
r AS (SELECT CAST(event_time AS DATE) AS day, count(*) AS rides,
        count(*) FILTER (driver_name IN (SELECT driver_name FROM logins)) AS fleet_rides FROM parsed_rides GROUP BY 1),
u AS (SELECT CAST(sent_at AS DATE) AS day, count(*) AS reports,
        count(*) FILTER (driver_name IN (SELECT driver_name FROM logins)) AS fleet_reports FROM driver_updates GROUP BY 1)
SELECT coalesce(r.day, u.day) AS day, coalesce(rides, 0) AS rides, coalesce(fleet_rides, 0) AS fleet_rides,
  fleet_rides / rides AS ride_share, coalesce(reports, 0) AS reports, coalesce(fleet_reports, 0) AS fleet_reports,
  fleet_reports / reports AS report_share
FROM r FULL OUTER JOIN u ON r.day IS NOT DISTINCT FROM u.day"""
