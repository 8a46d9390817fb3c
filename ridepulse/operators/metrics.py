"""The dashboard's ride and supply metrics as aggregations over the ride and update tables.

Means are taken over the stored 32-bit measures widened to doubles, with NaN skipped. All of
these are hash aggregations with a partial (map-side) step, so a hot key such as the shared
fleet login is pre-combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan
from ridepulse.operators.rides import PARSED_RIDES_SQL, filter_rides

HOURS_OF_DAY = 24


def _filtered(rides: DataFrame) -> DataFrame:
    return filter_rides(rides)


def ride_kpis(rides: DataFrame) -> DataFrame:
    """One row: total_rides, avg_fare, avg_eta; all 0 on empty input."""
    return _filtered(rides).agg(
        F.count(F.lit(1)).alias("total_rides"),
        F.coalesce(F.avg(no_nan("fare_euros")), F.lit(0.0)).alias("avg_fare"),
        F.coalesce(F.avg(no_nan("pickup_eta_min")), F.lit(0.0)).alias("avg_eta"),
    )


RIDE_KPIS_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT count(*) AS total_rides,
  coalesce(avg(CASE WHEN (CAST(fare_euros AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fare_euros::DOUBLE END), 0) AS avg_fare,
  coalesce(avg(CASE WHEN (CAST(pickup_eta_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pickup_eta_min::DOUBLE END), 0) AS avg_eta
FROM timed_rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL"""


def peak_hour(rides: DataFrame) -> DataFrame:
    """One row: the hour of day with most rides, the lowest hour on a tie, null when empty."""
    return _filtered(rides).agg(F.mode("hour", deterministic=True).cast("int").alias("peak_hour"))


PEAK_HOUR_SQL = f"""WITH {PARSED_RIDES_SQL},
per_hour AS (SELECT hour, count(*) AS n FROM timed_rides
             WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour)
SELECT (SELECT hour FROM per_hour ORDER BY n DESC, hour LIMIT 1) AS peak_hour"""


def hourly_metrics(rides: DataFrame) -> DataFrame:
    """Per hour of day (dates merged): rides, mean pickup ETA, mean fare, mean traffic."""
    return (
        _filtered(rides)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("Total_Rides"),
            F.avg(no_nan("pickup_eta_min")).alias("Avg_ETA_to_Pickup"),
            F.avg(no_nan("fare_euros")).alias("Avg_Fare"),
            F.avg(no_nan("traffic_delay_multiplier")).alias("Avg_Traffic_Congest"),
        )
        .orderBy("hour")
    )


HOURLY_METRICS_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT hour, count(*) AS Total_Rides,
  avg(CASE WHEN (CAST(pickup_eta_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pickup_eta_min::DOUBLE END) AS Avg_ETA_to_Pickup,
  avg(CASE WHEN (CAST(fare_euros AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE fare_euros::DOUBLE END) AS Avg_Fare,
  avg(CASE WHEN (CAST(traffic_delay_multiplier AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE traffic_delay_multiplier::DOUBLE END)
    AS Avg_Traffic_Congest
FROM timed_rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY hour ORDER BY hour"""


def demand_by_hour(rides: DataFrame) -> DataFrame:
    """Ride requests per hour of day."""
    return _filtered(rides).groupBy("hour").agg(F.count(F.lit(1)).alias("Requested_Rides")).orderBy("hour")


DEMAND_BY_HOUR_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT hour, count(*) AS Requested_Rides FROM timed_rides
WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour ORDER BY hour"""


def rating_by_hour(rides: DataFrame) -> DataFrame:
    """Mean rating given per hour of day, NaN skipped."""
    return (
        _filtered(rides)
        .groupBy("hour")
        .agg(F.avg(no_nan("driver_rating_given")).alias("Avg_Rating"))
        .orderBy("hour")
    )


RATING_BY_HOUR_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT hour,
  avg(CASE WHEN (CAST(driver_rating_given AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE driver_rating_given::DOUBLE END) AS Avg_Rating
FROM timed_rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour ORDER BY hour"""


def ride_durations_by_hour_vehicle(rides: DataFrame) -> DataFrame:
    """Per (hour of day, vehicle type): rides, mean ride minutes, mean distance."""
    return (
        _filtered(rides)
        .groupBy("hour", "vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.avg(no_nan("estimated_ride_time_min")).alias("avg_ride_time_min"),
            F.avg(no_nan("distance_km")).alias("avg_distance_km"),
        )
        .orderBy("hour", "vehicle_type")
    )


RIDE_DURATIONS_BY_HOUR_VEHICLE_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT hour, vehicle_type, count(*) AS rides,
  avg(CASE WHEN (CAST(estimated_ride_time_min AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE estimated_ride_time_min::DOUBLE END)
    AS avg_ride_time_min,
  avg(CASE WHEN (CAST(distance_km AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE distance_km::DOUBLE END) AS avg_distance_km
FROM timed_rides WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL
GROUP BY hour, vehicle_type"""


def supply_by_shift(updates: DataFrame) -> DataFrame:
    """Update rows per shift start hour, as the dashboard counts supply (rows, not drivers)."""
    return updates.groupBy("shift_start").agg(F.count(F.lit(1)).alias("Active_Drivers")).orderBy("shift_start")


SUPPLY_BY_SHIFT_SQL = """SELECT shift_start, count(*) AS Active_Drivers FROM driver_updates
GROUP BY shift_start ORDER BY shift_start"""


def demand_vs_shift_starts(rides: DataFrame, updates: DataFrame) -> DataFrame:
    """Requests per hour against update rows whose shift starts in that hour (0 when none).

    Only shift starts 0-23 can meet an hour, so the supply side is at most 24 rows and is
    broadcast.
    """
    demand = demand_by_hour(rides)
    supply = supply_by_shift(updates.where(F.col("shift_start").between(0, HOURS_OF_DAY - 1)))
    joined = demand.join(F.broadcast(supply), demand["hour"] == supply["shift_start"], "left")
    return joined.select(
        "hour", "Requested_Rides", F.coalesce("Active_Drivers", F.lit(0)).cast("bigint").alias("Active_Drivers")
    ).orderBy("hour")


DEMAND_VS_SHIFT_STARTS_SQL = f"""WITH {PARSED_RIDES_SQL},
demand AS (SELECT hour, count(*) AS Requested_Rides FROM timed_rides
           WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour),
supply AS (SELECT shift_start, count(*) AS Active_Drivers FROM driver_updates GROUP BY shift_start)
SELECT hour, Requested_Rides, coalesce(Active_Drivers, 0) AS Active_Drivers
FROM demand LEFT JOIN supply ON hour = shift_start ORDER BY hour"""


def hours_on_shift(roster: DataFrame) -> DataFrame:
    """(driver_id, hour) for every hour of day a roster driver is on shift.

    On shift means (hour - shift_start) mod 24 in [0, shift_duration); at most 24 rows per
    driver, so this range condition becomes an explode instead of a range join.
    """
    span = F.least(F.col("shift_duration"), F.lit(HOURS_OF_DAY))
    steps = roster.where(F.col("shift_duration") > 0).select(
        "driver_id", "shift_start", F.explode(F.sequence(F.lit(0), span - 1)).alias("step")
    )
    return steps.select(
        "driver_id",
        F.pmod(F.col("shift_start") + F.col("step"), F.lit(HOURS_OF_DAY)).cast("int").alias("hour"),
    )


def demand_vs_drivers_on_shift(rides: DataFrame, roster: DataFrame) -> DataFrame:
    """All 24 hours: requests, distinct roster drivers on shift, and the gap between them."""
    spark = rides.sparkSession
    hours = spark.range(HOURS_OF_DAY).select(F.col("id").cast("int").alias("hour"))
    demand = demand_by_hour(rides).select("hour", F.col("Requested_Rides").alias("requested_rides"))
    on_shift = hours_on_shift(roster).groupBy("hour").agg(
        F.count_distinct("driver_id").alias("drivers_on_shift")
    )
    out = hours.join(demand, "hour", "left").join(on_shift, "hour", "left")
    req = F.coalesce("requested_rides", F.lit(0)).cast("bigint")
    sup = F.coalesce("drivers_on_shift", F.lit(0)).cast("bigint")
    return out.select("hour", req.alias("requested_rides"), sup.alias("drivers_on_shift"),
                      (req - sup).alias("gap")).orderBy("hour")


DEMAND_VS_DRIVERS_ON_SHIFT_SQL = f"""WITH {PARSED_RIDES_SQL},
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
demand AS (SELECT hour, count(*) AS n FROM timed_rides
           WHERE hour IS NOT NULL AND vehicle_type IS NOT NULL GROUP BY hour),
supply AS (SELECT h.hour, count(DISTINCT d.driver_id) AS n FROM hours h JOIN drivers d
           ON ((h.hour - d.shift_start) % 24 + 24) % 24 < d.shift_duration GROUP BY h.hour)
SELECT hours.hour, coalesce(demand.n, 0) AS requested_rides, coalesce(supply.n, 0) AS drivers_on_shift,
  coalesce(demand.n, 0) - coalesce(supply.n, 0) AS gap
FROM hours LEFT JOIN demand USING (hour) LEFT JOIN supply USING (hour) ORDER BY hour"""


def driver_sketches_by_window(updates: DataFrame, window_minutes: int = 60, lg_k: int = 14) -> DataFrame:
    """Per window of send time: exact update rows and an HLL sketch of the distinct drivers.

    The sketch is a small binary value (2^lg_k registers) that merges across tasks, and can be
    stored and merged again later (``hll_union_agg``) to roll windows up into days or weeks.
    """
    from ridepulse.functions.core import bucket_start

    return (
        updates.where(F.col("sent_at").isNotNull())
        .groupBy(bucket_start("sent_at", window_minutes).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("updates"), F.hll_sketch_agg("driver_id", lg_k).alias("drivers_sketch"))
    )


def approx_drivers_by_window(updates: DataFrame, window_minutes: int = 60, lg_k: int = 14) -> DataFrame:
    """Per window: exact update rows and the estimated distinct drivers, capped at the rows.

    With lg_k = 14 the relative standard error is about 0.8%, whatever the fleet size.
    """
    estimate = F.hll_sketch_estimate("drivers_sketch")
    return (
        driver_sketches_by_window(updates, window_minutes, lg_k)
        .select("window_start", "updates", F.least(estimate, F.col("updates")).alias("approx_drivers"))
        .orderBy("window_start")
    )
