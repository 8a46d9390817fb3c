"""Forecast of ride requests per zone and hour.

Rides per zone and hour of day are few, so their plain means are noisy. Each is drawn towards what
the whole city's day looks like at the zone's size (a Gamma prior for a Poisson rate): busy zones
keep their own pattern, quiet ones follow the city. The weekday then scales the expected number.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import seconds_between
from ridepulse.functions.geo import grid_cell
from ridepulse.operators.rides import dedupe_rides, with_plausible_time

HOURS_AHEAD = 168
HISTORY_DAYS = 21
PRIOR_RIDES = 3.0  # how many rides the city's pattern counts for in an hour of a zone
PRIOR_DAY_RIDES = 200.0  # and the same for the weekday's share of all rides

ZONE = ["cell_y", "cell_x"]


def demand_forecast(rides: DataFrame, forecast_start: str = "2025-05-05T00:00:00", cell_deg: float = 0.01) -> DataFrame:
    """cell_y, cell_x, window_start, actual and forecast for each zone with an earlier ride and each
    of the 168 hours from ``forecast_start`` on.

    The model learns from the last ``HISTORY_DAYS`` days before the start, in which a day without
    rides counts as 0. ``actual`` is what was requested then, to measure the forecast by; later rides
    change nothing else. Each request counts once; rides without a plausible time are left out.
    """
    start = F.lit(datetime.fromisoformat(forecast_start)).cast("timestamp_ntz")
    hour_of = F.floor(seconds_between(start, "event_time") / 3600).cast("int")
    # One row for each zone and hour with rides; hours before the start are negative.
    hourly = with_plausible_time(dedupe_rides(rides)).select(
        grid_cell("pickup_latitude", cell_deg).alias("cell_y"), grid_cell("pickup_longitude", cell_deg).alias("cell_x"),
        hour_of.alias("at")).groupBy(*ZONE, "at").agg(F.count("*").alias("n"))
    past = hourly.where(F.col("at") < 0)
    recent = past.where(F.col("at") >= -24 * HISTORY_DAYS).withColumn("hour", F.pmod("at", F.lit(24)))

    # The city's day and week: 24 and 7 rows, whatever the number of rides.
    city = recent.groupBy("hour").agg(F.sum("n").alias("city_n"))
    week = recent.groupBy(F.pmod(F.floor(F.col("at") / 24), F.lit(7)).alias("day")).agg(F.sum("n").alias("day_n"))
    total = recent.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    days = past.sparkSession.range(7).select(F.col("id").alias("day"))
    hours = past.sparkSession.range(24).select(F.col("id").alias("hour"))
    weekdays = days.join(week, "day", "left").join(F.broadcast(total)).select(
        "day", ((F.coalesce("day_n", F.lit(0)) + PRIOR_DAY_RIDES) / (F.col("total") / 7 + PRIOR_DAY_RIDES)).alias("day_factor"))
    shares = hours.join(city, "hour", "left").join(F.broadcast(total)).select(
        "hour", ((F.coalesce("city_n", F.lit(0)) + 1) / (F.col("total") + 24)).alias("hour_share"))
    calendar = F.broadcast(shares.crossJoin(weekdays).select("hour", "hour_share", (F.col("day") * 24 + F.col("hour")).alias("at"), "day_factor"))

    zones = past.groupBy(*ZONE).agg(F.sum(F.when(F.col("at") >= -24 * HISTORY_DAYS, F.col("n")).otherwise(0)).alias("zone_n"))
    own = recent.groupBy(*ZONE, "hour").agg(F.sum("n").alias("own_n"))
    ahead = hourly.where(f"at >= 0 and at < {HOURS_AHEAD}").select(*ZONE, "at", F.col("n").alias("actual"))
    usual = (F.col("zone_n") + 0.5) / HISTORY_DAYS * F.col("hour_share")  # rides an hour by the city's day
    rate = (F.coalesce("own_n", F.lit(0)) + PRIOR_RIDES) / (HISTORY_DAYS + PRIOR_RIDES / usual)
    grid = zones.withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(HOURS_AHEAD - 1)).cast("array<bigint>"))).join(calendar, "at")
    return grid.join(own, [*ZONE, "hour"], "left").join(ahead, [*ZONE, "at"], "left").select(
        *ZONE, (start + F.make_dt_interval(hours=F.col("at").cast("int"))).alias("window_start"),
        F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), (rate * F.col("day_factor")).alias("forecast"))
