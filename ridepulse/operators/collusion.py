"""Riders and drivers who meet far more often than chance explains, and the rings they form.

If rides were dealt out at random, a rider and a driver would share the product of their shares of
all rides. Lift is how many times more they share. Pairs of high lift that have a rider or a driver in
common are one ring, whatever the number of steps between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.operators.components import connected_components
from ridepulse.operators.drivers import FLEET_LOGIN_HOURS
from ridepulse.operators.rides import dedupe_rides
from ridepulse.sources.steps import saved

DRIVER, RIDER = "driver ", "rider "  # in this order, so that a ring's smallest node is a driver


def suspicious_pairs(rides: DataFrame, roster: DataFrame, min_rides: int = 3, min_lift: float = 10.0) -> DataFrame:
    """passenger_id, driver_name, rides_together and lift of the pairs that reach both limits.

    Each request counts once. Rides without a driver or under a fleet login are left out, since many
    drivers share such a name. Rides are added up per pair first, so no name's rides gather in one task.
    """
    logins = roster.where(F.col("shift_duration") >= FLEET_LOGIN_HOURS).select("driver_name").distinct()
    pairs, _ = saved(
        dedupe_rides(rides).where("driver_name is not null").groupBy("passenger_id", "driver_name").agg(
            F.count("*").alias("rides_together")).join(logins, "driver_name", "left_anti"), "ride-pairs")
    n = pairs.agg(F.sum("rides_together")).first()[0] or 0
    by_rider = pairs.groupBy("passenger_id").agg(F.sum("rides_together").alias("rider_rides"))
    by_driver = pairs.groupBy("driver_name").agg(F.sum("rides_together").alias("driver_rides"))
    lift = F.col("rides_together") * F.lit(float(n)) / (F.col("rider_rides").cast("double") * F.col("driver_rides"))
    return pairs.where(F.col("rides_together") >= min_rides).join(by_rider, "passenger_id").join(
        by_driver, "driver_name").withColumn("lift", lift).where(F.col("lift") >= min_lift).select(
        "passenger_id", "driver_name", "rides_together", "lift")


def collusion_rings(rides: DataFrame, roster: DataFrame, min_rides: int = 3, min_lift: float = 10.0) -> DataFrame:
    """The suspicious pairs with ``ring``, the smallest driver_name of all that they are linked with."""
    pairs, _ = saved(suspicious_pairs(rides, roster, min_rides, min_lift), "suspicious-pairs")
    driver = F.concat(F.lit(DRIVER), "driver_name")
    members = connected_components(pairs.select(driver.alias("a"), F.concat(F.lit(RIDER), "passenger_id").alias("b")))
    rings = members.where(F.startswith("node", F.lit(DRIVER))).select(
        F.substring("node", len(DRIVER) + 1, 2**31 - 1).alias("driver_name"),
        F.substring("component", len(DRIVER) + 1, 2**31 - 1).alias("ring"))
    return pairs.join(rings, "driver_name").select("passenger_id", "driver_name", "rides_together", "lift", "ring")


COLLUSION_RINGS_SQL = """WITH RECURSIVE kept AS (
  SELECT DISTINCT ON (request_id) request_id, passenger_id, driver_name FROM rides
  WHERE driver_name IS NOT NULL
    AND driver_name NOT IN (SELECT driver_name FROM drivers WHERE shift_duration >= 24 AND driver_name IS NOT NULL)),
pairs AS (SELECT passenger_id, driver_name, count(*) AS rides_together FROM kept GROUP BY ALL),
found AS (
  SELECT passenger_id, driver_name, rides_together,
    rides_together * (SELECT count(*) FROM kept)::DOUBLE / (r.n * d.n) AS lift
  FROM pairs JOIN (SELECT passenger_id, count(*) AS n FROM kept GROUP BY ALL) r USING (passenger_id)
  JOIN (SELECT driver_name, count(*) AS n FROM kept GROUP BY ALL) d USING (driver_name)
  WHERE rides_together >= 3 AND lift >= 10),
reached AS (
  SELECT DISTINCT driver_name, driver_name AS other FROM found
  UNION
  SELECT reached.driver_name, b.driver_name FROM reached
  JOIN found a ON a.driver_name = reached.other JOIN found b ON b.passenger_id = a.passenger_id)
SELECT passenger_id, driver_name, rides_together, lift, ring
FROM found JOIN (SELECT driver_name, min(other) AS ring FROM reached GROUP BY ALL) USING (driver_name)"""
