"""Checks of stored ride values: distance and fare audits, the fare anomaly rule and fare
percentiles per vehicle type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import measure, no_nan, rnd
from ridepulse.functions.geo import ellipsoid_km
from ridepulse.operators.geo import ELLIPSOID_KM_SQL
from ridepulse.operators.pricing import FARES_SQL, with_tariff_fare

DISTANCE_TOLERANCE_KM = 0.015
FARE_TOLERANCE_EUR = 0.10


def distance_audit(rides: DataFrame, tolerance_km: float = DISTANCE_TOLERANCE_KM) -> DataFrame:
    """Rides whose stored distance does not fit their stored pickup and destination.

    Rows are checked where they are and only the few mismatches are de-duplicated, so the
    shuffle carries flagged rides, not the table.
    """
    checked = rides.select(
        "request_id",
        measure("distance_km").alias("stored_km"),
        rnd(ellipsoid_km("pickup_latitude", "pickup_longitude", "destination_latitude",
                         "destination_longitude"), 2).alias("computed_km"),
    )
    return checked.where(F.abs(F.col("stored_km") - F.col("computed_km")) > tolerance_km).dropDuplicates(
        ["request_id"])


DISTANCE_AUDIT_SQL = f"""WITH checked AS (
  SELECT request_id,
    floor(CASE WHEN (CAST(distance_km AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE distance_km::DOUBLE END * 100 + 0.5) / 100 AS stored_km,
    floor({ELLIPSOID_KM_SQL.format(la1="pickup_latitude", lo1="pickup_longitude",
                                   la2="destination_latitude", lo2="destination_longitude")} * 100 + 0.5) / 100
      AS computed_km
  FROM rides)
SELECT DISTINCT ON (request_id) * FROM checked WHERE abs(stored_km - computed_km) > 0.015"""


def fare_audit(rides: DataFrame, card: DataFrame, hour_rules: DataFrame,
               tolerance: float = FARE_TOLERANCE_EUR) -> DataFrame:
    """Rides whose stored fare departs from the tariff applied to their own stored inputs by
    more than ``tolerance`` euros; rides the tariff cannot price are skipped."""
    checked = with_tariff_fare(rides, card, hour_rules).select(
        "request_id", measure("fare_euros").alias("stored_fare"), F.col("fare").alias("computed_fare"))
    diff = F.col("stored_fare") - F.col("computed_fare")
    return (
        checked.where(F.col("computed_fare").isNotNull() & (F.abs(diff) > tolerance))
        .select("request_id", "stored_fare", "computed_fare", diff.alias("difference"))
        .dropDuplicates(["request_id"])
    )


FARE_AUDIT_SQL = f"""WITH computed AS ({FARES_SQL}),
stored AS (SELECT request_id, floor(fare_euros::DOUBLE * 100 + 0.5) / 100 AS stored_fare FROM rides)
SELECT DISTINCT ON (s.request_id) s.request_id, s.stored_fare, c.fare AS computed_fare,
  s.stored_fare - c.fare AS difference
FROM stored s JOIN computed c USING (request_id)
WHERE c.fare IS NOT NULL AND abs(s.stored_fare - c.fare) > 0.10"""


def is_fare_anomaly(max_km: float = 2.0, max_traffic: float = 1.2, min_fare: float = 15.0) -> Column:
    """Whether a ride is short and expensive in light traffic; measures compared at 2 decimals."""
    return ((measure("distance_km") <= max_km) & (measure("traffic_delay_multiplier") <= max_traffic)
            & (measure("fare_euros") >= min_fare))


def fare_anomalies(rides: DataFrame, max_km: float = 2.0, max_traffic: float = 1.2,
                   min_fare: float = 15.0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Short, expensive trips in light traffic; measures compared at 2 decimals. Stateless, so
    it runs unchanged on a stream. ``keep`` carries further columns (such as a message
    envelope) in front of the result."""
    return rides.where(is_fare_anomaly(max_km, max_traffic, min_fare)).select(
        *keep,
        "request_id",
        "driver_name",
        measure("distance_km").alias("distance_km"),
        measure("traffic_delay_multiplier").alias("traffic_delay_multiplier"),
        measure("fare_euros").alias("fare_euros"),
    )


FARE_ANOMALIES_SQL = """WITH m AS (SELECT request_id, driver_name,
    floor(distance_km::DOUBLE * 100 + 0.5) / 100 AS distance_km,
    floor(traffic_delay_multiplier::DOUBLE * 100 + 0.5) / 100 AS traffic_delay_multiplier,
    floor(fare_euros::DOUBLE * 100 + 0.5) / 100 AS fare_euros FROM rides)
SELECT * FROM m WHERE distance_km <= 2 AND traffic_delay_multiplier <= 1.2 AND fare_euros >= 15"""


def fare_percentiles_by_vehicle(rides: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per vehicle type: exact ride count and approximate p50, p90, p99 of the fare.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a vehicle type with
    a large share of all rides is summarised inside each task before the shuffle. The rank
    error is at most 1/accuracy, and every reported value is a stored fare.
    """
    q = F.percentile_approx(no_nan("fare_euros"), [0.5, 0.9, 0.99], accuracy)
    return (
        rides.groupBy("vehicle_type")
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
        .select("vehicle_type", "rides", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )
