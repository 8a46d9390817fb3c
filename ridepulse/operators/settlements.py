"""Weekly statements per driver: what the rides earned, what was paid in cash and what is owed.

Every ride either counts in exactly one statement or is held back with a reason. Money is added up
in decimals, exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import measure
from ridepulse.operators.drivers import rides_with_driver_id
from ridepulse.operators.rides import EARLIEST_PLAUSIBLE_TIME, PARSED_RIDES_SQL, dedupe_rides, with_event_time

MONEY = "decimal(18,2)"


def assigned_rides(rides: DataFrame, roster: DataFrame) -> DataFrame:
    """Each request once: request_id, driver_name, driver_id, week_start (a Monday), fare_euros,
    payment_method and ``reason``, null if the ride can be settled.

    Reasons, the first that holds: no_driver, unknown_driver and ambiguous_driver (the name is
    missing, not in the roster, or that of several drivers), bad_time and no_fare.
    """
    known = rides_with_driver_id(rides, roster, keep=("timestamp", "fare_euros", "payment_method"))
    timed = with_event_time(dedupe_rides(known))
    plausible = F.col("event_time") >= F.lit(EARLIEST_PLAUSIBLE_TIME).cast("timestamp_ntz")
    fare = measure("fare_euros")
    reason = (F.when(F.col("match") == "missing", "no_driver").when(F.col("match") == "unknown", "unknown_driver")
              .when(F.col("match") == "ambiguous", "ambiguous_driver")
              .when(~F.coalesce(plausible, F.lit(False)), "bad_time").when(fare.isNull(), "no_fare"))
    return timed.select("request_id", "driver_name", "driver_id", F.date_trunc("week", "event_time").cast("date").alias("week_start"),
                        fare.cast(MONEY).alias("fare_euros"), "payment_method", reason.alias("reason"))


def driver_settlements(assigned: DataFrame) -> DataFrame:
    """driver_id, week_start, rides, fares_euros, cash_euros (what passengers paid the driver) and
    payout_euros (what is still owed) over the rides without a reason to hold them back."""
    cash = F.when(F.col("payment_method") == "Cash", F.col("fare_euros")).otherwise(F.lit(0))
    sums = assigned.where("reason is null").groupBy("driver_id", "week_start").agg(
        F.count("*").alias("rides"), F.sum("fare_euros").cast(MONEY).alias("fares_euros"), F.sum(cash).cast(MONEY).alias("cash_euros"))
    return sums.withColumn("payout_euros", (F.col("fares_euros") - F.col("cash_euros")).cast(MONEY))


def held_back_rides(assigned: DataFrame) -> DataFrame:
    """The rides left out of every statement, each with its reason."""
    return assigned.where("reason is not null")


DRIVER_SETTLEMENTS_SQL = f"""WITH {PARSED_RIDES_SQL},
names AS (SELECT driver_name, min(driver_id) AS driver_id FROM drivers WHERE driver_name IS NOT NULL
          GROUP BY driver_name HAVING count(*) = 1),
settled AS (
  SELECT DISTINCT ON (request_id) n.driver_id, CAST(date_trunc('week', r.event_time) AS DATE) AS week_start,
    payment_method, CAST(floor(r.fare_euros::DOUBLE * 1e2 + 5e-1) AS DECIMAL(18,0)) * 0.01 AS fare
  FROM parsed_rides r JOIN names n USING (driver_name)
  WHERE r.event_time >= TIMESTAMP '2000-01-01 00:00:00' AND CAST(r.fare_euros AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT driver_id, week_start, count(*) AS rides, CAST(sum(fare) AS DECIMAL(18,2)) AS fares_euros,
  CAST(coalesce(sum(fare) FILTER (payment_method = 'Cash'), 0) AS DECIMAL(18,2)) AS cash_euros,
  CAST(coalesce(sum(fare) FILTER (payment_method <> 'Cash'), 0) AS DECIMAL(18,2)) AS payout_euros
FROM settled GROUP BY driver_id, week_start"""
