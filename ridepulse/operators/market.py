"""Observed market per 15-minute window and the surge it implies.

Demand is distinct ride requests in the window; supply is drivers whose latest report in the
window says 'available'. Both are aggregations keyed by the window (and driver), so they
spread over many tasks and pre-combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import bucket_start
from ridepulse.functions.tariff import surge_multiplier
from ridepulse.operators.rides import PARSED_RIDES_SQL, with_event_time

MARKET_WINDOW = "15 minutes"
MARKET_WINDOW_MINUTES = 15


def hour_rule_table(hour_rules: DataFrame) -> DataFrame:
    """The hour rules reduced to one row per hour 0-23: at most 24 rows, safe to broadcast."""
    return F.broadcast(hour_rules.where(F.col("hour").between(0, 23)).dropDuplicates(["hour"]))


def market_conditions(rides: DataFrame, updates: DataFrame, window: str = MARKET_WINDOW) -> DataFrame:
    """Per window with rides: window_start, window_end, demand and supply (0 when none)."""
    timed = rides if "event_time" in rides.columns else with_event_time(rides)
    demand = (
        timed.where(F.col("event_time").isNotNull())
        .select(F.window("event_time", window).alias("w"), "request_id")
        .groupBy("w")
        .agg(F.count_distinct("request_id").alias("demand"))
    )
    # Each driver's latest report in the window; among reports at that instant, any 'available'.
    latest = (
        updates.where(F.col("sent_at").isNotNull() & F.col("driver_id").isNotNull())
        .select(F.window("sent_at", window).alias("w"), "driver_id",
                F.struct("sent_at", (F.col("status") == "available").alias("available")).alias("report"))
        .groupBy("w", "driver_id")
        .agg(F.max("report").alias("last"))
    )
    supply = latest.groupBy("w").agg(F.count_if(F.col("last.available")).alias("supply"))
    return (
        demand.join(supply, "w", "left")
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "demand",
            F.coalesce("supply", F.lit(0)).cast("bigint").alias("supply"),
        )
        .orderBy("window_start")
    )


MARKET_CONDITIONS_SQL = f"""WITH {PARSED_RIDES_SQL},
demand AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start, count(DISTINCT request_id) AS demand
  FROM parsed_rides WHERE event_time IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, driver_id, status,
    rank() OVER (PARTITION BY time_bucket(INTERVAL 15 MINUTE, sent_at), driver_id ORDER BY sent_at DESC) AS rk
  FROM driver_updates),
supply AS (
  SELECT window_start, count(DISTINCT driver_id) FILTER (WHERE status = 'available') AS supply
  FROM ranked WHERE rk = 1 GROUP BY 1)
SELECT d.window_start, d.window_start + INTERVAL 15 MINUTE AS window_end, demand, coalesce(supply, 0) AS supply
FROM demand d LEFT JOIN supply s USING (window_start) ORDER BY 1"""


def observed_surge(market: DataFrame, hour_rules: DataFrame, jitter: float = 1.0,
                   floor: float | None = None) -> DataFrame:
    """Each market window's surge multiplier from its demand, supply and the hour's surge base."""
    rules = hour_rule_table(hour_rules).select("hour", "surge_base")
    with_hour = market.withColumn("hour", F.hour("window_start").cast("int"))
    return with_hour.join(rules, "hour", "left").select(
        "window_start",
        "demand",
        "supply",
        surge_multiplier("demand", "supply", "surge_base", jitter, floor).alias("surge_multiplier"),
    ).orderBy("window_start")


OBSERVED_SURGE_SQL = f"""WITH market AS ({MARKET_CONDITIONS_SQL})
SELECT m.window_start, demand, supply,
  floor(least(h.surge_base + (CASE WHEN supply > 0 THEN demand::DOUBLE / supply ELSE 5.0 END - 1) * 1.0, 3.5)
        * 100 + 0.5) / 100 AS surge_multiplier
FROM market m LEFT JOIN hour_rules h ON h.hour = hour(m.window_start) ORDER BY 1"""


def rides_with_market(rides: DataFrame, surge: DataFrame, window_minutes: int = MARKET_WINDOW_MINUTES) -> DataFrame:
    """Each ride with its window's start, demand, supply and surge; nulls when its time is bad.

    The surge table has one row per window, so its size follows the time span, not the ride
    count; adaptive execution broadcasts it when its measured size allows.
    """
    timed = rides if "event_time" in rides.columns else with_event_time(rides)
    keyed = timed.select("request_id", bucket_start("event_time", window_minutes).alias("window_start"))
    return keyed.join(surge, "window_start", "left").select(
        "request_id", "window_start", "demand", "supply", "surge_multiplier"
    )


RIDES_WITH_MARKET_SQL = f"""WITH {PARSED_RIDES_SQL}, surge AS ({OBSERVED_SURGE_SQL})
SELECT r.request_id, s.window_start, s.demand, s.supply, s.surge_multiplier
FROM parsed_rides r LEFT JOIN surge s ON s.window_start = time_bucket(INTERVAL 15 MINUTE, r.event_time)"""
