"""The daily service report: demand, fares, ratings and active drivers per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan
from ridepulse.operators.audits import is_fare_anomaly
from ridepulse.operators.rides import dedupe_rides, with_event_time


def daily_service_report(rides: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per day with a ride request or a driver report.

    requests, revenue_euros, means of fare, pickup ETA and rating, fare anomalies, and distinct
    active_drivers. Each request counts once; values that are NaN are skipped. Requests whose time
    does not parse form one row without a date.
    """
    asked = with_event_time(dedupe_rides(rides)).groupBy(F.to_date("event_time").alias("service_date")).agg(
        F.count("*").alias("requests"), F.sum(no_nan("fare_euros")).alias("revenue_euros"),
        F.avg(no_nan("fare_euros")).alias("avg_fare_euros"), F.avg(no_nan("pickup_eta_min")).alias("avg_pickup_eta_min"),
        F.avg(no_nan("driver_rating_given")).alias("avg_rating"), F.count_if(is_fare_anomaly()).alias("anomalies"))
    active = updates.where("sent_at is not null").groupBy(F.to_date("sent_at").alias("service_date")).agg(
        F.count_distinct("driver_id").alias("active_drivers"))
    return asked.join(active, asked["service_date"].eqNullSafe(active["service_date"]), "full").select(
        F.coalesce(asked["service_date"], active["service_date"]).alias("service_date"),
        F.coalesce("requests", F.lit(0)).alias("requests"), F.coalesce("active_drivers", F.lit(0)).alias("active_drivers"),
        "revenue_euros", "avg_fare_euros", "avg_pickup_eta_min", "avg_rating",
        F.coalesce("anomalies", F.lit(0)).alias("anomalies"))
