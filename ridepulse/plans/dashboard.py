"""Refresh every dashboard table in one run from the landed stores under one set of filters.

The filtered rides are read once and reduced to one pre-aggregate per (hour, driver name,
vehicle type) holding counts and sums of each measure. That table is small (hours x drivers
x types, independent of the ride count) and is written out, which also cuts the lineage;
every ride table of the dashboard (KPIs, peak hour, hourly metrics, demand, ratings, workload,
top drivers, demand against supply) is derived from it. Driver-side tables (supply by shift,
coverage grid, map centre) come from one pass each over the updates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan
from ridepulse.operators import drivers, geo, metrics
from ridepulse.operators.rides import filter_rides, vehicle_types
from ridepulse.session import work_dir
from ridepulse.sources.tables import read_table

_MEASURES = {
    "fare": "fare_euros",
    "eta": "pickup_eta_min",
    "traffic": "traffic_delay_multiplier",
    "rating": "driver_rating_given",
    "distance": "distance_km",
    "duration": "estimated_ride_time_min",
}


def ride_preaggregate(rides: DataFrame) -> DataFrame:
    """Counts and NaN-free sums of every dashboard measure per (hour, driver, vehicle type)."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for short, col in _MEASURES.items():
        aggs.append(F.sum(no_nan(col)).alias(f"sum_{short}"))
        aggs.append(F.count(no_nan(col)).alias(f"n_{short}"))
    return rides.groupBy("hour", "driver_name", "vehicle_type").agg(*aggs)


def _mean(short: str) -> F.Column:
    return F.sum(f"sum_{short}") / F.sum(f"n_{short}")


def dashboard_tables(pre: DataFrame, updates: DataFrame, top_n: int = 10) -> dict[str, DataFrame]:
    """All dashboard tables from the ride pre-aggregate and the driver updates."""
    hourly = pre.groupBy("hour").agg(
        F.sum("n").alias("Total_Rides"), _mean("eta").alias("Avg_ETA_to_Pickup"),
        _mean("fare").alias("Avg_Fare"), _mean("traffic").alias("Avg_Traffic_Congest"),
        _mean("rating").alias("Avg_Rating"))
    workload = pre.where(F.col("driver_name").isNotNull()).groupBy("driver_name").agg(
        F.sum("n").alias("rides_served"), _mean("distance").alias("avg_distance_km"),
        _mean("duration").alias("avg_duration_min"), _mean("rating").alias("avg_rating"))
    supply = metrics.supply_by_shift(updates.where(F.col("shift_start").between(0, 23)))
    demand = hourly.select("hour", F.col("Total_Rides").alias("Requested_Rides"))
    top = workload.orderBy(F.desc("rides_served"), "driver_name").limit(top_n)
    return {
        "kpis": pre.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rides"),
            F.coalesce(_mean("fare"), F.lit(0.0)).alias("avg_fare"),
            F.coalesce(_mean("eta"), F.lit(0.0)).alias("avg_eta")),
        "peak_hour": hourly.agg(
            F.min_by("hour", F.struct(-F.col("Total_Rides"), F.col("hour"))).alias("peak_hour")),
        "hourly_metrics": hourly.drop("Avg_Rating").orderBy("hour"),
        "rating_by_hour": hourly.select("hour", "Avg_Rating").orderBy("hour"),
        "demand_vs_supply": demand.join(F.broadcast(supply), demand["hour"] == supply["shift_start"], "left")
        .select("hour", "Requested_Rides", F.coalesce("Active_Drivers", F.lit(0)).alias("Active_Drivers"))
        .orderBy("hour"),
        "driver_workload": workload,
        "top_drivers": top,
        "driver_metrics_long": drivers.driver_metrics_long(top),
        "driver_rating_bands": drivers.driver_rating_bands(top),
        "coverage_grid": geo.coverage_grid(updates),
        "fleet_centroid": geo.fleet_centroid(updates),
    }


def refresh_dashboard(spark: SparkSession, rides: DataFrame, updates: DataFrame, out: str, lo: int = 0,
                      hi: int = 23, types: Sequence[str] | None = None) -> DataFrame:
    """Write every dashboard table under ``out`` and return (table, rows) for the run."""
    ride_pre = f"{out}/ride_preaggregate"
    ride_preaggregate(filter_rides(rides, lo, hi, types)).write.parquet(ride_pre)
    tables = dashboard_tables(spark.read.parquet(ride_pre), updates) | {"vehicle_types": vehicle_types(rides)}
    summary = []
    for name, df in tables.items():
        df.write.parquet(f"{out}/{name}")
        summary.append(spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table"), "rows"))
    result = summary[0]
    for part in summary[1:]:
        result = result.unionByName(part)
    return result


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard from the data folder's rides and driver updates, no filters."""
    out = work_dir(spark, "dashboard")
    return refresh_dashboard(spark, read_table(spark, data_dir, "rides"),
                             read_table(spark, data_dir, "driver_updates"), out)
