"""Storage jobs over a data folder: the roster, date-partitioned landing and quarantines.

Outputs are written under a fresh folder in the session's shared checkpoint folder and read
back, so the returned table is the landed result itself and its lineage starts at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridepulse.operators import drivers, feed, flows, rides, settlements
from ridepulse.session import work_dir
from ridepulse.sources import landed
from ridepulse.sources.tables import read_table, table_path


def load_driver_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster in the flat driver shape (location lifted into latitude and longitude)."""
    return drivers.flatten_roster(landed.roster_scan(spark, table_path(data_dir, "drivers")))


def land_rides_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rides partitioned by request date (unparseable times in the unknown-date
    partition) and return the landed table; a date filter on it reads only that partition."""
    out = work_dir(spark, "rides_by_date")
    dated = rides.with_event_time(read_table(spark, data_dir, "rides")).withColumn(
        "ride_date", F.to_date("event_time")).drop("event_time", "hour")
    landed.land_by_date(dated, out, "ride_date")
    return spark.read.schema(dated.schema).parquet(out)


LAND_RIDES_BY_DATE_SQL = f"""WITH {rides.PARSED_RIDES_SQL}
SELECT * EXCLUDE (event_time), CAST(event_time AS DATE) AS ride_date FROM parsed_rides"""


def ride_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every (ride, broken rule) and land clean and quarantined rides apart."""
    out = work_dir(spark, "ride_quality")
    ride_table = read_table(spark, data_dir, "rides")
    rides.ride_quality_issues(ride_table).write.parquet(f"{out}/issues")
    issues = spark.read.parquet(f"{out}/issues")
    rides.split_by_quality(ride_table, issues).write.partitionBy("quality").parquet(f"{out}/rides")
    return issues


def ride_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages that do not decode, written to a quarantine folder and returned."""
    out = work_dir(spark, "ride_message_quarantine")
    decoded = feed.decode_ride_messages(read_table(spark, data_dir, "ride_messages"))
    feed.rejected_messages(decoded).write.parquet(out)
    return spark.read.parquet(out)


def driver_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly statements per driver and, apart from them, the rides held back with their
    reasons. Fails if both together are not all rides."""
    out = work_dir(spark, "driver_settlements")
    settlements.assigned_rides(read_table(spark, data_dir, "rides"), read_table(spark, data_dir, "drivers")).write.parquet(
        f"{out}/assigned")
    assigned = spark.read.parquet(f"{out}/assigned")
    settlements.driver_settlements(assigned).write.parquet(f"{out}/statements")
    settlements.held_back_rides(assigned).write.parquet(f"{out}/held_back")
    statements = spark.read.parquet(f"{out}/statements")
    settled = statements.agg(F.coalesce(F.sum("rides"), F.lit(0))).first()[0]
    held_back, requests = spark.read.parquet(f"{out}/held_back").count(), assigned.count()
    if settled + held_back != requests:
        raise RuntimeError(f"{settled} settled and {held_back} held-back rides are not the {requests} requests")
    return statements


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rides between zones and hours, and write how many rides are withheld beside them.

    Nothing is published if a row rests on too few riders or if a ride is missing or counted twice.
    """
    out = work_dir(spark, "trip_flows")
    flows.rider_trips(read_table(spark, data_dir, "rides")).write.parquet(f"{out}/trips")
    trips = spark.read.parquet(f"{out}/trips")
    groups, left = flows.trip_flows(trips)
    number = F.coalesce(F.sum("rides"), F.lit(0)).alias("rides")
    left.agg(number).write.parquet(f"{out}/withheld")
    withheld, total = spark.read.parquet(f"{out}/withheld").first()[0], trips.agg(number).first()[0]
    fewest, counted = groups.agg(F.min("riders"), number).first()
    if fewest is not None and fewest < flows.MIN_RIDERS:
        raise RuntimeError(f"a row rests on {fewest} riders, fewer than {flows.MIN_RIDERS}")
    if counted + withheld != total:
        raise RuntimeError(f"{counted} counted and {withheld} withheld rides are not the {total} usable ones")
    groups.drop("riders").write.parquet(f"{out}/published")
    return spark.read.parquet(f"{out}/published")
