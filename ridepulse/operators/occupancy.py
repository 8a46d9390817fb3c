"""How many rides each driver name has under way at once, by a sweep over ride starts and ends.

A name's starts and ends are first added up per instant. The number under way is a running sum over
instants within a time bucket, plus what earlier buckets leave open. So one shared fleet login is
spread over as many groups as there are buckets, and only a row per bucket is carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.functions.core import bucket_start, no_nan, seconds_between
from ridepulse.operators.rides import PARSED_RIDES_SQL, dedupe_rides, with_plausible_time

BUCKET_MINUTES = 60


def _tenths(minutes: str) -> Column:
    """Stored minutes as whole tenths; NaN and negative values as 0."""
    return F.greatest(F.coalesce(F.floor(no_nan(minutes) * 10.0 + 0.5), F.lit(0)), F.lit(0))


def simultaneous_rides(rides: DataFrame) -> DataFrame:
    """driver_name, rides, peak_rides (the most under way at one instant), peak_at (the first such
    instant) and occupied_min (time with at least one ride under way).

    A ride is under way from its request for its pickup and ride minutes, without the last instant.
    Each request counts once. Rides without a driver or a plausible time are left out, and rides of
    0 minutes count in ``rides`` only.
    """
    timed = with_plausible_time(dedupe_rides(rides)).where("driver_name is not null").select(
        "driver_name", "event_time", (_tenths("pickup_eta_min") + _tenths("estimated_ride_time_min")).alias("tenths"))
    totals = timed.groupBy("driver_name").agg(F.count("*").alias("rides"))

    end = F.col("event_time") + F.make_dt_interval(secs=(F.col("tenths") * 6).cast("decimal(18,6)"))
    changes = timed.where("tenths > 0").select("driver_name", F.inline(F.array(
        F.struct(F.col("event_time").alias("t"), F.lit(1).alias("change")), F.struct(end.alias("t"), F.lit(-1).alias("change")))))
    instants = changes.groupBy("driver_name", "t").agg(F.sum("change").alias("change")).withColumn(
        "bucket", bucket_start("t", BUCKET_MINUTES))

    by_bucket = Window.partitionBy("driver_name").orderBy("bucket")
    carried = instants.groupBy("driver_name", "bucket").agg(
        F.sum("change").alias("change"), F.min("t").alias("first")).select(
        "driver_name", "bucket", F.lead("first").over(by_bucket).alias("next_first"),
        F.coalesce(F.sum("change").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open"))

    within = Window.partitionBy("driver_name", "bucket").orderBy("t")
    swept = instants.withColumn("inner", F.sum("change").over(within)).withColumn("next", F.lead("t").over(within)).join(
        carried, ["driver_name", "bucket"]).select(
        "driver_name", "t", (F.col("open") + F.col("inner")).alias("under_way"), F.coalesce("next", "next_first").alias("next"))
    micros = F.round(seconds_between("t", "next") * 1e6).cast("long")
    peaks = swept.where("under_way > 0").groupBy("driver_name").agg(
        F.max("under_way").alias("peak_rides"), F.min_by("t", F.struct(-F.col("under_way"), "t")).alias("peak_at"),
        (F.sum(micros) / 6e7).alias("occupied_min"))
    return totals.join(peaks, "driver_name", "left").select(
        "driver_name", "rides", F.coalesce("peak_rides", F.lit(0)).alias("peak_rides"), "peak_at",
        F.coalesce("occupied_min", F.lit(0.0)).alias("occupied_min"))


def _sql_tenths(c: str) -> str:
    return f"greatest(floor(CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN 0 ELSE {c}::DOUBLE END * 1e1 + 5e-1), 0)"


SIMULTANEOUS_RIDES_SQL = f"""WITH {PARSED_RIDES_SQL},
timed AS (
  SELECT DISTINCT ON (request_id) driver_name, event_time AS s, event_time + to_seconds(6 * (
    {_sql_tenths('pickup_eta_min')} + {_sql_tenths('estimated_ride_time_min')})) AS e
  FROM parsed_rides WHERE driver_name IS NOT NULL AND event_time >= TIMESTAMP '2000-01-01 00:00:00'),
changes AS (
  SELECT driver_name, t, sum(c) AS c FROM (
    SELECT driver_name, s AS t, 1 AS c FROM timed WHERE e > s UNION ALL SELECT driver_name, e, -1 FROM timed WHERE e > s)
  GROUP BY driver_name, t),
swept AS (
  SELECT driver_name, t, sum(c) OVER w AS n, lead(t) OVER w AS next FROM changes
  WINDOW w AS (PARTITION BY driver_name ORDER BY t)),
peaks AS (
  SELECT driver_name, max(n) AS peak_rides, sum(date_diff('microsecond', t, next)) / 6e7 AS occupied_min
  FROM swept WHERE n > 0 GROUP BY driver_name)
SELECT r.driver_name, r.rides, coalesce(p.peak_rides, 0) AS peak_rides,
  (SELECT min(t) FROM swept s WHERE s.driver_name = r.driver_name AND s.n = p.peak_rides) AS peak_at,
  coalesce(p.occupied_min, 0) AS occupied_min
FROM (SELECT driver_name, count(*) AS rides FROM timed GROUP BY driver_name) r LEFT JOIN peaks p USING (driver_name)"""
