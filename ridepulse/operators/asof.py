"""As-of join of rides to driver positions: each ride gets its driver's last reported position
strictly before the request time.

A plain ``Window.partitionBy("driver_name")`` would send every row of one name to one task, and
one shared fleet login can carry a large share of all rides. But the answer depends only on the
name and the request time, so the search runs on instants, not on rides:

1. Rides and updates are reduced, before they are shuffled, to one row per (driver name, time)
   with the position reported then, if any, and whether a ride asks for that time. However many
   rides a name has, it has no more instants than there are different times.
2. Within a time bucket a running ``last(..., ignorenulls)`` over the earlier instants finds the
   position. For times with no earlier report in their bucket it is the last one of the latest
   earlier bucket, from a summary with one row per (name, bucket).
3. The positions join back to the rides on (name, time), which spreads the rides of one name over
   as many keys as it has request times.

Rides without a name or a parseable time never match. Their join keys are spread out, so that they
do not form a single null-keyed group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.core import no_nan
from ridepulse.functions.geo import ellipsoid_km
from ridepulse.functions.tariff import AVERAGE_SPEED_KMH
from ridepulse.operators.geo import ELLIPSOID_KM_SQL
from ridepulse.operators.rides import with_event_time

# Time bucket of the as-of join: one name's instants are spread over one group per bucket, so a
# finer bucket bounds the busiest group; it only grows the small per-bucket summary.
ASOF_BUCKET = "15 minutes"

_POSITION = T.StructType(
    [
        T.StructField("t", T.TimestampNTZType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
    ]
)


def _bucket(c: str, bucket: str):
    return F.window(c, bucket)["start"]


def ride_driver_position(rides: DataFrame, updates: DataFrame, bucket: str = ASOF_BUCKET,
                         keep: Sequence[str] = ()) -> DataFrame:
    """request_id, driver_name, event_time, driver_latitude, driver_longitude, update_time.

    Names match as exact text, and drivers sharing a name are one name. Among updates at the
    same latest time the greatest latitude, then longitude, wins. ``keep`` carries further ride
    columns through; ``bucket`` sets the time bucket that spreads one name over many tasks.
    """
    timed = rides if "event_time" in rides.columns else with_event_time(rides)
    ride_cols = ["request_id", "driver_name", "event_time", *keep]
    found = _positions_before(timed, updates, bucket)

    # A null name matches nothing; the hash stands in for a missing time and only spreads the rows.
    spread = F.timestamp_seconds(F.hash("request_id")).cast("timestamp_ntz")
    asking = timed.select(
        F.when(F.col("event_time").isNotNull(), F.col("driver_name")).alias("k_name"),
        F.coalesce("event_time", spread).alias("k_time"),
        F.struct(*ride_cols).alias("ride"),
    )
    return asking.join(found, ["k_name", "k_time"], "left").select(
        *[F.col("ride")[c].alias(c) for c in ride_cols],
        F.col("before.lat").alias("driver_latitude"),
        F.col("before.lon").alias("driver_longitude"),
        F.col("before.t").alias("update_time"),
    )


def _positions_before(timed: DataFrame, updates: DataFrame, bucket: str) -> DataFrame:
    """k_name, k_time and ``before``, the last position reported earlier, for each name and time
    that rides ask for."""
    asks = timed.where(F.col("driver_name").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("driver_name").alias("k_name"), F.col("event_time").alias("k_time"),
        F.lit(True).alias("asked"), F.lit(None).cast(_POSITION).alias("pos"))
    reports = updates.where(F.col("driver_name").isNotNull() & F.col("sent_at").isNotNull()).select(
        F.col("driver_name").alias("k_name"), F.col("sent_at").alias("k_time"), F.lit(False).alias("asked"),
        F.struct(F.col("sent_at").alias("t"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
        .alias("pos"))
    instants = (
        asks.unionByName(reports)
        .groupBy("k_name", "k_time")
        .agg(F.max("asked").alias("asked"), F.max("pos").alias("pos"))
        .withColumn("k_bucket", _bucket("k_time", bucket))
    )

    def last_before(group: list[str], order: str):
        earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.last("pos", ignorenulls=True).over(earlier)

    earlier_buckets = (
        instants.groupBy("k_name", "k_bucket")
        .agg(F.max("asked").alias("asked"), F.max("pos").alias("pos"))
        .withColumn("carried", last_before(["k_name"], "k_bucket"))
        .where("asked")
        .select("k_name", "k_bucket", "carried")
    )
    return (
        instants.withColumn("within", last_before(["k_name", "k_bucket"], "k_time"))
        .where("asked")
        .join(earlier_buckets, ["k_name", "k_bucket"], "left")
        .select("k_name", "k_time", F.coalesce("within", "carried").alias("before"))
    )


RIDE_DRIVER_POSITION_SQL_BODY = r"""
parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp",
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS event_time
  FROM rides
),
ranked AS (
  SELECT p.request_id, p.driver_name, p.event_time, p.pickup_latitude, p.pickup_longitude,
    u.latitude AS driver_latitude, u.longitude AS driver_longitude, u.sent_at AS update_time,
    row_number() OVER (PARTITION BY p.rowid ORDER BY u.sent_at DESC NULLS LAST,
                       u.latitude DESC NULLS LAST, u.longitude DESC NULLS LAST) AS rn
  FROM (SELECT *, row_number() OVER () AS rowid FROM parsed) p
  LEFT JOIN driver_updates u ON u.driver_name = p.driver_name AND u.sent_at < p.event_time
)"""

RIDE_DRIVER_POSITION_SQL = f"""WITH {RIDE_DRIVER_POSITION_SQL_BODY}
SELECT request_id, driver_name, event_time, driver_latitude, driver_longitude, update_time
FROM ranked WHERE rn = 1"""


PICKUP_DISTANCES_SQL = f"""WITH {RIDE_DRIVER_POSITION_SQL_BODY}
SELECT request_id, """ + ELLIPSOID_KM_SQL.format(
    la1="driver_latitude", lo1="driver_longitude", la2="pickup_latitude", lo2="pickup_longitude"
) + """ AS pickup_km FROM ranked WHERE rn = 1"""


def pickup_distances(rides: DataFrame, updates: DataFrame, bucket: str = ASOF_BUCKET) -> DataFrame:
    """request_id and the unrounded km from the driver's last earlier position to the pickup."""
    pos = ride_driver_position(rides, updates, bucket, keep=("pickup_latitude", "pickup_longitude"))
    return pos.select(
        "request_id",
        ellipsoid_km("driver_latitude", "driver_longitude", "pickup_latitude", "pickup_longitude")
        .alias("pickup_km"),
    )


def _tenths(minutes):
    """Minutes as whole tenths, rounded half up like the stored values."""
    return F.floor(minutes * F.lit(10.0) + F.lit(0.5))


def pickup_eta_accuracy(rides: DataFrame, updates: DataFrame, bucket: str = ASOF_BUCKET) -> DataFrame:
    """Per hour of day and vehicle type: rides whose driver position is known, mean stored and
    recomputed pickup ETA, mean absolute difference, and the share within one minute.

    The recomputed ETA is the pickup distance from the driver's last reported position before
    the request, at the average city speed, at one decimal like the stored one. Both are kept
    as whole tenths of a minute, so the means are exact sums divided once and do not depend on
    the order in which tasks add them up.
    """
    pos = ride_driver_position(rides, updates, bucket,
                               keep=("pickup_latitude", "pickup_longitude", "vehicle_type", "pickup_eta_min"))
    km = ellipsoid_km("driver_latitude", "driver_longitude", "pickup_latitude", "pickup_longitude")
    pairs = pos.where(F.col("driver_latitude").isNotNull()).select(
        F.hour("event_time").cast("int").alias("hour"), "vehicle_type",
        _tenths(no_nan("pickup_eta_min")).alias("stored"),
        _tenths(km / AVERAGE_SPEED_KMH * 1.0 * 60.0).alias("recomputed"))
    diff = F.abs(F.col("stored") - F.col("recomputed"))
    return pairs.groupBy("hour", "vehicle_type").agg(
        F.count(F.lit(1)).alias("rides"),
        (F.avg("stored") / 10.0).alias("avg_stored_eta"),
        (F.avg("recomputed") / 10.0).alias("avg_recomputed_eta"),
        (F.avg(diff) / 10.0).alias("mean_abs_error"),
        F.avg(F.when(diff <= 10, 1).otherwise(0)).alias("share_within_1_min"),
    )


PICKUP_ETA_ACCURACY_SQL = f"""WITH {RIDE_DRIVER_POSITION_SQL_BODY.replace(
    "p.pickup_latitude, p.pickup_longitude,",
    "p.pickup_latitude, p.pickup_longitude, p.vehicle_type, p.pickup_eta_min,")},
pairs AS (
  SELECT CAST(hour(event_time) AS INTEGER) AS hour, vehicle_type,
    CAST(floor(CASE WHEN CAST(pickup_eta_min AS VARCHAR) IN ('nan', '-nan') THEN NULL
                    ELSE pickup_eta_min::DOUBLE END * 1e1 + 5e-1) AS BIGINT) AS stored,
    CAST(floor(""" + ELLIPSOID_KM_SQL.format(
    la1="driver_latitude", lo1="driver_longitude", la2="pickup_latitude", lo2="pickup_longitude"
) + """ / 3e1 * 1e0 * 6e1 * 1e1 + 5e-1) AS BIGINT) AS recomputed
  FROM ranked WHERE rn = 1 AND driver_latitude IS NOT NULL)
SELECT hour, vehicle_type, count(*) AS rides, avg(stored) / 10 AS avg_stored_eta,
  avg(recomputed) / 10 AS avg_recomputed_eta, avg(abs(stored - recomputed)) / 10 AS mean_abs_error,
  avg(CASE WHEN abs(stored - recomputed) <= 10 THEN 1 ELSE 0 END) AS share_within_1_min
FROM pairs GROUP BY hour, vehicle_type"""
