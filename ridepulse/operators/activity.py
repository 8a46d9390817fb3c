"""Driver activity, pricing drift and rider loyalty: three further views of the same tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.functions.core import bucket_start, measure, no_nan, seconds_between
from ridepulse.operators.market import MARKET_WINDOW_MINUTES, OBSERVED_SURGE_SQL
from ridepulse.operators.rides import PARSED_RIDES_SQL, with_event_time

DEFAULT_MAX_GAP_MINUTES = 30


_PIECE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("seconds", T.DoubleType()),
])


def driver_status_durations(updates: DataFrame, max_gap_minutes: int = DEFAULT_MAX_GAP_MINUTES,
                            bucket_minutes: int = 60) -> DataFrame:
    """Seconds each driver spends in each reported status per calendar day.

    A report's status holds from its send time until the driver's next report or until
    ``max_gap_minutes`` have passed, whichever is first; time is split at midnight. Reports are
    ordered by send time, then position and status, so repeats give zero-length spans.

    The window runs per (driver, time bucket), never per driver alone, so a driver reporting
    around the clock is spread over as many groups as buckets. The successor of a bucket's last
    report is the first report of the next bucket, taken from a per-(driver, bucket) summary;
    that is enough because the gap cap is no longer than a bucket.
    """
    if not 0 < max_gap_minutes <= bucket_minutes:
        raise ValueError("max_gap_minutes must be positive and at most bucket_minutes")
    if bucket_minutes > 24 * 60 or (24 * 60) % bucket_minutes:
        raise ValueError("bucket_minutes must divide a day")
    step = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(bucket_minutes))
    rows = updates.where(F.col("driver_id").isNotNull() & F.col("sent_at").isNotNull()).select(
        "driver_id", "status", "sent_at", "latitude", "longitude",
        bucket_start("sent_at", bucket_minutes).alias("bucket"))
    in_bucket = Window.partitionBy("driver_id", "bucket").orderBy("sent_at", "latitude", "longitude", "status")
    with_next = rows.withColumn("next_at", F.lead("sent_at").over(in_bucket))
    first_of_bucket = rows.groupBy("driver_id", "bucket").agg(F.min("sent_at").alias("next_bucket_first")).select(
        "driver_id", (F.col("bucket") - step).alias("bucket"), "next_bucket_first")
    cap = F.col("sent_at") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(max_gap_minutes))
    ended = with_next.join(first_of_bucket, ["driver_id", "bucket"], "left").withColumn(
        "end_at", F.least(F.coalesce("next_at", "next_bucket_first", cap), cap))
    day = F.to_date("sent_at")
    midnight = F.to_timestamp_ntz(F.date_add(day, 1).cast("string"))

    def piece(on, start, end):
        return F.struct(on.alias("day"), seconds_between(start, end).alias("seconds"))

    pieces = F.when(
        F.col("end_at") > midnight,
        F.array(piece(day, F.col("sent_at"), midnight), piece(F.date_add(day, 1), midnight, F.col("end_at"))),
    ).otherwise(F.array(piece(day, F.col("sent_at"), F.col("end_at")))).cast(T.ArrayType(_PIECE))
    return (
        ended.select("driver_id", "status", F.explode(pieces).alias("piece"))
        .groupBy("driver_id", F.col("piece.day").alias("day"), "status")
        .agg(F.sum("piece.seconds").alias("seconds"))
    )


DRIVER_STATUS_DURATIONS_SQL = """WITH o AS (
  SELECT driver_id, status, sent_at,
    lead(sent_at) OVER (PARTITION BY driver_id ORDER BY sent_at, latitude, longitude, status) AS nxt
  FROM driver_updates WHERE driver_id IS NOT NULL AND sent_at IS NOT NULL),
e AS (SELECT driver_id, status, sent_at, CAST(CAST(sent_at AS DATE) + 1 AS TIMESTAMP) AS midnight,
        least(coalesce(nxt, sent_at + INTERVAL 30 MINUTE), sent_at + INTERVAL 30 MINUTE) AS end_at FROM o),
p AS (SELECT driver_id, status, CAST(sent_at AS DATE) AS day, sent_at AS s, least(end_at, midnight) AS e FROM e
      UNION ALL
      SELECT driver_id, status, CAST(midnight AS DATE), midnight, end_at FROM e WHERE end_at > midnight)
SELECT driver_id, day, status, sum(epoch_us(e) - epoch_us(s)) / 1e6 AS seconds FROM p GROUP BY ALL"""


def driver_utilisation(updates: DataFrame, max_gap_minutes: int = DEFAULT_MAX_GAP_MINUTES) -> DataFrame:
    """Per driver and day: seconds available, busy and offline, and utilisation, the busy share
    of the time online (available or busy); null when the driver was never online that day.

    A pivot over the three known statuses, so no extra pass is needed to find them; any other
    status text is left out of the three columns."""
    seconds = driver_status_durations(updates, max_gap_minutes)
    wide = seconds.groupBy("driver_id", "day").pivot("status", ["available", "busy", "offline"]).agg(
        F.sum("seconds"))
    available, busy, offline = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("available", "busy", "offline"))
    online = available + busy
    return wide.select(
        "driver_id", "day", available.alias("available_s"), busy.alias("busy_s"), offline.alias("offline_s"),
        F.when(online > 0, busy / online).alias("utilisation"))


DRIVER_UTILISATION_SQL = f"""WITH d AS ({DRIVER_STATUS_DURATIONS_SQL}),
w AS (SELECT driver_id, day,
        coalesce(sum(seconds) FILTER (WHERE status = 'available'), 0) AS available_s,
        coalesce(sum(seconds) FILTER (WHERE status = 'busy'), 0) AS busy_s,
        coalesce(sum(seconds) FILTER (WHERE status = 'offline'), 0) AS offline_s
      FROM d GROUP BY driver_id, day)
SELECT driver_id, day, available_s, busy_s, offline_s,
  CASE WHEN available_s + busy_s > 0 THEN busy_s / (available_s + busy_s) END AS utilisation
FROM w"""


def driver_shift_adherence(updates: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster driver: position reports, reports inside the roster's shift hours, and their
    share. In shift means (hour of sent_at - shift_start) mod 24 < shift_duration, wrapping
    past midnight. Drivers without a report have 0 and no share; reports of drivers missing from
    the roster are left out.

    Reports are first counted per driver and hour of day, so at most 24 rows a driver meet the
    roster."""
    shifts = roster.select("driver_id", F.col("shift_start").alias("roster_start"),
                           F.col("shift_duration").alias("roster_duration"))
    reports = updates.where(F.col("sent_at").isNotNull()).groupBy("driver_id", F.hour("sent_at").alias("h")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = shifts.join(reports, "driver_id", "left")
    inside = F.pmod(F.col("h") - F.col("roster_start"), F.lit(24)) < F.col("roster_duration")
    return joined.groupBy("driver_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("reports"),
        F.coalesce(F.sum(F.when(inside, F.col("n"))), F.lit(0)).alias("in_shift_reports"),
    ).withColumn("in_shift_share", F.try_divide("in_shift_reports", "reports"))


DRIVER_SHIFT_ADHERENCE_SQL = """SELECT d.driver_id, count(u.sent_at) AS reports,
  count(*) FILTER (WHERE ((hour(u.sent_at) - d.shift_start) % 24 + 24) % 24 < d.shift_duration) AS in_shift_reports,
  count(*) FILTER (WHERE ((hour(u.sent_at) - d.shift_start) % 24 + 24) % 24 < d.shift_duration)::DOUBLE
    / nullif(count(u.sent_at), 0) AS in_shift_share
FROM drivers d LEFT JOIN driver_updates u ON u.driver_id = d.driver_id GROUP BY d.driver_id"""


def surge_drift(rides: DataFrame, surge: DataFrame, window_minutes: int = MARKET_WINDOW_MINUTES) -> DataFrame:
    """Per hour of day: the stored surge of rides against the surge their window's observed
    market gives, and the mean absolute difference. ``surge`` is ``observed_surge``'s output,
    one row per window; rides without a parseable time are left out."""
    timed = with_event_time(rides).where(F.col("event_time").isNotNull())
    keyed = timed.select("hour", bucket_start("event_time", window_minutes).alias("window_start"),
                         measure("surge_multiplier").alias("stored"))
    joined = keyed.join(surge.select("window_start", F.col("surge_multiplier").alias("observed")),
                        "window_start", "left")
    return joined.groupBy("hour").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg("stored").alias("avg_stored_surge"),
        F.avg("observed").alias("avg_observed_surge"),
        F.avg(F.abs(F.col("stored") - F.col("observed"))).alias("mean_abs_drift"),
    ).orderBy("hour")


def passenger_repeat_rides(rides: DataFrame) -> DataFrame:
    """Per passenger: distinct rides, total fare over them, and first and last request time.

    Replayed copies of a ride count once: rows are first reduced per (passenger, request), a
    step that pre-combines inside each task, so even a very frequent rider is summed in parts.
    """
    timed = with_event_time(rides)
    per_ride = timed.groupBy("passenger_id", "request_id").agg(
        F.max(no_nan("fare_euros")).alias("fare"), F.min("event_time").alias("event_time"))
    return per_ride.groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("fare").alias("total_fare"),
        F.min("event_time").alias("first_ride"),
        F.max("event_time").alias("last_ride"),
    )


_SURGE_DRIFT_TEMPLATE = """WITH {parsed}, surge AS ({surge_sql}),
keyed AS (SELECT hour, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
            floor(surge_multiplier::DOUBLE * 100 + 0.5) / 100 AS stored
          FROM timed_rides WHERE event_time IS NOT NULL)
SELECT hour, count(*) AS rides, avg(stored) AS avg_stored_surge, avg(s.surge_multiplier) AS avg_observed_surge,
  avg(abs(stored - s.surge_multiplier)) AS mean_abs_drift
FROM keyed k LEFT JOIN surge s USING (window_start) GROUP BY hour ORDER BY hour"""
SURGE_DRIFT_SQL = _SURGE_DRIFT_TEMPLATE.format(parsed=PARSED_RIDES_SQL, surge_sql=OBSERVED_SURGE_SQL)

PASSENGER_REPEAT_RIDES_SQL = f"""WITH {PARSED_RIDES_SQL},
per_ride AS (SELECT passenger_id, request_id,
    max(CASE WHEN CAST(fare_euros AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fare_euros::DOUBLE END) AS fare,
    min(event_time) AS event_time
  FROM parsed_rides GROUP BY passenger_id, request_id)
SELECT passenger_id, count(*) AS rides, sum(fare) AS total_fare, min(event_time) AS first_ride,
  max(event_time) AS last_ride
FROM per_ride GROUP BY passenger_id"""
