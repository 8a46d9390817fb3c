"""Ride-table preparation: request-time parsing, cleaning, the dashboard filter, de-duplication
and validation. Every function maps a ride DataFrame to a DataFrame and works on streams too,
except where it needs a global view (de-duplication and validation use one shuffle on
``request_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import demand_period, measure, no_nan, parse_request_time
from ridepulse.schemas import MEASURE_DECIMALS, RIDE_COLUMNS

KNOWN_VEHICLE_TYPES = ("Standard", "XL", "Electric", "Luxury")
EARLIEST_PLAUSIBLE_TIME = "2000-01-01 00:00:00"

# DuckDB form of the request-time rule, shared by the SQL cross-checks below.
PARSED_RIDES_SQL = r"""
parsed_rides AS (
  SELECT *,
    CASE WHEN regexp_full_match("timestamp",
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
         THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS event_time
  FROM rides
),
timed_rides AS (
  SELECT *, CAST(hour(event_time) AS INTEGER) AS hour FROM parsed_rides
)"""


def with_event_time(rides: DataFrame, source: str = "timestamp") -> DataFrame:
    """Add ``event_time`` (zone-less timestamp, null when the text does not parse) and ``hour``."""
    return rides.withColumn("event_time", parse_request_time(source)).withColumn(
        "hour", F.hour("event_time").cast("int")
    )


def with_plausible_time(rides: DataFrame) -> DataFrame:
    """The rides whose request time parses and is no default like the epoch, with ``event_time`` and
    ``hour``."""
    earliest = F.lit(EARLIEST_PLAUSIBLE_TIME).cast("timestamp_ntz")
    return with_event_time(rides).where(F.col("event_time") >= earliest)


def ride_event_time(rides: DataFrame) -> DataFrame:
    """request_id, the original time text, the parsed time and its hour of day."""
    return with_event_time(rides).select("request_id", "timestamp", "event_time", "hour")


RIDE_EVENT_TIME_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT request_id, "timestamp", event_time, hour FROM timed_rides"""


def clean_rides(rides: DataFrame) -> DataFrame:
    """Rides for analytics: parsed time, measures widened to doubles at their stored decimals,
    NaN as null. One row per input row."""
    timed = with_event_time(rides)
    return timed.select(
        "request_id",
        "driver_name",
        "vehicle_type",
        "event_time",
        "hour",
        *[measure(name).alias(name) for name in MEASURE_DECIMALS],
    )


CLEAN_RIDES_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT request_id, driver_name, vehicle_type, event_time, hour,
{", ".join(
    f"floor(CAST(CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS DOUBLE)"
    f" * 1e{n} + 5e-1) / 1e{n} AS {c}"
    for c, n in MEASURE_DECIMALS.items())}
FROM timed_rides"""


def filter_rides(rides: DataFrame, lo: int = 0, hi: int = 23,
                 types: Sequence[str] | None = None) -> DataFrame:
    """The dashboard filter: hours lo..hi inclusive (no wrap) and the listed vehicle types.

    ``types=None`` keeps every type; an empty list keeps nothing. Rows whose time does not parse
    never pass. Adds ``event_time`` and ``hour`` when they are not there yet.
    """
    timed = rides if "hour" in rides.columns else with_event_time(rides)
    cond = F.col("hour").between(lo, hi)
    if types is None:
        cond = cond & F.col("vehicle_type").isNotNull()
    elif len(types) == 0:
        cond = F.lit(False)
    else:
        cond = cond & F.col("vehicle_type").isin(list(types))
    return timed.where(cond)


FILTER_RIDES_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT * FROM timed_rides WHERE hour BETWEEN 0 AND 23 AND vehicle_type IS NOT NULL"""


def dedupe_rides(rides: DataFrame) -> DataFrame:
    """One row per request_id. Replayed landings are exact copies, so any copy may stay."""
    return rides.dropDuplicates(["request_id"])


DEDUPE_RIDES_SQL = """SELECT DISTINCT ON (request_id) * FROM rides"""


def demand_periods(rides: DataFrame) -> DataFrame:
    """request_id, hour and the demand period of that hour."""
    return with_event_time(rides).select("request_id", "hour", demand_period("hour").alias("period"))


DEMAND_PERIODS_SQL = f"""WITH {PARSED_RIDES_SQL}
SELECT request_id, hour,
  CASE WHEN hour IS NULL THEN NULL
       WHEN hour BETWEEN 6 AND 9 OR hour BETWEEN 17 AND 20 THEN 'rush'
       WHEN hour IN (22, 23, 0, 1) THEN 'night'
       WHEN hour BETWEEN 12 AND 14 THEN 'midday'
       ELSE 'quiet' END AS period
FROM timed_rides"""


def vehicle_types(rides: DataFrame) -> DataFrame:
    """Distinct vehicle types of the store in byte order, taken before any filter."""
    return rides.select("vehicle_type").where(F.col("vehicle_type").isNotNull()).distinct().orderBy(
        "vehicle_type"
    )


VEHICLE_TYPES_SQL = """SELECT DISTINCT vehicle_type FROM rides WHERE vehicle_type IS NOT NULL
ORDER BY vehicle_type"""


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | str = "request_id") -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)


PREVIEW_RIDES_SQL = """SELECT * FROM rides ORDER BY request_id LIMIT 20"""


def ride_issue_flags(rides: DataFrame) -> DataFrame:
    """Each ride row with the array of per-row rules it breaks (everything but 'repeated')."""
    t = with_event_time(rides)
    zero_pickup = (F.col("pickup_latitude") == 0) & (F.col("pickup_longitude") == 0)
    zero_dest = (F.col("destination_latitude") == 0) & (F.col("destination_longitude") == 0)
    rules = [
        ("bad_time", F.col("event_time").isNull()
         | (F.col("event_time") < F.lit(EARLIEST_PLAUSIBLE_TIME).cast("timestamp_ntz"))),
        ("no_driver", F.col("driver_name").isNull()),
        ("unknown_vehicle", ~F.coalesce(F.col("vehicle_type").isin(list(KNOWN_VEHICLE_TYPES)), F.lit(False))),
        ("no_rating", no_nan("driver_rating_given").isNull()),
        ("zero_point", F.coalesce(zero_pickup | zero_dest, F.lit(False))),
    ]
    flags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return t.withColumn("issues", flags)


def ride_quality_issues(rides: DataFrame) -> DataFrame:
    """One row per (request_id, issue) for every rule a ride breaks.

    One shuffle on request_id serves both the per-row rules and 'repeated'; copies of a ride
    carry the same flags, so the group keeps the union of its rows' flags.
    """
    per_id = ride_issue_flags(rides).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_distinct(F.flatten(F.collect_set("issues"))).alias("issues"),
    )
    all_issues = F.when(
        F.col("copies") > 1, F.array_union(F.col("issues"), F.array(F.lit("repeated")))
    ).otherwise(F.col("issues"))
    return per_id.select("request_id", F.explode(all_issues).alias("issue"))


RIDE_QUALITY_ISSUES_SQL = f"""WITH {PARSED_RIDES_SQL},
flags AS (
  SELECT request_id, 'bad_time' AS issue FROM timed_rides
    WHERE event_time IS NULL OR event_time < TIMESTAMP '2000-01-01 00:00:00'
  UNION ALL SELECT request_id, 'no_driver' FROM rides WHERE driver_name IS NULL
  UNION ALL SELECT request_id, 'unknown_vehicle' FROM rides
    WHERE vehicle_type IS NULL OR vehicle_type NOT IN ('Standard', 'XL', 'Electric', 'Luxury')
  UNION ALL SELECT request_id, 'no_rating' FROM rides
    WHERE driver_rating_given IS NULL OR (CAST(driver_rating_given AS VARCHAR) IN ('nan', '-nan'))
  UNION ALL SELECT request_id, 'zero_point' FROM rides
    WHERE (pickup_latitude = 0 AND pickup_longitude = 0)
       OR (destination_latitude = 0 AND destination_longitude = 0)
  UNION ALL SELECT request_id, 'repeated' FROM rides GROUP BY request_id HAVING count(*) > 1
)
SELECT DISTINCT request_id, issue FROM flags"""


def split_by_quality(rides: DataFrame, issues: DataFrame) -> DataFrame:
    """Every ride with ``issues`` (sorted, null when clean) and ``quality``: 'clean' or
    'quarantined', for landing the two apart in one write partitioned by ``quality``.

    One left join does the split, so the rides are read and shuffled once."""
    per_id = issues.groupBy("request_id").agg(F.sort_array(F.collect_set("issue")).alias("issues"))
    return rides.join(per_id, "request_id", "left").select(
        *RIDE_COLUMNS, "issues",
        F.when(F.col("issues").isNull(), F.lit("clean")).otherwise(F.lit("quarantined")).alias("quality"))
