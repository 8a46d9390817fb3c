"""Rides between zones for publication: no published row rests on fewer than ``min_riders`` riders.

Trips are first grouped as finely as wanted. Groups of too few riders are merged, by leaving out the
hour and then the destination, and what is still too small is withheld. So a ride is in one published
row or in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan
from ridepulse.functions.geo import grid_cell
from ridepulse.operators.rides import PARSED_RIDES_SQL, dedupe_rides, ride_issue_flags
from ridepulse.sources.steps import saved

LEVELS = (
    ("from_y", "from_x", "to_y", "to_x", "hour"),
    ("from_y", "from_x", "to_y", "to_x"),
    ("from_y", "from_x"),
)
MIN_RIDERS = 10


def rider_trips(rides: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """One row per rider, pickup zone, destination zone and hour of day: ``rides``, and the ``minutes``
    of the ``timed`` ones among them.

    Each request counts once. Rides without a plausible time or with an unknown point are left out.
    """
    ends = {"from_y": "pickup_latitude", "from_x": "pickup_longitude",
            "to_y": "destination_latitude", "to_x": "destination_longitude"}
    usable = ~F.arrays_overlap("issues", F.array(F.lit("bad_time"), F.lit("zero_point")))
    for degrees in ends.values():
        usable = usable & no_nan(degrees).isNotNull()
    minutes = no_nan("estimated_ride_time_min")
    return ride_issue_flags(dedupe_rides(rides)).where(usable).select(
        "passenger_id", "hour", minutes.alias("minutes"),
        *[grid_cell(degrees, cell_deg).alias(zone) for zone, degrees in ends.items()],
    ).groupBy("passenger_id", *LEVELS[0]).agg(
        F.count("*").alias("rides"), F.sum("minutes").alias("minutes"), F.count("minutes").alias("timed"))


def trip_flows(trips: DataFrame, min_riders: int = MIN_RIDERS) -> tuple[DataFrame, DataFrame]:
    """The groups to publish with their number of ``riders``, and the trips that are withheld.

    A column that a group merges is null. Trips without a rider's id count as rides, not as riders.
    """
    rows, left = [], trips
    for keys in LEVELS:
        groups, _ = saved(left.groupBy(*keys).agg(
            F.count_distinct("passenger_id").alias("riders"), F.sum("rides").alias("rides"),
            F.try_divide(F.sum("minutes"), F.sum("timed")).alias("avg_ride_time_min"),
        ).where(F.col("riders") >= min_riders), "trip-flows")
        merged = [F.lit(None).cast(trips.schema[name].dataType).alias(name) for name in LEVELS[0][len(keys):]]
        rows.append(groups.select(*keys, *merged, "rides", "avg_ride_time_min", "riders"))
        left = left.join(groups, list(keys), "left_anti")
    return rows[0].union(rows[1]).union(rows[2]), left


def _zone_sql(column: str) -> str:
    return f"CAST(floor(floor({column} * 1e6 + 0.5) / 1e4) AS BIGINT)"


TRIP_FLOWS_SQL = f"""WITH {PARSED_RIDES_SQL},
trips AS (
  SELECT DISTINCT ON (request_id) passenger_id, hour, {_zone_sql('pickup_latitude')} AS from_y,
    {_zone_sql('pickup_longitude')} AS from_x, {_zone_sql('destination_latitude')} AS to_y,
    {_zone_sql('destination_longitude')} AS to_x,
    CASE WHEN isnan(estimated_ride_time_min) THEN NULL ELSE estimated_ride_time_min::DOUBLE END AS minutes
  FROM timed_rides
  WHERE event_time >= TIMESTAMP '2000-01-01 00:00:00'
    AND NOT (pickup_latitude = 0 AND pickup_longitude = 0)
    AND NOT (destination_latitude = 0 AND destination_longitude = 0)
    AND NOT isnan(pickup_latitude + pickup_longitude + destination_latitude + destination_longitude)),
hourly AS (
  SELECT from_y, from_x, to_y, to_x, hour FROM trips GROUP BY ALL HAVING count(DISTINCT passenger_id) >= 10),
rest AS (SELECT * FROM trips ANTI JOIN hourly USING (from_y, from_x, to_y, to_x, hour)),
daily AS (SELECT from_y, from_x, to_y, to_x FROM rest GROUP BY ALL HAVING count(DISTINCT passenger_id) >= 10),
remaining AS (SELECT * FROM rest ANTI JOIN daily USING (from_y, from_x, to_y, to_x))
SELECT from_y, from_x, to_y, to_x, hour, count(*) AS rides, avg(minutes) AS avg_ride_time_min
FROM trips SEMI JOIN hourly USING (from_y, from_x, to_y, to_x, hour) GROUP BY ALL
UNION ALL
SELECT from_y, from_x, to_y, to_x, NULL, count(*), avg(minutes)
FROM rest SEMI JOIN daily USING (from_y, from_x, to_y, to_x) GROUP BY ALL
UNION ALL
SELECT from_y, from_x, NULL, NULL, NULL, count(*), avg(minutes)
FROM remaining GROUP BY from_y, from_x HAVING count(DISTINCT passenger_id) >= 10"""
