"""Geographic operators: trip distances, the fleet centroid and grid-cell densities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.core import no_nan
from ridepulse.functions.geo import ellipsoid_km, grid_cell

DEFAULT_CENTER = (40.42, -3.70)  # map centre used when there are no driver reports

# DuckDB form of the ellipsoid distance, for the SQL cross-checks.
ELLIPSOID_KM_SQL = """sqrt(pow(6378.137 * (1 - 0.00669437999014)
      / pow(1 - 0.00669437999014 * pow(sin(radians(({la1} + {la2}) / 2)), 2), 1.5)
      * radians({la2} - {la1}), 2)
  + pow(6378.137 / sqrt(1 - 0.00669437999014 * pow(sin(radians(({la1} + {la2}) / 2)), 2))
      * cos(radians(({la1} + {la2}) / 2)) * radians({lo2} - {lo1}), 2))"""


def trip_distances(rides: DataFrame) -> DataFrame:
    """request_id and the unrounded pickup-to-destination distance on the ellipsoid."""
    return rides.select(
        "request_id",
        ellipsoid_km("pickup_latitude", "pickup_longitude", "destination_latitude",
                     "destination_longitude").alias("trip_km"),
    )


TRIP_DISTANCES_SQL = "SELECT request_id, " + ELLIPSOID_KM_SQL.format(
    la1="pickup_latitude", lo1="pickup_longitude", la2="destination_latitude", lo2="destination_longitude"
) + " AS trip_km FROM rides"


def fleet_centroid(updates: DataFrame) -> DataFrame:
    """Mean position of all driver reports; the default map centre on empty input."""
    return updates.agg(
        F.coalesce(F.avg("latitude"), F.lit(DEFAULT_CENTER[0])).alias("center_latitude"),
        F.coalesce(F.avg("longitude"), F.lit(DEFAULT_CENTER[1])).alias("center_longitude"),
    )


FLEET_CENTROID_SQL = """SELECT coalesce(avg(latitude), 40.42) AS center_latitude,
  coalesce(avg(longitude), -3.70) AS center_longitude FROM driver_updates"""


def _cells(df: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    return df.select(
        grid_cell(lat, cell_deg).alias("cell_y"), grid_cell(lon, cell_deg).alias("cell_x"), "*"
    ).where(F.col("cell_y").isNotNull() & F.col("cell_x").isNotNull())


def coverage_grid(updates: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Driver position reports per grid cell (repeats count)."""
    return (
        _cells(updates.select("latitude", "longitude"), "latitude", "longitude", cell_deg)
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("positions"))
    )


def _cell_sql(col: str, micro: int = 10000) -> str:
    return f"CAST(floor(floor({col} * 1e6 + 0.5) / {micro}) AS BIGINT)"


COVERAGE_GRID_SQL = f"""SELECT {_cell_sql('latitude')} AS cell_y, {_cell_sql('longitude')} AS cell_x,
  count(*) AS positions FROM driver_updates GROUP BY ALL"""


def surge_grid(rides: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Rides and mean surge per grid cell of the pickup point."""
    return (
        _cells(rides.select("pickup_latitude", "pickup_longitude", "surge_multiplier"),
               "pickup_latitude", "pickup_longitude", cell_deg)
        .groupBy("cell_y", "cell_x")
        .agg(F.count(F.lit(1)).alias("rides"), F.avg(no_nan("surge_multiplier")).alias("avg_surge"))
    )


SURGE_GRID_SQL = f"""SELECT {_cell_sql('pickup_latitude')} AS cell_y, {_cell_sql('pickup_longitude')} AS cell_x,
  count(*) AS rides,
  avg(CASE WHEN (CAST(surge_multiplier AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE surge_multiplier::DOUBLE END) AS avg_surge
FROM rides GROUP BY ALL"""


def cell_demand_supply(rides: DataFrame, updates: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Pickups against driver position reports per grid cell; a missing side counts 0.

    Both inputs are tagged and unioned into one aggregation, so each is pre-combined per task
    and the pair costs one shuffle instead of two aggregations and a full outer join.
    """
    pickups = _cells(rides.select("pickup_latitude", "pickup_longitude"),
                     "pickup_latitude", "pickup_longitude", cell_deg).select(
        "cell_y", "cell_x", F.lit(1).alias("is_pickup"), F.lit(0).alias("is_position"))
    positions = _cells(updates.select("latitude", "longitude"), "latitude", "longitude", cell_deg).select(
        "cell_y", "cell_x", F.lit(0).alias("is_pickup"), F.lit(1).alias("is_position"))
    return pickups.unionByName(positions).groupBy("cell_y", "cell_x").agg(
        F.sum("is_pickup").cast("bigint").alias("pickups"),
        F.sum("is_position").cast("bigint").alias("positions"),
    )


CELL_DEMAND_SUPPLY_SQL = f"""WITH p AS (SELECT {_cell_sql('pickup_latitude')} AS cell_y,
      {_cell_sql('pickup_longitude')} AS cell_x, count(*) AS n FROM rides GROUP BY ALL),
  d AS (SELECT {_cell_sql('latitude')} AS cell_y, {_cell_sql('longitude')} AS cell_x, count(*) AS n
        FROM driver_updates GROUP BY ALL)
SELECT coalesce(p.cell_y, d.cell_y) AS cell_y, coalesce(p.cell_x, d.cell_x) AS cell_x,
  coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS positions
FROM p FULL OUTER JOIN d ON p.cell_y = d.cell_y AND p.cell_x = d.cell_x"""
