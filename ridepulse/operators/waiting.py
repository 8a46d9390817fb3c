"""Waiting points for idle drivers: centres of the pickups around them.

The points are moved to the mean of their pickups again and again until that hardly moves them
(Lloyd's algorithm). Most turns run on the means of small cells, of which there are as many as the
area has, however many rides there were. The last turns run on all pickups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.geo import ellipsoid_km, grid_cell
from ridepulse.operators.rides import dedupe_rides
from ridepulse.session import work_dir

SETTLED_KM = 0.045
CELL_DEG = 0.001

Point = tuple[float, float]


def _nearest(points: list[Point]) -> Column:
    """The nearest of the points as a struct of km and its number; the lower number wins a tie."""
    listed = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))
                       for i, (lat, lon) in enumerate(points)])
    return F.array_min(F.transform(listed, lambda p: F.struct(
        ellipsoid_km("latitude", "longitude", p["lat"], p["lon"]).alias("km"), p["i"].alias("i"))))


def _turn(places: DataFrame, points: list[Point]) -> tuple[list, Point]:
    """For each point that has pickups: its number, their mean place, mean distance to it, how many
    they are, and how far their mean is from it. Also the pickup farthest from its point."""
    given = places.withColumn("near", _nearest(points)).groupBy(F.col("near.i").alias("i")).agg(
        (F.sum(F.col("latitude") * F.col("n")) / F.sum("n")).alias("latitude"),
        (F.sum(F.col("longitude") * F.col("n")) / F.sum("n")).alias("longitude"),
        (F.sum(F.col("near.km") * F.col("n")) / F.sum("n")).alias("mean_km"), F.sum("n").alias("pickups"),
        F.max(F.struct("near.km", "latitude", "longitude")).alias("farthest"))
    at = F.array(*[F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon")) for lat, lon in points])[F.col("i")]
    rows = given.withColumn("moved_km", ellipsoid_km("latitude", "longitude", at["lat"], at["lon"])).collect()
    farthest = max(row.farthest for row in rows)
    return rows, (farthest.latitude, farthest.longitude)


def _settle(places: DataFrame, points: list[Point]) -> tuple[list[Point], list]:
    """Move the points until each is at the mean of its own pickups; one without any goes to the
    pickup that is farthest from its point."""
    while True:
        rows, farthest = _turn(places, points)
        if len(rows) == len(points) and all(row.moved_km <= SETTLED_KM for row in rows):
            return points, rows
        moved = {row.i: (row.latitude, row.longitude) for row in rows}
        unused = [i for i in range(len(points)) if i not in moved]
        points = [moved.get(i, points[i]) for i in range(len(points))]
        if unused:
            points[unused[0]] = farthest


def waiting_points(rides: DataFrame, k: int = 20) -> DataFrame:
    """point_id, latitude, longitude, pickups (those nearest to the point) and their mean_km to it.

    ``k`` points, or one for each different pickup place if there are fewer. Each request counts
    once, whatever its time. Pickups at latitude and longitude 0 or with NaN are left out; without any
    there are no points.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    spark = rides.sparkSession
    out = work_dir(spark, "waiting_points")
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    dedupe_rides(rides.select("request_id", "pickup_latitude", "pickup_longitude")).where(
        ~((lat == 0) & (lon == 0)) & ~F.isnan(lat) & ~F.isnan(lon)).groupBy(
        lat.alias("latitude"), lon.alias("longitude")).agg(F.count("*").alias("n")).write.parquet(f"{out}/places")
    places = spark.read.parquet(f"{out}/places")
    places.groupBy(grid_cell("latitude", CELL_DEG), grid_cell("longitude", CELL_DEG)).agg(
        (F.sum(F.col("latitude") * F.col("n")) / F.sum("n")).alias("latitude"),
        (F.sum(F.col("longitude") * F.col("n")) / F.sum("n")).alias("longitude"), F.sum("n").alias("n")).select(
        "latitude", "longitude", "n").write.parquet(f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")

    schema = "point_id int, latitude double, longitude double, pickups bigint, mean_km double"
    # Hashes choose pickup places evenly and always the same ones.
    points = [tuple(row) for row in places.orderBy(F.xxhash64("latitude", "longitude"), "latitude", "longitude")
              .select("latitude", "longitude").limit(k).collect()]
    if not points:
        return spark.createDataFrame([], schema)
    if len(points) == k and cells.count() > k:
        points, _ = _settle(cells, points)
    points, rows = _settle(places, points)
    return spark.createDataFrame([(row.i + 1, *points[row.i], row.pickups, row.mean_km) for row in rows], schema)
