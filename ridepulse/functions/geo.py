"""Distances on the Earth ellipsoid and grid cells, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS-84 semi-major axis in km and first eccentricity squared.
WGS84_A_KM = 6378.137
WGS84_E2 = 0.00669437999014


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ellipsoid_km(lat1, lon1, lat2, lon2, functions=F):
    """Distance in km between two points from the ellipsoid's local radii at their mean latitude.

    With m the mean latitude and w = 1 - e2 * sin(m)^2, the meridian radius is
    a * (1 - e2) / w^1.5 and the prime-vertical radius a / sqrt(w). The formula is accurate to
    well under a metre for city trips and symmetric in the two points.

    With numpy as ``functions``, the coordinates and the result are arrays.
    """
    la1, lo1, la2, lo2 = (_col(c) for c in (lat1, lon1, lat2, lon2))
    m = functions.radians((la1 + la2) / 2.0)
    dlat = functions.radians(la2 - la1)
    dlon = functions.radians(lo2 - lo1)
    w = 1.0 - WGS84_E2 * functions.sin(m) ** 2
    north = WGS84_A_KM * (1 - WGS84_E2) / w ** 1.5 * dlat
    east = WGS84_A_KM / functions.sqrt(w) * functions.cos(m) * dlon
    return functions.sqrt(north * north + east * east)


def grid_cell(degrees: Column | str, cell_deg: float = 0.01) -> Column:
    """Grid index of a coordinate: floor(micro / c) with micro = floor(d * 1e6 + 0.5).

    Working in whole micro-degrees keeps points on a cell edge in the right cell, and
    ``floor`` (not a cast) rounds negative longitudes down.
    """
    cell_micro = int(round(cell_deg * 1e6))
    if cell_micro <= 0:
        raise ValueError("cell_deg must be at least one micro-degree")
    micro = F.floor(_col(degrees) * F.lit(1e6) + F.lit(0.5))
    return F.floor(micro / F.lit(cell_micro)).cast("bigint")
