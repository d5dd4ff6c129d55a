"""Geodesy on (latitude, longitude) columns in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timecols import col_

#: Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6_371_008.8

#: Grid cells are 0.01 degree on each side.
CELLS_PER_DEGREE = 100


def is_finite(c: str | Column) -> Column:
    """True when the value is a number: not null, not NaN, not infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_position(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    return is_finite(lat) & is_finite(lon)


def in_range_position(lat: str | Column = "latitude", lon: str | Column = "longitude") -> Column:
    """Finite, |latitude| <= 90 and |longitude| <= 180."""
    return finite_position(lat, lon) & (F.abs(col_(lat)) <= 90) & (F.abs(col_(lon)) <= 180)


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres: 2R asin(sqrt(sin²(Δφ/2) + cos φ1 cos φ2 sin²(Δλ/2)))."""
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dp = p2 - p1
    dl = F.radians(col_(lon2)) - F.radians(col_(lon1))
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(h))


def rounded_metres(distance: Column) -> Column:
    """Whole metres, half up."""
    return F.floor(distance + F.lit(0.5)).cast("long")


def grid_cell(c: str | Column, per_degree: int = CELLS_PER_DEGREE) -> Column:
    """Index of the cell holding a coordinate: floor(value * per_degree) in double arithmetic."""
    return F.floor(col_(c) * F.lit(float(per_degree))).cast("long")
