"""Web Mercator tile maths as Column expressions.

Tile ``(z, x, y)`` spans longitudes ``360 x / 2^z - 180`` to ``360 (x+1) / 2^z - 180``
and latitudes ``degrees(atan(sinh(pi (1 - 2 y / 2^z))))`` (north edge) to the
same at ``y + 1`` (south edge).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _n(z: Column) -> Column:
    return F.pow(F.lit(2.0), z.cast("double"))


def tile_west(z: Column, x: Column) -> Column:
    return F.lit(360.0) * x / _n(z) - F.lit(180.0)


def tile_lat(z: Column, y: Column) -> Column:
    """Latitude of the north edge of tile row ``y`` (south edge of row ``y - 1``)."""
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * y / _n(z)))))


def tile_bounds(z: Column, x: Column, y: Column) -> dict[str, Column]:
    return {"west": tile_west(z, x), "south": tile_lat(z, y + 1),
            "east": tile_west(z, x + 1), "north": tile_lat(z, y)}


def lon_to_tile_float(z: Column, lon: Column) -> Column:
    """Fractional tile column of a longitude."""
    return (lon + F.lit(180.0)) / F.lit(360.0) * _n(z)


def lat_to_tile_float(z: Column, lat: Column) -> Column:
    """Fractional tile row of a latitude: ``(1 - ln(tan + sec) / pi) / 2 * 2^z``."""
    r = F.radians(lat)
    return ((F.lit(1.0) - F.log(F.tan(r) + F.lit(1.0) / F.cos(r)) / F.lit(math.pi))
            / F.lit(2.0) * _n(z))


def pixel_x(z: Column, x: Column, lon: Column, extent: Column | int = 4096) -> Column:
    """Unrounded pixel column of a longitude within tile ``x``."""
    return (lon_to_tile_float(z, lon) - x) * extent


def pixel_y(z: Column, y: Column, lat: Column, extent: Column | int = 4096) -> Column:
    """Unrounded pixel row of a latitude within tile ``y``."""
    return (lat_to_tile_float(z, lat) - y) * extent


def pixel_to_lon(z: Column, x: Column, px: Column, extent: Column) -> Column:
    u = (x + px / extent) / _n(z)
    return F.lit(360.0) * u - F.lit(180.0)


def pixel_to_lat(z: Column, y: Column, py: Column, extent: Column) -> Column:
    v = (y + py / extent) / _n(z)
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - F.lit(2.0) * v))))


def round_half_up(c: Column) -> Column:
    """Nearest integer, halves up."""
    return F.floor(c + F.lit(0.5))


def tenths(c: Column) -> Column:
    """``round(c * 10)`` as an int, halves away from zero."""
    return F.round(c * F.lit(10.0), 0).cast("int")
