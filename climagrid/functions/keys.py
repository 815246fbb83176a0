"""Cell keys: coordinate text, extended WKT and the MD5 cell hash.

A cell is keyed by the MD5 of ``{grid}SRID=4326;POINT({lon} {lat})``.  Regional
(RCM) numbers are printed like C's ``%.4g`` (four significant digits, trailing
zeros and a bare point dropped); global (GCM) numbers with exactly two
decimals.  Negative zero prints as zero so keys never split on the sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climagrid.schema import RCM_LAT0, RCM_LON0, RCM_NX, RCM_NY


def normalize_zero(c: Column) -> Column:
    """-0.0 becomes 0.0; every other value, NaN included, is unchanged."""
    return c + F.lit(0.0)


def format_g4(c: Column) -> Column:
    """Text of a double as C's ``%.4g`` prints it.

    Java's ``%.4g`` chooses fixed or scientific form by the same rule as C but
    keeps trailing zeros, so those are stripped from the mantissa.  Values on
    the grid lattices never sit on a fifth-digit tie, where Java rounds half up
    from the shortest decimal form and C from the exact binary value.
    """
    x = normalize_zero(c)
    text = F.format_string("%.4g", x)
    text = F.regexp_replace(text, r"(\.\d*?)0+(e|$)", "$1$2")
    general = F.regexp_replace(text, r"\.(e|$)", "$1")
    # Fast path, exact on the lattices: a value within half a unit of its
    # fourth significant digit of a non-zero tenth t (|t| < 1000) prints as t.
    # The text of t is built from its whole number of tenths with integer
    # arithmetic, which keeps the common case free of decimal conversions.
    w = F.rint(x * F.lit(10.0))
    t = w / F.lit(10.0)
    near = ((w != 0.0) & (F.abs(w) < 10000.0)
            & (F.abs(x - t) < F.lit(5e-5) * F.greatest(F.abs(t), F.lit(1.0))))
    a = F.abs(w.cast("long"))
    tenth = F.concat(F.when(w < 0.0, F.lit("-")).otherwise(F.lit("")),
                     (a / 10).cast("long").cast("string"),
                     F.when(a % 10 != 0, F.concat(F.lit("."), (a % 10).cast("string")))
                     .otherwise(F.lit("")))
    return F.when(x == 0.0, F.lit("0")).when(near, tenth).otherwise(general)


def format_2f(c: Column) -> Column:
    """Text of a double with exactly two decimals; -0 prints as 0.00."""
    return F.format_string("%.2f", normalize_zero(c))


def format_coordinate(grid: Column, c: Column) -> Column:
    """Coordinate text for a grid: ``%.4g`` for RCM, two decimals for GCM."""
    return (F.when(grid == "RCM", format_g4(c))
            .when(grid == "GCM", format_2f(c))
            .otherwise(F.raise_error(F.concat(F.lit("unknown grid: "),
                                              F.coalesce(grid, F.lit("NULL"))))))


def point_ewkt_for(fmt, lon: Column, lat: Column) -> Column:
    return F.concat(F.lit("SRID=4326;POINT("), fmt(lon), F.lit(" "), fmt(lat), F.lit(")"))


def point_ewkt(grid: Column, lon: Column, lat: Column) -> Column:
    """``SRID=4326;POINT(lon lat)`` with the grid's number format."""
    return F.concat(F.lit("SRID=4326;POINT("), format_coordinate(grid, lon), F.lit(" "),
                    format_coordinate(grid, lat), F.lit(")"))


def coordinate_hash(grid: Column, lon: Column, lat: Column) -> Column:
    """MD5 hex key of a cell; an unknown grid fails the query."""
    return F.md5(F.concat(grid, point_ewkt(grid, lon, lat)))


def rcm_hash(lon: Column, lat: Column) -> Column:
    """Key of a regional cell (grid known statically, no per-row grid test)."""
    return F.md5(F.concat(F.lit("RCM"), point_ewkt_for(format_g4, lon, lat)))


def gcm_hash(lon: Column, lat: Column) -> Column:
    """Key of a global cell."""
    return F.md5(F.concat(F.lit("GCM"), point_ewkt_for(format_2f, lon, lat)))


def parse_ewkt(ewkt: Column) -> tuple[Column, Column]:
    """Longitude and latitude read back from ``SRID=...;POINT(lon lat)``."""
    pattern = r"POINT\(\s*(\S+)\s+(\S+)\s*\)"
    lon = F.regexp_extract(ewkt, pattern, 1).try_cast("double")
    lat = F.regexp_extract(ewkt, pattern, 2).try_cast("double")
    return lon, lat


def snap_rcm(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Centre of the regional cell containing a point, or NULLs.

    Column index ``floor((lon + 179.8) / 0.2 + 0.5) mod 1800`` wraps longitude;
    row index ``floor((lat + 90) / 0.2 + 0.5)``.  NULL or NaN input and
    latitudes beyond the poles give no cell.  Centres are built from the
    integer index as exact tenths, so they print like the lattice values.
    """
    ok = (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
          & (F.abs(lat) <= 90.0))
    i = F.pmod(F.floor((lon - F.lit(RCM_LON0)) / F.lit(0.2) + F.lit(0.5)), F.lit(RCM_NX))
    j = F.floor((lat - F.lit(RCM_LAT0)) / F.lit(0.2) + F.lit(0.5))
    lon_c = (i * 2 + F.lit(int(round(RCM_LON0 * 10)))).cast("double") / F.lit(10.0)
    lat_c = (j * 2 + F.lit(int(round(RCM_LAT0 * 10)))).cast("double") / F.lit(10.0)
    ok = ok & (j >= 0) & (j < RCM_NY)
    return F.when(ok, lon_c), F.when(ok, lat_c)
