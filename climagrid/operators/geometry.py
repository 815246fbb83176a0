"""Cell geometry: keys and boxes of lattice cells, rings, and antimeridian splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.functions.keys import coordinate_hash, parse_ewkt, point_ewkt
from climagrid.schema import (GCM_HALF, MERCATOR_MAX_LAT, RCM_HALF_H, RCM_HALF_W, RCM_LAT0,
                              RCM_LON0, RCM_NX, RCM_NY)


def half_sizes(grid: Column) -> tuple[Column, Column]:
    """Half width and half height of a grid's cells; NULL for other grids."""
    hw = F.when(grid == "RCM", F.lit(RCM_HALF_W)).when(grid == "GCM", F.lit(GCM_HALF))
    hh = F.when(grid == "RCM", F.lit(RCM_HALF_H)).when(grid == "GCM", F.lit(GCM_HALF))
    return hw, hh


def cell_envelope(cells: DataFrame) -> DataFrame:
    """Box of centre +- half size and the closed ring NW, SW, SE, NE, NW."""
    hw, hh = half_sizes(F.col("grid"))
    boxed = cells.select(
        "coordinate_hash",
        (F.col("lon") - hw).alias("west"), (F.col("lat") - hh).alias("south"),
        (F.col("lon") + hw).alias("east"), (F.col("lat") + hh).alias("north"))
    return boxed.withColumn("ring", ring(F.col("west"), F.col("south"),
                                         F.col("east"), F.col("north")))


def ring(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Closed ring of a box as five [lon, lat] pairs: NW, SW, SE, NE, NW (NULL box -> NULL)."""
    pts = F.array(F.array(west, north), F.array(west, south), F.array(east, south),
                  F.array(east, north), F.array(west, north))
    return F.when(west.isNotNull() & south.isNotNull() & east.isNotNull() & north.isNotNull(),
                  pts)


def build_cells(centres: DataFrame) -> DataFrame:
    """Cells (key and box) from ``(grid, lon, lat)`` centres."""
    hw, hh = half_sizes(F.col("grid"))
    return centres.select(
        coordinate_hash(F.col("grid"), F.col("lon"), F.col("lat")).alias("coordinate_hash"),
        "grid", "lon", "lat",
        (F.col("lon") - hw).alias("west"), (F.col("lat") - hh).alias("south"),
        (F.col("lon") + hw).alias("east"), (F.col("lat") + hh).alias("north"))


def lattice_cells(spark, grid: str = "RCM") -> DataFrame:
    """Every cell of a lattice, generated from ``spark.range`` (no cross join)."""
    if grid == "RCM":
        nx, ny, lon0, lat0 = RCM_NX, RCM_NY, RCM_LON0, RCM_LAT0
        ids = spark.range(nx * ny)
        lon = (F.pmod(F.col("id"), F.lit(nx)) * 2 + int(round(lon0 * 10))).cast("double") / 10.0
        lat = ((F.col("id") / nx).cast("long") * 2 + int(round(lat0 * 10))).cast("double") / 10.0
    else:
        nx, ny = 240, 120
        ids = spark.range(nx * ny)
        lon = F.lit(-179.25) + F.pmod(F.col("id"), F.lit(nx)) * 1.5
        lat = F.lit(-89.25) + (F.col("id") / nx).cast("long") * 1.5
    return build_cells(ids.select(F.lit(grid).alias("grid"), lon.alias("lon"), lat.alias("lat")))


def point_ewkt_rows(cells: DataFrame) -> DataFrame:
    """Each cell centre as extended WKT, and the numbers parsed back."""
    ewkt = point_ewkt(F.col("grid"), F.col("lon"), F.col("lat"))
    with_text = cells.select("coordinate_hash", ewkt.alias("ewkt"))
    lon, lat = parse_ewkt(F.col("ewkt"))
    return with_text.select("coordinate_hash", "ewkt", lon.alias("lon_back"),
                            lat.alias("lat_back"))


def split_antimeridian(cells: DataFrame, clamp_lat: float = 90.0,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per box part: boxes crossing +-180 become two, latitude clamped.

    ``part`` numbers the pieces from 0: for east > 180, [west, 180] then
    [-180, east - 360]; for west < -180, [west + 360, 180] then [-180, east].
    Area is kept.  Columns named in ``keep`` are carried along.
    """
    w, e = F.col("west"), F.col("east")
    s = F.greatest(F.col("south"), F.lit(-clamp_lat))
    n = F.least(F.col("north"), F.lit(clamp_lat))
    one = F.array(F.struct(F.lit(0).alias("part"), w.alias("w"), e.alias("e")))
    east_cross = F.array(F.struct(F.lit(0).alias("part"), w.alias("w"), F.lit(180.0).alias("e")),
                         F.struct(F.lit(1).alias("part"), F.lit(-180.0).alias("w"),
                                  (e - 360.0).alias("e")))
    west_cross = F.array(F.struct(F.lit(0).alias("part"), (w + 360.0).alias("w"),
                                  F.lit(180.0).alias("e")),
                         F.struct(F.lit(1).alias("part"), F.lit(-180.0).alias("w"), e.alias("e")))
    parts = F.when(e > 180.0, east_cross).when(w < -180.0, west_cross).otherwise(one)
    return (cells.select("coordinate_hash", *keep, s.alias("south"), n.alias("north"),
                         F.inline(parts))
            .select("coordinate_hash", *keep, "part", F.col("w").alias("west"), "south",
                    F.col("e").alias("east"), "north"))


def mercator_boxes(cells: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split boxes clipped to the Web Mercator latitude range; boxes wholly beyond drop."""
    parts = split_antimeridian(cells, keep=keep)
    s = F.greatest(F.col("south"), F.lit(-MERCATOR_MAX_LAT))
    n = F.least(F.col("north"), F.lit(MERCATOR_MAX_LAT))
    return (parts.withColumn("south", s).withColumn("north", n)
            .where(F.col("south") < F.col("north")))
