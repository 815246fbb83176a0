"""Reconciling published tiles with the source CSV files they were built from.

Two checks, both one job over all tiles:

* checksums: per tile and latitude, the mean of the five non-baseline mids on
  the source side and on the tile side must agree;
* points: every source point is looked up in the tile feature containing it
  and compared attribute by attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions import text as tx
from climagrid.functions import tiles as tm
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.operators.tiling import TILE, tileset_dataset_id
from climagrid.schema import CHANGE_STEMS, SCENARIO_STEMS, WIDE_COLUMNS

POINT = ["file_key", "line_no"]
CHANGE_MIDS = [f"data_{s}_mid" for s in CHANGE_STEMS]
# Pixel buckets used to turn point-in-box lookups into equi-joins.
PIXEL_BUCKET = 256
# Part of a tile's width within which a point counts as lying on its edge.
EDGE = 1e-6


def file_headers(fields: DataFrame, is_coords: Column) -> DataFrame:
    """Whether each file has the one-column coordinate layout, by its header line.

    One row per file, stored once and broadcast after a size check, so data
    lines are not shuffled by file.
    """
    headers = fields.where(F.col("line_no") == 0).select("file_key", is_coords.alias("is_coords"))
    return bounded_broadcast(materialized(headers))


def source_fields(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Data lines split into fields, with file layout, dataset unit and mid variable.

    Headers are one row per file; the catalog one row per dataset (broadcast
    after a size check).
    """
    fields = lines.select(*POINT, "line", tx.split_fields(F.col("line")).alias("fields"))
    headers = file_headers(fields, tx.unquote(F.get(F.col("fields"), 0)) == "coords")
    cat = bounded_broadcast(catalog.select(
        F.col("id").alias("dataset_id"), "unit",
        F.get(F.filter("variables", lambda v: v["role"] == "mid_value"), 0)["name"]
        .alias("mid_name")))
    data = (fields.where(F.col("line_no") > 0)
            .join(headers, "file_key", "left")
            .withColumn("dataset_id",
                        F.regexp_extract("file_key", r"^validation/([0-9]+)/", 1).try_cast("int"))
            .join(cat, "dataset_id", "left"))
    return data.withColumn("is_coords", F.coalesce(F.col("is_coords"), F.lit(False)))


def coordinates(fields: Column, is_coords: Column) -> tuple[Column, Column]:
    clon, clat = tx.coords_pair(F.get(fields, 0))
    lon = F.when(is_coords, clon).otherwise(tx.parse_number(F.get(fields, 0)))
    lat = F.when(is_coords, clat).otherwise(tx.parse_number(F.get(fields, 1)))
    return lon, lat


def parse_coordinates(lines: DataFrame) -> DataFrame:
    """Longitude and latitude of every data line, in either layout."""
    fields = lines.select(*POINT, tx.split_fields(F.col("line")).alias("fields"))
    headers = file_headers(fields, tx.unquote(F.get(F.col("fields"), 0)).startswith("coords"))
    data = fields.where(F.col("line_no") > 0).join(headers, "file_key", "left")
    lon, lat = coordinates(F.col("fields"), F.coalesce(F.col("is_coords"), F.lit(False)))
    return data.select(*POINT, lon.alias("lon"), lat.alias("lat"))


def source_csv_scan(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed rows of coordinates and 18 normalised values per data line.

    Eight-field lines hold six mids (the baseline one unmapped); otherwise each
    scenario has four values, low at 3 + 4s, high at 5 + 4s, and the mid at
    2 + 4s or 4 + 4s by the dataset's mid variable (mean or perc50).
    """
    data = source_fields(lines, catalog)
    f = F.col("fields")
    unit = F.col("unit")
    lon, lat = coordinates(f, F.col("is_coords"))
    eight = F.size(f) == 8

    def val(pos: Column | int) -> Column:
        return tx.normalize_source_value(F.get(f, pos), unit)

    cols = []
    for s, stem in enumerate(SCENARIO_STEMS):
        mid_pos = (F.when(F.col("mid_name") == "mean", F.lit(2 + 4 * s))
                   .when(F.col("mid_name") == "perc50", F.lit(4 + 4 * s)))
        low = F.when(~eight, val(3 + 4 * s))
        high = F.when(~eight, val(5 + 4 * s))
        mid = F.when(eight, val(2 + s) if s > 0 else F.lit(None).cast("double")) \
            .otherwise(F.when(mid_pos.isNotNull(), val(mid_pos)))
        cols += [low.alias(f"data_{stem}_low"), mid.alias(f"data_{stem}_mid"),
                 high.alias(f"data_{stem}_high")]
    return data.select(*POINT, "dataset_id", lon.alias("lon"), lat.alias("lat"), *cols)


def mean_median_scan(lines: DataFrame, catalog: DataFrame, mid: str = "mean") -> DataFrame:
    """Typed mids of source files that hold only a mean and a median per warming level.

    Two coordinate fields, then a mean and a median for each of the six levels;
    ``mid`` says which of the two the tiles were built from.  The baseline isn't
    read, and what can't be read is NULL.  Callers ask for this layout: its
    lines can't be told from those of the other layouts.
    """
    first = {"mean": 2, "median": 3}[mid]
    data = source_fields(lines, catalog)
    lon, lat = coordinates(F.col("fields"), F.col("is_coords"))
    mids = [tx.normalize_source_value(F.get("fields", F.lit(first + 2 * s)), F.col("unit")).alias(c)
            for s, c in enumerate(CHANGE_MIDS, start=1)]
    return data.select(*POINT, "dataset_id", lon.alias("lon"), lat.alias("lat"), *mids)


def source_values(lines: DataFrame, catalog: DataFrame, v1: bool = False) -> DataFrame:
    """One row per value field (positions 2 and up) with its normalised value."""
    data = source_fields(lines, catalog)
    exploded = data.select(*POINT, "unit", F.posexplode("fields").alias("position", "text"))
    exploded = exploded.where(F.col("position") >= 2)
    norm = tx.normalize_source_value_v1 if v1 else tx.normalize_source_value
    return exploded.select(*POINT, F.col("position").cast("int"), "unit", "text",
                           norm(F.col("text"), F.col("unit")).alias("value"))


def distinct_tiles(feats: DataFrame) -> DataFrame:
    t = feats.select(*TILE).distinct()
    return t.withColumn("dataset_id", tileset_dataset_id(F.col("tileset")))


def bbox_filter(points: DataFrame, feats: DataFrame) -> DataFrame:
    """Every (tile, point) with the point inside the tile's bounds, edges included.

    Each point is offered the tile its coordinates fall in, and the neighbour
    when it lies on an edge, at each zoom that the dataset's tiles use.  Those
    candidates are equi-joined to the tiles present; the exact inclusive test
    then runs on the tile bounds in degrees.  The distinct tiles are stored
    once and broadcast after a size check, so points are not shuffled.
    """
    tiles = materialized(distinct_tiles(feats))
    zooms = bounded_broadcast(tiles.select("dataset_id", "z").distinct())
    pts = points.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    z = F.col("z")

    def touched(place: Column) -> Column:
        return F.explode(F.sequence(F.floor(place - EDGE).cast("int"), F.floor(place + EDGE).cast("int")))

    cand = (pts.join(zooms, "dataset_id")
            .withColumn("x", touched(tm.lon_to_tile_float(z, F.col("lon"))))
            .withColumn("y", touched(tm.lat_to_tile_float(z, F.col("lat")))))
    joined = cand.join(bounded_broadcast(tiles), ["dataset_id", "z", "x", "y"])
    b = tm.tile_bounds(z, F.col("x"), F.col("y"))
    inside = ((b["west"] <= F.col("lon")) & (F.col("lon") <= b["east"])
              & (b["south"] <= F.col("lat")) & (F.col("lat") <= b["north"]))
    return joined.where(inside)


def coverage_semi_join(positioned: DataFrame, in_tiles: DataFrame) -> DataFrame:
    """Tile features whose tenths position matches a source point of the same tile."""
    keys = in_tiles.select(*TILE, tm.tenths(F.col("lon")).alias("lon_tenths"),
                           tm.tenths(F.col("lat")).alias("lat_tenths"))
    return positioned.join(keys, TILE + ["lon_tenths", "lat_tenths"], "left_semi")


def _side_stats(rows: DataFrame, side: str) -> DataFrame:
    """n and exact sums/counts of the five non-baseline mids per tile and latitude."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in CHANGE_MIDS:
        ok = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        aggs.append(F.sum(F.when(ok, F.col(c).cast("decimal(28,6)"))).alias(f"sum_{c}"))
        aggs.append(F.count(F.when(ok, F.lit(1))).alias(f"cnt_{c}"))
    return rows.groupBy(*TILE, "lat_tenths").agg(*aggs).withColumn("side", F.lit(side))


def zonal_sides(in_tiles: DataFrame, scanned: DataFrame, kept_feats: DataFrame) -> DataFrame:
    """Latitude statistics of the source points and of the matched tile features."""
    src = (in_tiles.join(scanned.select(*POINT, *CHANGE_MIDS), POINT)
           .withColumn("lat_tenths", tm.tenths(F.col("lat"))))
    return _side_stats(src, "source").unionByName(_side_stats(kept_feats, "tile"))


def zonal_mean(sides: DataFrame) -> DataFrame:
    """Per side, tile and latitude: n and the plain mean of each non-baseline mid."""
    means = []
    for stem, c in zip(CHANGE_STEMS, CHANGE_MIDS):
        mean = F.col(f"sum_{c}").cast("double") / F.col(f"cnt_{c}")
        means.append(F.when(F.col(f"cnt_{c}") > 0, mean).alias(f"mean_{stem}"))
    return sides.select("side", *TILE, "lat_tenths", "n", *means)


def compare_zonal_means(sides: DataFrame, compat: bool = False) -> DataFrame:
    """Full outer comparison of the two sides per tile and latitude.

    Means are compared exactly by cross-multiplying decimal sums and counts.
    ``compat`` reproduces the older check: an inner join (latitudes missing on
    one side are not reported) comparing floating-point means, row counts
    ignored.
    """
    key = TILE + ["lat_tenths"]

    def side(name: str, tag: str) -> DataFrame:
        s = sides.where(F.col("side") == name).drop("side")
        return s.select(*key, *[F.col(c).alias(f"{tag}_{c}") for c in s.columns if c not in key])

    if compat:
        j = side("source", "s").join(side("tile", "t"), key, "inner")
        same = F.lit(True)
        for c in CHANGE_MIDS:
            mean_s = F.col(f"s_sum_{c}").cast("double") / F.col(f"s_cnt_{c}")
            mean_t = F.col(f"t_sum_{c}").cast("double") / F.col(f"t_cnt_{c}")
            same = same & mean_s.eqNullSafe(mean_t)
        return j.select(*key, F.when(same, "ok").otherwise("mismatch").alias("status"))

    j = side("source", "s").join(side("tile", "t"), key, "full_outer")
    same = F.col("s_n") == F.col("t_n")
    for c in CHANGE_MIDS:
        ss, sc_ = F.col(f"s_sum_{c}"), F.col(f"s_cnt_{c}")
        ts, tc = F.col(f"t_sum_{c}"), F.col(f"t_cnt_{c}")
        both_empty = (sc_ == 0) & (tc == 0)
        equal = (sc_ > 0) & (tc > 0) & ((ss * tc) == (ts * sc_))
        same = same & (both_empty | equal)
    status = (F.when(F.col("t_n").isNull(), "missing_in_tile")
              .when(F.col("s_n").isNull(), "missing_in_source")
              .when(F.coalesce(same, F.lit(False)), "ok")
              .otherwise("mismatch"))
    return j.select(*key, status.alias("status"))


def validate_checksums(compared: DataFrame) -> DataFrame:
    """Per tile: latitudes compared, latitudes passing, and the failing ones in order."""
    return compared.groupBy(*TILE).agg(
        F.count(F.lit(1)).alias("compared"),
        F.count_if(F.col("status") == "ok").alias("valid"),
        F.sort_array(F.collect_list(F.when(F.col("status") != "ok", F.col("lat_tenths"))))
        .alias("failed"))


def latitude_coverage(in_tiles: DataFrame) -> DataFrame:
    """Per tile and latitude, the ascending tenths longitudes of its source points.

    Repeated points are counted per longitude before the shuffle, so only
    distinct longitudes (at most one per lattice column) move; the list with
    its repeats is rebuilt from the counts in the final expression.
    """
    pts = in_tiles.select(*TILE, tm.tenths(F.col("lat")).alias("lat_tenths"),
                          tm.tenths(F.col("lon")).alias("lon_tenths"))
    counted = pts.groupBy(*TILE, "lat_tenths", "lon_tenths").agg(F.count(F.lit(1)).alias("_c"))
    runs = F.sort_array(F.collect_list(F.struct("lon_tenths", "_c")))
    lons = F.flatten(F.transform(runs, lambda r: F.array_repeat(r["lon_tenths"],
                                                                r["_c"].cast("int"))))
    return counted.groupBy(*TILE, "lat_tenths").agg(lons.alias("lons"))


def _feature_buckets(feats: DataFrame, size: int) -> DataFrame:
    bx = F.sequence(F.floor(F.col("x0") / size).cast("int"), F.floor(F.col("x1") / size).cast("int"))
    by = F.sequence(F.floor(F.col("y0") / size).cast("int"), F.floor(F.col("y1") / size).cast("int"))
    return feats.withColumn("_bx", F.explode(bx)).withColumn("_by", F.explode(by))


def point_features(in_tiles: DataFrame, feats: DataFrame, zoom: int = 5,
                   limit: int = 5, bucket: int = PIXEL_BUCKET) -> DataFrame:
    """Distinct containing features per (point, tile), at most ``limit``, with attributes.

    Features are spread over pixel buckets of their tile and each point looks
    only into its own bucket: an equi-join plus an inclusive containment
    test, never all pairs of a tile.
    """
    pts = in_tiles.where(F.col("z") == zoom)
    z, x, y = F.col("z"), F.col("x"), F.col("y")
    pts = (pts.withColumn("_px", tm.pixel_x(z, x, F.col("lon")))
           .withColumn("_py", tm.pixel_y(z, y, F.col("lat")))
           .withColumn("_bx", F.floor(F.col("_px") / bucket).cast("int"))
           .withColumn("_by", F.floor(F.col("_py") / bucket).cast("int"))
           .select(*TILE, *POINT, "_px", "_py", "_bx", "_by"))
    fb = _feature_buckets(feats.where(F.col("z") == zoom), bucket)
    hit = (pts.join(fb, TILE + ["_bx", "_by"])
           .where((F.col("x0") <= F.col("_px")) & (F.col("_px") <= F.col("x1"))
                  & (F.col("y0") <= F.col("_py")) & (F.col("_py") <= F.col("y1"))))
    box = ["layer", "x0", "y0", "x1", "y1"]
    w = Window.partitionBy(*TILE, *POINT, *box).orderBy(*[F.col(c).asc_nulls_last()
                                                         for c in WIDE_COLUMNS])
    distinct_box = hit.withColumn("_d", F.row_number().over(w)).where(F.col("_d") == 1)
    w2 = Window.partitionBy(*TILE, *POINT).orderBy(*box)
    return (distinct_box.withColumn("_rank", F.row_number().over(w2))
            .where(F.col("_rank") <= limit).drop("_d", "_px", "_py", "_bx", "_by"))


def point_in_cell(in_tiles: DataFrame, feats: DataFrame) -> DataFrame:
    return point_features(in_tiles, feats).select(*POINT, "tileset", "layer",
                                                  "x0", "y0", "x1", "y1")


def validate_points(in_tiles: DataFrame, feats: DataFrame, scanned: DataFrame,
                    zoom: int = 5) -> DataFrame:
    """Status of every source point against the first feature covering it.

    'missing' without a feature; 'mismatch' when an attribute the source maps
    differs (NaN or NULL never matches); else 'ok'.
    """
    pts = in_tiles.where(F.col("z") == zoom).select(*POINT, "tileset").distinct()
    found = point_features(in_tiles, feats, zoom)
    w = Window.partitionBy(*POINT, "tileset").orderBy("layer", "x0", "y0", "x1", "y1", "x", "y")
    first = (found.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1)
             .select(*POINT, "tileset", F.lit(True).alias("_found"),
                     *[F.col(c).alias(f"t_{c}") for c in WIDE_COLUMNS]))
    src = scanned.select(*POINT, *[F.col(c).alias(f"s_{c}") for c in WIDE_COLUMNS])
    j = pts.join(first, POINT + ["tileset"], "left").join(src, POINT, "left")
    names = []
    for c in WIDE_COLUMNS:
        s, t = F.col(f"s_{c}"), F.col(f"t_{c}")
        differs = s.isNotNull() & ~F.coalesce(t.isNotNull() & ~F.isnan(t) & (s == t), F.lit(False))
        names.append(F.when(differs, F.lit(c)))
    mismatched = F.filter(F.array(*names), lambda n: n.isNotNull())
    found_flag = F.coalesce(F.col("_found"), F.lit(False))
    status = (F.when(~found_flag, "missing")
              .when(F.size(mismatched) > 0, "mismatch").otherwise("ok"))
    return j.select(*POINT, "tileset", status.alias("status"),
                    F.when(found_flag, mismatched)
                    .otherwise(F.array().cast("array<string>")).alias("mismatched"))


def point_counts(validated: DataFrame) -> DataFrame:
    """Valid and processed point counts (points without a feature count as valid)."""
    return validated.agg(F.count(F.lit(1)).alias("processed"),
                         F.count_if(F.col("status") != "mismatch").alias("valid"))
