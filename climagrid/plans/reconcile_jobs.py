"""Reconciliation jobs: published tile features against source CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import reconcile as rc
from climagrid.operators import tiling as tl
from climagrid.session import run_dir
from climagrid.sources.tables import read_table, stored


def _scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.source_csv_scan(read_table(spark, tables_dir, "source_lines"),
                              read_table(spark, tables_dir, "dataset_catalog"))


def _written_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed source lines, written once under the shared folder and read back.

    The checks below read the parsed lines in several branches; writing them
    once parses every line once, cuts the lineage and lets each branch read
    only the columns it needs.
    """
    return stored(_scan(spark, tables_dir), f"{run_dir(spark, 'source_scan')}/scan")


def _in_tiles(spark: SparkSession, tables_dir: str, scanned: DataFrame | None = None) -> DataFrame:
    scanned = scanned if scanned is not None else _scan(spark, tables_dir)
    pts = scanned.select("file_key", "line_no", "dataset_id", "lon", "lat")
    return rc.bbox_filter(pts, read_table(spark, tables_dir, "tile_feats"))


def source_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source lines as typed rows of coordinates and 18 normalised values."""
    return _scan(spark, tables_dir)


def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude of every source data line."""
    return rc.parse_coordinates(read_table(spark, tables_dir, "source_lines"))


def normalize_source_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value field normalised as the tile checker reads it."""
    return rc.source_values(read_table(spark, tables_dir, "source_lines"),
                            read_table(spark, tables_dir, "dataset_catalog"))


def normalize_source_value_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value field normalised by the older rule."""
    return rc.source_values(read_table(spark, tables_dir, "source_lines"),
                            read_table(spark, tables_dir, "dataset_catalog"), v1=True) \
        .select("file_key", "line_no", "position", "unit", "value")


def bbox_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source points with every tile whose bounds contain them."""
    return _in_tiles(spark, tables_dir).select("tileset", "z", "x", "y", "file_key", "line_no")


def coverage_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile features matched by a source point at one-decimal precision."""
    pos = tl.tile_feature_position(read_table(spark, tables_dir, "tile_feats"))
    return rc.coverage_semi_join(pos, _in_tiles(spark, tables_dir)).select(
        "tileset", "z", "x", "y", "layer", "lon_tenths", "lat_tenths")


def _sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    scanned = _written_scan(spark, tables_dir)
    in_tiles = _in_tiles(spark, tables_dir, scanned)
    pos = tl.tile_feature_position(read_table(spark, tables_dir, "tile_feats"))
    kept = rc.coverage_semi_join(pos, in_tiles)
    return rc.zonal_sides(in_tiles, scanned, kept)


def zonal_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude means of the five non-baseline mids, source and tile sides."""
    return rc.zonal_mean(_sides(spark, tables_dir))


def latitude_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile and latitude, the source longitudes in order."""
    return rc.latitude_coverage(_in_tiles(spark, tables_dir))


def compare_zonal_means(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Per tile and latitude: ok, mismatch, or missing on one side."""
    return rc.compare_zonal_means(_sides(spark, tables_dir), compat)


def validate_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tile: latitudes compared, passed, and the failing ones."""
    return rc.validate_checksums(rc.compare_zonal_means(_sides(spark, tables_dir)))


def require_valid_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checksum summary, written as a table; exits with failure when any tile has failures."""
    summary = stored(validate_checksums(spark, tables_dir), f"{run_dir(spark, 'checksums')}/summary")
    bad = summary.where(F.size("failed") > 0)
    total = bad.count()
    if total:
        tiles = ", ".join(f"{r['tileset']}/{r['z']}/{r['x']}/{r['y']}" for r in bad.limit(20).collect())
        raise SystemExit(f"{total} tiles fail their checksums, among them: {tiles}")
    return summary


def point_in_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile features containing each source point at zoom 5 (at most five)."""
    return rc.point_in_cell(_in_tiles(spark, tables_dir), read_table(spark, tables_dir, "tile_feats"))


def run_validate_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Status of each source point, and how many were processed and valid; both are written."""
    scanned = _written_scan(spark, tables_dir)
    folder = run_dir(spark, "validate_points")
    points = stored(rc.validate_points(_in_tiles(spark, tables_dir, scanned),
                                       read_table(spark, tables_dir, "tile_feats"), scanned), f"{folder}/points")
    return points, stored(rc.point_counts(points), f"{folder}/counts")


def validate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each source point against the feature covering it."""
    return run_validate_points(spark, tables_dir)[0]
