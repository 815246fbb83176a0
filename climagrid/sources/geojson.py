"""Map features as GeoJSON lines: written per version and dataset, read back typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climagrid.operators.geometry import ring
from climagrid.schema import WIDE_COLUMNS
from climagrid.sources.store import DatasetStore, _child_dirs


def feature_json(df: DataFrame) -> DataFrame:
    """Adds ``feature``: a Feature with the cell ring (split at 180 as a
    MultiPolygon) and the 18 ``data_`` properties, NULL written as null.

    Requires the cell box (``west, south, east, north``) and the wide columns.
    A whole cell keeps its ring, which passes the pole by half a cell in the polar rows;
    the parts of a split cell are clamped to latitude 90.  Key order is type, geometry, properties.
    """
    w, e = F.col("west"), F.col("east")
    s = F.greatest(F.col("south"), F.lit(-90.0))
    n = F.least(F.col("north"), F.lit(90.0))
    single = F.array(ring(w, F.col("south"), e, F.col("north")))
    east_split = F.array(F.array(ring(w, s, F.lit(180.0), n)),
                         F.array(ring(F.lit(-180.0), s, e - 360.0, n)))
    west_split = F.array(F.array(ring(w + 360.0, s, F.lit(180.0), n)),
                         F.array(ring(F.lit(-180.0), s, e, n)))
    crosses = (e > 180.0) | (w < -180.0)
    poly = F.to_json(F.struct(F.lit("Polygon").alias("type"), single.alias("coordinates")))
    multi = F.to_json(F.struct(F.lit("MultiPolygon").alias("type"),
                               F.when(e > 180.0, east_split).otherwise(west_split)
                               .alias("coordinates")))
    geometry = F.when(crosses, multi).otherwise(poly)
    props = F.to_json(F.struct(*[F.col(c).cast("double").alias(c) for c in WIDE_COLUMNS]),
                      {"ignoreNullFields": "false"})
    feature = F.concat(F.lit('{"type":"Feature","geometry":'), geometry,
                       F.lit(',"properties":'), props, F.lit("}"))
    return df.withColumn("feature", feature)


def feature_store(spark: SparkSession, path: str, version: str) -> DatasetStore:
    """The text-file dataset store holding the feature lines of one export version."""
    return DatasetStore(spark, f"{path.rstrip('/')}/version={version}", fmt="text")


def write_features(df: DataFrame, path: str, version: str) -> None:
    """Write the ``feature`` lines of ``df`` as text, stored under ``version`` per dataset.

    Each version is a dataset store of line files: writing publishes every
    written dataset's lines as a whole in one atomic step and leaves the other
    datasets as they are.  Earlier files are superseded, never deleted.
    """
    lines = df.select("dataset_id", F.col("feature").alias("value"))
    feature_store(df.sparkSession, path, version).write(lines)


def live_lines(spark: SparkSession, path: str) -> DataFrame | None:
    """The current feature lines of every version under ``path``, with version and dataset."""
    out = None
    for name in sorted(_child_dirs(spark, path)):
        if not name.startswith("version="):
            continue
        version = name.split("=", 1)[1]
        part = feature_store(spark, path, version).read()
        if part is None:
            continue
        part = part.select(F.lit(version).alias("version"), "dataset_id", "value")
        out = part if out is None else out.unionByName(part)
    return out


POLYGON = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType())])),
    T.StructField("properties", T.StructType(
        [T.StructField(c, T.DoubleType()) for c in WIDE_COLUMNS])),
])


def read_features(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Feature lines -> typed rows with bounds; returns (rows, invalid line count).

    ``path`` is a folder written by ``write_features`` (only current lines
    are read) or any folder of feature line files.

    Geometry coordinates are read as raw JSON and parsed by their type, one
    schema for a Polygon and one (nested once more) for a MultiPolygon.
    """
    lines = live_lines(spark, path)
    if lines is None:
        lines = spark.read.text(path)
    parsed = lines.select("*", F.from_json("value", POLYGON).alias("f"))
    gtype = F.col("f.geometry.type")
    poly = F.from_json(F.col("f.geometry.coordinates"), "array<array<array<double>>>")
    multi = F.from_json(F.col("f.geometry.coordinates"), "array<array<array<array<double>>>>")
    points = (F.when(gtype == "Polygon", F.flatten(poly))
              .when(gtype == "MultiPolygon", F.flatten(F.flatten(multi))))
    rows = parsed.withColumn("_pts", points)
    valid = ((F.col("f.type") == "Feature") & F.col("_pts").isNotNull()
             & (F.size("_pts") > 0))
    lons = F.transform("_pts", lambda p: p[0])
    lats = F.transform("_pts", lambda p: p[1])
    good = rows.where(valid)
    extra = [c for c in ("dataset_id", "version") if c in lines.columns]
    out = good.select(
        *extra, gtype.alias("geometry_type"),
        F.array_min(lons).alias("min_lon"), F.array_min(lats).alias("min_lat"),
        F.array_max(lons).alias("max_lon"), F.array_max(lats).alias("max_lat"),
        *[F.col(f"f.properties.{c}").alias(c) for c in WIDE_COLUMNS])
    invalid = rows.where(~F.coalesce(valid, F.lit(False))).agg(F.count(F.lit(1)).alias("invalid"))
    return out, invalid
