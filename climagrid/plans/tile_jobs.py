"""Publishing jobs: map features, layers, tiles, legends and tileset names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import geometry as geo
from climagrid.operators import merging as mg
from climagrid.operators import scenarios as sc
from climagrid.operators import tiling as tl
from climagrid.operators.common import materialized
from climagrid.session import run_dir
from climagrid.sources import geojson as gj
from climagrid.sources import vector_tiles as vt
from climagrid.sources.store import DatasetStore
from climagrid.sources.tables import read_table, stored

EXPORT_VERSION = "v3"


def _export(spark: SparkSession, tables_dir: str, cell_columns=()) -> DataFrame:
    return sc.export_projection(read_table(spark, tables_dir, "stored_facts"),
                                read_table(spark, tables_dir, "dataset_catalog"),
                                read_table(spark, tables_dir, "grid_cells"), cell_columns)


def cell_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's box and closed ring."""
    return geo.cell_envelope(read_table(spark, tables_dir, "grid_cells"))


def lattice_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the regional and global lattices, reconciled with the cell table.

    The lattices are generated from index ranges (no cross join of axes), keyed
    and boxed like stored cells, and fully outer-joined with ``grid_cells`` on
    the key: ``in_table`` is false for lattice cells the table lacks, and
    ``on_lattice`` is false for table cells that are off the lattice.
    """
    lattice = geo.lattice_cells(spark, "RCM").unionByName(geo.lattice_cells(spark, "GCM"))
    cols = ["grid", "lon", "lat", "west", "south", "east", "north"]
    table = read_table(spark, tables_dir, "grid_cells").select(
        "coordinate_hash", *[F.col(c).alias(f"t_{c}") for c in cols])
    joined = lattice.withColumn("_lattice", F.lit(True)).join(
        table.withColumn("_table", F.lit(True)), "coordinate_hash", "full_outer")
    return joined.select(
        "coordinate_hash",
        *[F.coalesce(F.col(c), F.col(f"t_{c}")).alias(c) for c in cols],
        F.col("_table").isNotNull().alias("in_table"),
        F.col("_lattice").isNotNull().alias("on_lattice"))


def point_ewkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell centre as extended WKT, with the numbers parsed back."""
    return geo.point_ewkt_rows(read_table(spark, tables_dir, "grid_cells"))


def coordinate_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cell's key recomputed from grid, lon and lat, checked against the stored key."""
    from climagrid.functions.keys import coordinate_hash as key

    cells = read_table(spark, tables_dir, "grid_cells")
    computed = key(F.col("grid"), F.col("lon"), F.col("lat"))
    return cells.select("coordinate_hash", computed.alias("computed_hash")) \
        .withColumn("matches", F.col("computed_hash") == F.col("coordinate_hash"))


def split_antimeridian(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell boxes split at 180 and clamped to the poles."""
    return geo.split_antimeridian(read_table(spark, tables_dir, "grid_cells"))


def decode_dataset_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model, category and number decoded from each catalog id."""
    return tl.decode_dataset_id(read_table(spark, tables_dir, "dataset_catalog"))


def tileset_keys(spark: SparkSession, tables_dir: str, owner: str = "atlasgrid",
                 version: int | None = 3) -> DataFrame:
    """Output tileset names and labels per dataset."""
    return tl.tileset_keys(read_table(spark, tables_dir, "dataset_catalog"), owner, version)


def tile_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell box part with each tile it overlaps at zooms 2 to 5."""
    return tl.tile_cover(read_table(spark, tables_dir, "grid_cells")).select(
        "coordinate_hash", "part", "z", "x", "y")


def tile_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell boxes projected and clipped to whole pixels of every tile they touch."""
    return tl.tile_geometry(tl.tile_cover(read_table(spark, tables_dir, "grid_cells")))


def tile_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounds in degrees of every tile holding features."""
    return tl.tile_bounds(read_table(spark, tables_dir, "tile_feats"))


def tile_feature_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature centres in degrees, keyed to tenths."""
    pos = tl.tile_feature_position(read_table(spark, tables_dir, "tile_feats"))
    return pos.select("tileset", "z", "x", "y", "layer", "lon", "lat", "lon_tenths", "lat_tenths")


def sort_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of each tile ranked by latitude, then longitude."""
    return tl.sort_features(tl.tile_feature_position(read_table(spark, tables_dir, "tile_feats")))


def tile_layer_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tile layer measured against its size budget."""
    return tl.tile_layer_budget(read_table(spark, tables_dir, "tile_feats"),
                                read_table(spark, tables_dir, "map_layers"))


def assign_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells in every overlapping layer box, clipped to it."""
    return tl.assign_layers(read_table(spark, tables_dir, "grid_cells"),
                            read_table(spark, tables_dir, "map_layers"))


def layer_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported rows per layer with only the layer's allowed attributes."""
    layers = read_table(spark, tables_dir, "map_layers")
    assigned = tl.assign_layers(read_table(spark, tables_dir, "grid_cells"), layers)
    return tl.layer_attributes(_export(spark, tables_dir), assigned, layers)


def classify_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend class and colour of each exported cell's 1 degree mid."""
    return tl.classify_values(_export(spark, tables_dir),
                              read_table(spark, tables_dir, "dataset_catalog"))


def legend_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported cells per dataset and legend class."""
    return tl.legend_class_counts(classify_values(spark, tables_dir))


def export_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    version: str = EXPORT_VERSION) -> tuple[DataFrame, str]:
    """Write one GeoJSON feature line per exported row, stored per version and dataset.

    The feature rows are computed once and kept in the shared checkpoint
    folder, so writing the lines and returning the rows do not both run the
    export.
    """
    rows = _export(spark, tables_dir, ("grid", "west", "south", "east", "north"))
    feats = materialized(gj.feature_json(rows).withColumn("version", F.lit(version))
                         .select("version", "dataset_id", "coordinate_hash", "occurrence",
                                 "feature"))
    out_dir = out_dir or f"{run_dir(spark, 'geojson_export')}/features"
    gj.write_features(feats, out_dir, version)
    return feats, out_dir


def geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map features per exported row as JSON text, written per version and dataset."""
    feats, out_dir = export_features(spark, tables_dir)
    return feats


def _tile_features(spark: SparkSession, tables_dir: str, facts: DataFrame, owner: str = "atlasgrid",
                   version: int = 3) -> DataFrame:
    cells = read_table(spark, tables_dir, "grid_cells")
    export = sc.export_projection(facts, read_table(spark, tables_dir, "dataset_catalog"), cells)
    return tl.tileset_features(export, cells, read_table(spark, tables_dir, "map_layers"), owner, version)


def build_tiles(spark: SparkSession, tables_dir: str, store: DatasetStore | None = None,
                owner: str = "atlasgrid", version: int = 3,
                dataset_ids: list[int] | None = None,
                facts: DataFrame | None = None) -> tuple[DataFrame, DatasetStore]:
    """Encode the east, west and world tilesets of the stored datasets into ``store``.

    Tiles are kept in a dataset-partitioned store, so building again into the
    same store refreshes those datasets' tilesets under the same names in one
    atomic step while every other dataset's tiles stay as they are.
    ``dataset_ids`` restricts the build to some datasets; ``facts`` replaces
    the stored facts, e.g. by a freshly ingested statistics table.
    """
    facts = facts if facts is not None else read_table(spark, tables_dir, "stored_facts")
    if dataset_ids is not None:
        facts = facts.where(F.col("dataset_id").isin(list(dataset_ids)))
    feats = _tile_features(spark, tables_dir, facts, owner, version)
    store = store or DatasetStore(spark, f"{run_dir(spark, 'tilesets')}/tiles")
    store.write(vt.encode_tiles(feats))
    return store.read(), store


def build_tilesets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded vector tiles of every stored dataset, one row per tile."""
    tiles, _store = build_tiles(spark, tables_dir)
    return tiles.select("tileset", "z", "x", "y", "layers", "features", "bytes", "tile")


def run_merged_features(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Tile features of all stored datasets, merged where neighbours are equal, and what that saves."""
    folder = run_dir(spark, "merged_features")
    facts = read_table(spark, tables_dir, "stored_facts").unionByName(read_table(spark, tables_dir, "global_facts"))
    before = stored(_tile_features(spark, tables_dir, facts), f"{folder}/features")
    after = stored(mg.merge_features(before), f"{folder}/merged")
    return after, stored(mg.merge_report(before, after), f"{folder}/report")


def merged_tile_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile features with neighbours of equal values merged into larger boxes."""
    return run_merged_features(spark, tables_dir)[0]


def tile_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the stored tile files, with box and properties."""
    return vt.tile_file_features(read_table(spark, tables_dir, "tile_files"))
