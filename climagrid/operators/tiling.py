"""Map tiling as tables: layers, tile cover, pixel geometry, budgets, legends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions import tiles as tm
from climagrid.operators.common import bounded_broadcast
from climagrid.operators.geometry import mercator_boxes
from climagrid.schema import WIDE_COLUMNS

EXTENT = 4096
ZOOMS = (2, 5)
TILE = ["tileset", "z", "x", "y"]
DEFAULT_LAYER_BUDGET_KIB = 2500


def tile_bounds(tiles: DataFrame) -> DataFrame:
    """Bounds in degrees of each distinct (z, x, y)."""
    t = tiles.select("z", "x", "y").distinct()
    b = tm.tile_bounds(F.col("z"), F.col("x"), F.col("y"))
    return t.select("z", "x", "y", *[b[k].alias(k) for k in ("west", "south", "east", "north")])


def _index_range(f_lo: Column, f_hi: Column, z: Column) -> Column:
    """Candidate tile indices around a fractional range, one tile of margin each side."""
    top = F.pow(F.lit(2), z).cast("int") - 1
    lo = F.greatest(F.floor(f_lo).cast("int") - 1, F.lit(0))
    hi = F.least(F.floor(f_hi).cast("int") + 1, top)
    return F.sequence(lo, hi)


def tile_cover(cells: DataFrame, zooms: tuple[int, int] = ZOOMS) -> DataFrame:
    """Every (box part, tile) pair overlapping with positive area, at each zoom."""
    return cover_boxes(mercator_boxes(cells), F.lit(zooms[0]), F.lit(zooms[1]))


def cover_boxes(boxes: DataFrame, min_zoom: Column, max_zoom: Column) -> DataFrame:
    """Each box with every tile it overlaps with positive area, zooms ``min..max``.

    Candidate tiles come from the inverse projection with one tile of margin;
    the exact test is then made against the tile bounds in degrees, so a box
    edge that lies on a tile edge does not count as touching.  The work per
    box is a handful of candidates: no join is needed.
    """
    z = F.col("z")
    with_z = boxes.withColumn("z", F.explode(F.sequence(min_zoom, max_zoom)))
    xs = _index_range(tm.lon_to_tile_float(z, F.col("west")),
                      tm.lon_to_tile_float(z, F.col("east")), z)
    ys = _index_range(tm.lat_to_tile_float(z, F.col("north")),
                      tm.lat_to_tile_float(z, F.col("south")), z)
    cand = with_z.withColumn("x", F.explode(xs)).withColumn("y", F.explode(ys))
    b = tm.tile_bounds(z, F.col("x"), F.col("y"))
    overlap = ((b["west"] < F.col("east")) & (b["east"] > F.col("west"))
               & (b["south"] < F.col("north")) & (b["north"] > F.col("south")))
    return cand.where(overlap)


def tile_geometry(covered: DataFrame, extent: int = EXTENT,
                  keep: tuple[str, ...] = ("coordinate_hash", "part")) -> DataFrame:
    """Box corners projected to whole tile pixels, clamped to [0, extent]."""
    z, x, y = F.col("z"), F.col("x"), F.col("y")

    def px(v: Column) -> Column:
        return F.least(F.greatest(tm.round_half_up(v), F.lit(0)), F.lit(extent)).cast("int")

    return covered.select(
        *keep, "z", "x", "y",
        px(tm.pixel_x(z, x, F.col("west"), extent)).alias("x0"),
        px(tm.pixel_y(z, y, F.col("north"), extent)).alias("y0"),
        px(tm.pixel_x(z, x, F.col("east"), extent)).alias("x1"),
        px(tm.pixel_y(z, y, F.col("south"), extent)).alias("y1"))


def layer_kind_of_grid(grid: Column) -> Column:
    return F.when(grid == "GCM", F.lit("world")).otherwise(F.lit("regional"))


def assign_layers(cells: DataFrame, layers: DataFrame) -> DataFrame:
    """Each cell with every layer box it overlaps (positive area), clipped to it.

    Layers are tiling configuration, broadcast after a size check, and joined
    on the grid's layer family (regional cells to east/west layers, global
    cells to world layers) with the overlap as a residual condition.
    """
    lay = bounded_broadcast(layers.select(
        F.col("layer"),
        F.when(F.col("tileset_kind") == "world", "world").otherwise("regional").alias("family"),
        F.col("west").alias("l_west"), F.col("south").alias("l_south"),
        F.col("east").alias("l_east"), F.col("north").alias("l_north")))
    c = cells.select("coordinate_hash", layer_kind_of_grid(F.col("grid")).alias("family"),
                     "west", "south", "east", "north")
    w = F.greatest(F.col("west"), F.col("l_west"))
    e = F.least(F.col("east"), F.col("l_east"))
    s = F.greatest(F.col("south"), F.col("l_south"))
    n = F.least(F.col("north"), F.col("l_north"))
    joined = c.join(lay, "family").where((w < e) & (s < n))
    return joined.select("coordinate_hash", "layer", w.alias("west"), s.alias("south"),
                         e.alias("east"), n.alias("north"))


def wide_value(name: Column) -> Column:
    """Value of the wide column called ``name`` as a double (NULL if unknown)."""
    expr = F.when(name == WIDE_COLUMNS[0], F.col(WIDE_COLUMNS[0]).cast("double"))
    for col in WIDE_COLUMNS[1:]:
        expr = expr.when(name == col, F.col(col).cast("double"))
    return expr


def allowed_attributes() -> Column:
    """Map of the layer's ``allowed_output`` names to their values.

    Values are floored where the layer's ``floor_values`` asks; NULL values
    are left out.
    """
    entries = F.transform(
        "allowed_output",
        lambda name: F.struct(name.alias("key"),
                              F.when(F.col("floor_values"),
                                     F.floor(wide_value(name)).cast("double"))
                              .otherwise(wide_value(name)).alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def layer_attributes(export_rows: DataFrame, assigned: DataFrame, layers: DataFrame) -> DataFrame:
    """Export rows per layer, keeping only the layer's allowed attributes.

    ``attrs`` maps each allowed name to its value, floored when the layer asks;
    NULL values are left out.
    """
    lay = bounded_broadcast(layers.select("layer", "allowed_output", "floor_values"))
    rows = (export_rows.join(assigned.select("coordinate_hash", "layer"), "coordinate_hash")
            .join(lay, "layer"))
    return rows.select("dataset_id", "coordinate_hash", "occurrence", "layer",
                       allowed_attributes().alias("attrs"))


def layer_boxes(cells: DataFrame, layers: DataFrame) -> DataFrame:
    """Cell box parts clipped to every layer box they overlap.

    Boxes are first split at 180 and cut to the Web Mercator latitude range,
    then matched to the layers of their grid's family (a size-checked
    broadcast of the layer table, overlap as the residual condition).  Only
    the key, part, layer name and clipped box are kept, so joins on the cell
    key move narrow rows; layer settings are attached later by layer name.
    """
    lay = bounded_broadcast(layers.select(
        "layer",
        F.when(F.col("tileset_kind") == "world", "world").otherwise("regional").alias("family"),
        F.col("west").alias("l_west"), F.col("south").alias("l_south"),
        F.col("east").alias("l_east"), F.col("north").alias("l_north")))
    parts = (mercator_boxes(cells, keep=("grid",))
             .withColumn("family", layer_kind_of_grid(F.col("grid"))))
    w = F.greatest(F.col("west"), F.col("l_west"))
    e = F.least(F.col("east"), F.col("l_east"))
    s = F.greatest(F.col("south"), F.col("l_south"))
    n = F.least(F.col("north"), F.col("l_north"))
    return (parts.join(lay, "family").where((w < e) & (s < n))
            .select("coordinate_hash", "part", "layer", w.alias("west"), s.alias("south"),
                    e.alias("east"), n.alias("north")))


def tileset_name(owner: str, dataset_id: Column, kind: Column, version: int) -> Column:
    """``{owner}.{id}`` for world tilesets, ``{owner}.{id}-{kind}-v{version}`` otherwise."""
    ident = F.concat(F.lit(f"{owner}."), dataset_id.cast("string"))
    return F.when(kind == "world", ident).otherwise(
        F.concat(ident, F.lit("-"), kind, F.lit(f"-v{version}")))


def tileset_features(export_rows: DataFrame, cells: DataFrame, layers: DataFrame,
                     owner: str = "atlasgrid", version: int = 3,
                     extent: int = EXTENT) -> DataFrame:
    """Every exported row as a pixel box in each tile of each layer it reaches.

    The export rows meet the layer boxes (about one per cell) before any
    zoom or tile fan-out, so the join shuffles narrow per-cell rows, not
    per-tile ones; layer settings come from a broadcast of the layer table.  Each feature keeps the layer's allowed attributes; the tileset is
    named from the dataset and the layer's kind, the layer from the dataset
    and the configured layer.  A box that rounds to no area at a zoom is one
    pixel wide or high there, inside the tile, so no box is lost.
    """
    rows = export_rows.select("dataset_id", "coordinate_hash", "occurrence", *WIDE_COLUMNS)
    settings = bounded_broadcast(layers.select("layer", "tileset_kind", "minzoom", "maxzoom",
                                               "allowed_output", "floor_values"))
    per_layer = rows.join(layer_boxes(cells, layers), "coordinate_hash").join(settings, "layer")
    named = per_layer.select(
        "dataset_id",
        tileset_name(owner, F.col("dataset_id"), F.col("tileset_kind"), version).alias("tileset"),
        F.concat(F.col("dataset_id").cast("string"), F.lit("_"), F.col("layer")).alias("layer"),
        "minzoom", "maxzoom", "west", "south", "east", "north",
        allowed_attributes().alias("attrs"))
    covered = cover_boxes(named, F.col("minzoom"), F.col("maxzoom"))
    feats = tile_geometry(covered, extent, keep=("dataset_id", "tileset", "layer", "attrs"))
    for low, high in (("x0", "x1"), ("y0", "y1")):
        flat = F.col(low) >= F.col(high)
        start = F.when(flat, F.greatest(F.lit(0), F.least(F.col(low), F.lit(extent - 1)))).otherwise(F.col(low))
        feats = feats.withColumns({low: start.cast("int"), high: F.when(flat, start + 1).otherwise(
            F.col(high)).cast("int")})
    return feats.withColumn("extent", F.lit(extent))


def tile_feature_position(feats: DataFrame) -> DataFrame:
    """Feature centres in degrees from their pixel boxes, keyed to tenths."""
    z, x, y, ext = F.col("z"), F.col("x"), F.col("y"), F.col("extent").cast("double")
    px = (F.col("x0") + F.col("x1")) / F.lit(2.0)
    py = (F.col("y0") + F.col("y1")) / F.lit(2.0)
    lon = tm.pixel_to_lon(z, x, px, ext)
    lat = tm.pixel_to_lat(z, y, py, ext)
    return feats.select(*TILE, "layer", *[c for c in WIDE_COLUMNS if c in feats.columns],
                        lon.alias("lon"), lat.alias("lat")) \
        .withColumn("lon_tenths", tm.tenths(F.col("lon"))) \
        .withColumn("lat_tenths", tm.tenths(F.col("lat")))


def sort_features(positioned: DataFrame) -> DataFrame:
    """Rank of each feature within its tile by (lat, lon); ties share a rank.

    Features at the same position are counted first; the running count runs
    over distinct positions of a tile (bounded by the cells a tile covers),
    and ranks are joined back, so a crowded tile never sorts all its rows in
    one task.
    """
    per_pos = positioned.groupBy(*TILE, "lat", "lon").agg(F.count(F.lit(1)).alias("_c"))
    w = (Window.partitionBy(*TILE).orderBy("lat", "lon")
         .rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_pos.select(*TILE, "lat", "lon",
                           (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).alias("pos"))
    return (positioned.join(ranks, TILE + ["lat", "lon"])
            .select(*TILE, "layer", "lon", "lat", F.col("pos").cast("long")))


def tile_layer_budget(feats: DataFrame, layers: DataFrame | None = None) -> DataFrame:
    """Per tile layer: features, attribute values, estimated KiB and budget flag.

    The estimate follows the vector tile encoding: about 20 bytes of geometry
    and header per box feature and about 12 bytes per attribute value (two tag
    indices plus a share of the value table).  Layers are matched to their
    budget by name with the dataset prefix removed; nothing is dropped.
    """
    present = [F.when(F.col(c).isNotNull() & ~F.isnan(F.col(c)), 1).otherwise(0)
               for c in WIDE_COLUMNS]
    n_attr = present[0]
    for p in present[1:]:
        n_attr = n_attr + p
    agg = (feats.withColumn("_attrs", n_attr)
           .groupBy(*TILE, "layer")
           .agg(F.count(F.lit(1)).alias("features"), F.sum("_attrs").cast("long").alias("attributes")))
    est = (F.col("features") * 20 + F.col("attributes") * 12) / F.lit(1024.0)
    out = agg.withColumn("est_kib", est)
    budget = F.lit(DEFAULT_LAYER_BUDGET_KIB)
    if layers is not None:
        lay = bounded_broadcast(layers.select(F.col("layer").alias("_base"), "layer_size"))
        out = out.withColumn("_base", F.regexp_extract("layer", r"^\d+_(.*)$", 1)) \
            .join(lay, "_base", "left")
        budget = F.coalesce(F.col("layer_size"), budget)
    return out.select(*TILE, "layer", "features", "attributes", "est_kib",
                      (F.col("est_kib") > budget).alias("over_budget"))


def legend_class(value: Column, grid: Column, stops: Column, colors: Column) -> tuple[Column, Column]:
    """Legend class and colour of a value (both NULL for a NULL value).

    Regional datasets send -99999 to 'error' and -88888 to 'barren'; otherwise
    the class is the number of legend stops at or below the value.
    """
    v = value.cast("double")
    error = (grid == "RCM") & (v < -99998)
    barren = (grid == "RCM") & (v < -88887)
    bin_no = F.size(F.filter(stops, lambda s: s <= v))
    name = F.when(error, "error").when(barren, "barren") \
        .otherwise(F.concat(F.lit("bin_"), bin_no.cast("string")))
    color = F.when(error, "#f5f5f5").when(barren, "#e6e6e6").otherwise(F.get(colors, bin_no))
    return F.when(v.isNotNull(), name), F.when(v.isNotNull(), color)


def classify_values(export_rows: DataFrame, catalog: DataFrame,
                    value: str = "data_1c_mid") -> DataFrame:
    """Legend class and colour of each exported row's value."""
    legends = bounded_broadcast(catalog.select(
        F.col("id").alias("dataset_id"), "grid", "legend_stops", "legend_colors"))
    name, color = legend_class(F.col(value), F.col("grid"), F.col("legend_stops"), F.col("legend_colors"))
    return export_rows.join(legends, "dataset_id").select(
        "dataset_id", "coordinate_hash", "occurrence", name.alias("class"), color.alias("color"))


def legend_class_counts(classified: DataFrame) -> DataFrame:
    """Rows per dataset and legend class, with the class colour."""
    return (classified.where(F.col("class").isNotNull())
            .groupBy("dataset_id", "class")
            .agg(F.count(F.lit(1)).alias("n"), F.max("color").alias("color"))
            .select("dataset_id", "class", "color", "n"))


# Dataset id digits: model (digit 1) and category (digits 2-3) names.
MODEL_NAMES = {"1": "GCM CMIP5", "2": "RCM REMO", "3": "RCM RegCM", "4": "RCM ensemble"}
CATEGORY_NAMES = {1: "heat", 2: "cold", 3: "humidity", 4: "heat", 6: "precipitation",
                  7: "drought", 9: "other"}


def decode_dataset_id(catalog: DataFrame) -> DataFrame:
    """Model, category and number of each five-digit dataset id; others invalid."""
    text = F.col("id").cast("string")
    model_map = F.create_map(*[F.lit(x) for kv in MODEL_NAMES.items() for x in kv])
    cat_map = F.create_map(*[F.lit(x) for kv in CATEGORY_NAMES.items() for x in kv])
    five = text.rlike(r"^[0-9]{5}$")
    model = F.when(five, F.try_element_at(model_map, F.substring(text, 1, 1)))
    category = F.when(five, F.try_element_at(cat_map, F.substring(text, 2, 2).cast("int")))
    valid = five & model.isNotNull() & category.isNotNull()
    return catalog.select(
        "id",
        F.when(valid, model).alias("model"),
        F.when(valid, category).alias("category"),
        F.when(valid, F.substring(text, 4, 2)).alias("number"),
        F.coalesce(valid, F.lit(False)).alias("valid"))


def tileset_keys(catalog: DataFrame, owner: str = "atlasgrid", version: int | None = 3) -> DataFrame:
    """Output tileset names and labels: two per regional dataset, one per global."""
    if version is None and catalog.where(F.col("grid") == "RCM").limit(1).count():
        raise ValueError("regional tilesets need a version")
    suffixes = F.when(F.col("grid") == "RCM", F.array(F.lit("east"), F.lit("west"))) \
        .otherwise(F.array(F.lit(None).cast("string")))
    rows = catalog.select("id", "grid", "name", F.explode(suffixes).alias("suffix"))
    ident = F.concat(F.lit(f"{owner}."), F.col("id").cast("string"))
    tileset = F.when(F.col("suffix").isNull(), ident).otherwise(
        F.concat(ident, F.lit("-"), F.col("suffix"), F.lit(f"-v{version}")))
    label = F.concat(F.col("name"), F.lit(f" -- v{version}"))
    return rows.select("id", "suffix", tileset.alias("tileset"), label.alias("label"))


def tileset_dataset_id(tileset: Column) -> Column:
    """The dataset id inside ``{owner}.{id}[-...]``."""
    return F.regexp_extract(tileset, r"^[^.]+\.([0-9]+)", 1).try_cast("int")
