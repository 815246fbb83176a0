"""Domain constants and table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Warming scenario labels, baseline first, and the column stem each maps to.
SCENARIOS = ["0.5", "1.0", "1.5", "2.0", "2.5", "3.0"]
SCENARIO_STEMS = ["baseline", "1c", "1_5c", "2c", "2_5c", "3c"]
STEM_OF = dict(zip(SCENARIOS, SCENARIO_STEMS))
ROLES = ["low", "mid", "high"]

# Wide column names data_{stem}_{role}, scenario-major, in export order.
WIDE_COLUMNS = [f"data_{stem}_{role}" for stem in SCENARIO_STEMS for role in ROLES]
MID_COLUMNS = [f"data_{stem}_mid" for stem in SCENARIO_STEMS]
CHANGE_STEMS = SCENARIO_STEMS[1:]

# Stored sentinels: error and barren land.  They are ordinary numbers in the data.
ERROR_VALUE = -99999
BARREN_VALUE = -88888

# Geocoding miss marker.
NOT_FOUND_NAME = "NOT FOUND"
NOT_FOUND_COORD = -9999.0

# Raw regional file variables.
RCM_VARIABLES = ["perc05", "mean", "perc50", "perc95"]
PERCENTILE_COLUMNS = [f"perc_{p}" for p in range(0, 101, 10)]
GCM_VALUE_COLUMNS = ["v_0_5", "v_1_0", "v_1_5", "v_2_0", "v_2_5", "v_3_0"]

# Grid lattices: origin, step and count per axis, and cell half sizes.
RCM_LON0, RCM_LAT0, RCM_STEP, RCM_NX, RCM_NY = -179.8, -90.0, 0.2, 1800, 901
RCM_HALF_W, RCM_HALF_H = 0.09999999660721, 0.099999999999991
GCM_HALF = 0.75225225
GCM_STEP, GCM_NX, GCM_NY = 1.5, 240, 120

# Web Mercator latitude limit.
MERCATOR_MAX_LAT = 85.0511287798

STAT_DECIMAL = T.DecimalType(6, 1)
WIDE_DECIMAL = T.DecimalType(7, 1)

CUBE_ROWS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("wl", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("perc05", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("perc50", T.DoubleType()),
    T.StructField("perc95", T.DoubleType()),
])

GCM_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("delivered_at", T.TimestampType()),
     T.StructField("lat", T.DoubleType()),
     T.StructField("lon", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in GCM_VALUE_COLUMNS])

PCTL_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("wl", T.DoubleType()),
     T.StructField("lat", T.DoubleType()),
     T.StructField("lon", T.DoubleType())]
    + [T.StructField(c, T.DoubleType()) for c in PERCENTILE_COLUMNS])

VARIABLE = T.StructType([T.StructField("name", T.StringType()),
                         T.StructField("role", T.StringType())])

CATALOG = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("slug", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("parent_category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("grid", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("filename_pctl", T.StringType()),
    T.StructField("variables", T.ArrayType(VARIABLE)),
    T.StructField("is_change", T.BooleanType()),
    T.StructField("legend_stops", T.ArrayType(T.DoubleType())),
    T.StructField("legend_colors", T.ArrayType(T.StringType())),
])

GRID_CELLS = T.StructType([
    T.StructField("coordinate_hash", T.StringType()),
    T.StructField("grid", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
])

STATISTICS = T.StructType([
    T.StructField("dataset_id", T.IntegerType()),
    T.StructField("coordinate_hash", T.StringType()),
    T.StructField("warming_scenario", T.StringType()),
    T.StructField("low_value", STAT_DECIMAL),
    T.StructField("mid_value", STAT_DECIMAL),
    T.StructField("high_value", STAT_DECIMAL),
    T.StructField("values", T.ArrayType(STAT_DECIMAL)),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

STAT_COLUMNS = ["dataset_id", "coordinate_hash", "warming_scenario",
                "low_value", "mid_value", "high_value"]

TILE_FEATS = T.StructType(
    [T.StructField("tileset", T.StringType()),
     T.StructField("z", T.IntegerType()),
     T.StructField("x", T.IntegerType()),
     T.StructField("y", T.IntegerType()),
     T.StructField("layer", T.StringType()),
     T.StructField("extent", T.IntegerType()),
     T.StructField("x0", T.IntegerType()),
     T.StructField("y0", T.IntegerType()),
     T.StructField("x1", T.IntegerType()),
     T.StructField("y1", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in WIDE_COLUMNS])

SOURCE_LINES = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

ADDRESSES = T.StructType([
    T.StructField("pf_id", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("place_type", T.StringType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

MAP_LAYERS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("tileset_kind", T.StringType()),
    T.StructField("west", T.DoubleType()),
    T.StructField("south", T.DoubleType()),
    T.StructField("east", T.DoubleType()),
    T.StructField("north", T.DoubleType()),
    T.StructField("minzoom", T.IntegerType()),
    T.StructField("maxzoom", T.IntegerType()),
    T.StructField("allowed_output", T.ArrayType(T.StringType())),
    T.StructField("floor_values", T.BooleanType()),
    T.StructField("layer_size", T.IntegerType()),
])

FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

TABLE_SCHEMAS = {
    "cube_rows": CUBE_ROWS,
    "gcm_rows": GCM_ROWS,
    "pctl_rows": PCTL_ROWS,
    "dataset_catalog": CATALOG,
    "grid_cells": GRID_CELLS,
    "stored_facts": STATISTICS,
    "global_facts": STATISTICS,
    "tile_feats": TILE_FEATS,
    "source_lines": SOURCE_LINES,
    "addresses": ADDRESSES,
    "gazetteer": GAZETTEER,
    "points": POINTS,
    "map_layers": MAP_LAYERS,
    "grid_files": FILES,
    "tile_files": FILES,
}
