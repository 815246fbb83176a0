"""Vector tile encoding, decoding and the tileset build, on rows built in the test."""

import struct

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climagrid.operators import scenarios as sc
from climagrid.operators import tiling as tl
from climagrid.plans import tile_jobs
from climagrid.session import run_dir
from climagrid.sources import vector_tiles as vt
from climagrid.sources.tables import read_table
from tests.compare import rows_of

# One tile, assembled byte by byte from the encoding's field layout: layer "a",
# extent 4096, one polygon feature whose ring runs (1,2) (3,2) (3,5) (1,5),
# with the property k = 1.5.
GEOMETRY = bytes([9, 2, 4, 26, 4, 0, 0, 6, 3, 0, 15])
FEATURE = bytes([0x12, 0x02, 0x00, 0x00, 0x18, 0x03, 0x22, len(GEOMETRY)]) + GEOMETRY
LAYER = (bytes([0x78, 0x02, 0x0A, 0x01]) + b"a"
         + bytes([0x12, len(FEATURE)]) + FEATURE
         + bytes([0x1A, 0x01]) + b"k"
         + bytes([0x22, 0x09, 0x19]) + struct.pack("<d", 1.5)
         + bytes([0x28, 0x80, 0x20]))
TILE = bytes([0x1A, len(LAYER)]) + LAYER


def test_decode_hand_built_tile():
    assert list(vt.decode_tile(TILE)) == [("a", 4096, (1, 2, 3, 5), {"k": 1.5})]


def encode_layers(*layers):
    """The layers' bytes, from (name, extent, [(x0, y0, x1, y1, properties)]) each."""
    feats = [f for _, _, own in layers for f in own]
    attrs = pa.array([list(f[4].items()) for f in feats], pa.map_(pa.string(), pa.float64()))
    return vt.encode_layers([x[0] for x in layers], [x[1] for x in layers],
                            np.array([len(x[2]) for x in layers]),
                            np.array([f[:4] for f in feats], np.int64), attrs)


def test_encode_matches_hand_built_tile():
    assert encode_layers(("a", 4096, [(1, 2, 3, 5, {"k": 1.5})])) == [TILE]


def test_round_trip_shares_tables_and_keeps_odd_values():
    feats = [(0, 0, 4096, 4096, {"m": -99999.0, "n": 0.5}),
             (10, 20, 11, 21, {"m": -99999.0}),
             (5, 5, 9, 9, {}),
             (4000, 7, 4096, 4000, {"n": 1e300, "m": -0.25})]
    tile = b"".join(encode_layers(("east_00", 4096, feats), ("west_00", 512, feats[:1])))
    got = list(vt.decode_tile(tile))
    assert [(g[0], g[1]) for g in got] == [("east_00", 4096)] * 4 + [("west_00", 512)]
    assert [(g[2], g[3]) for g in got[:4]] == [((f[0], f[1], f[2], f[3]), f[4]) for f in feats]


def test_layers_do_not_depend_on_how_rows_are_batched():
    """Layers that span batches, share batches or fill one exactly come out the same, one row each."""
    rng = np.random.default_rng(3)
    rows = []
    for x, layer, n in ((0, "a", 7), (0, "b", 1), (1, "b", 300), (2, "a", 2), (2, "c", 5)):
        for _ in range(n):
            west, north = (int(v) for v in rng.integers(-5, 4000, 2))
            attrs = [(k, float(rng.integers(0, 300)) / 2) for k in "pqrs" if rng.random() < 0.7]
            rows.append({"dataset_id": 1, "tileset": "t", "z": 3, "x": x, "y": 0, "layer": layer,
                         "extent": 4096, "x0": west, "y0": north, "x1": west + 3, "y1": north + 200,
                         "attrs": attrs})
    schema = pa.schema([("dataset_id", pa.int32()), ("tileset", pa.string()), ("z", pa.int32()),
                        ("x", pa.int32()), ("y", pa.int32()), ("layer", pa.string()), ("extent", pa.int32()),
                        *((c, pa.int32()) for c in ("x0", "y0", "x1", "y1")),
                        ("attrs", pa.map_(pa.string(), pa.float64()))])
    whole = pa.RecordBatch.from_pylist(rows, schema=schema)
    results = []
    for size in (1, 7, 8, 50, 1000):
        batches = [whole[i:i + size] for i in range(0, len(rows), size)] + [whole[:0]]
        results.append([r for b in vt._encode_sorted(iter(batches)) for r in b.to_pylist()])
    assert all(r == results[0] for r in results)
    assert [r["features"] for r in results[0]] == [7, 1, 300, 2, 5]
    decoded = [f for r in results[0] for f in vt.decode_tile(r["layer_bytes"])]
    assert decoded == [(r["layer"], 4096, (r["x0"], r["y0"], r["x1"], r["y1"]), dict(r["attrs"])) for r in rows]
    assert list(vt._encode_sorted(iter([whole[:0]]))) == []


def test_bbox_of_other_geometries():
    # A two-point line string from (-3, 7) to (5, -1): MoveTo(1), LineTo(1).
    line = [9, 5, 14, 10, 16, 15]
    assert vt._bbox(line) == (-3, -1, 5, 7)
    assert vt._bbox([]) is None


def test_tile_files_round_trip(spark, sf001, odd):
    """Built features, written as tile files and read back, come back unchanged."""
    cols = ["tileset", "z", "x", "y", "layer", "extent", "x0", "y0", "x1", "y1",
            "data_1c_mid", "data_baseline_mid", "data_3c_high"]
    for tables in (sf001, odd):
        cells = read_table(spark, tables, "grid_cells")
        export = sc.export_projection(read_table(spark, tables, "stored_facts"),
                                      read_table(spark, tables, "dataset_catalog"), cells)
        feats = tl.tileset_features(export, cells, read_table(spark, tables, "map_layers"))
        want = feats.select(*cols[:10], *[F.col("attrs")[c].alias(c) for c in cols[10:]])
        tiles, _ = tile_jobs.build_tiles(spark, tables)
        out = f"{run_dir(spark, 'tile_test')}/mvt"
        vt.write_tile_files(tiles, out)
        got = vt.read_tile_files(spark, out).select(*cols)
        assert rows_of([r.asDict() for r in got.collect()], cols) == \
            rows_of([r.asDict() for r in want.collect()], cols)
        assert tiles.agg(F.sum("features")).first()[0] == want.count()


def test_rebuild_refreshes_in_place(spark, sf001):
    """Building one dataset again into the same store replaces only its tiles."""
    tiles, store = tile_jobs.build_tiles(spark, sf001)
    before = {r.tileset: r.n for r in tiles.groupBy("tileset").agg(F.count("*").alias("n"))
              .collect()}
    one = sorted({int(r.dataset_id) for r in tiles.select("dataset_id").distinct().collect()})[0]
    again, _ = tile_jobs.build_tiles(spark, sf001, store=store, dataset_ids=[one])
    after = {r.tileset: r.n for r in again.groupBy("tileset").agg(F.count("*").alias("n"))
             .collect()}
    assert after == before


def test_features_stay_inside_tiles_and_layers(spark, sf001):
    cells = read_table(spark, sf001, "grid_cells")
    export = sc.export_projection(read_table(spark, sf001, "stored_facts"),
                                  read_table(spark, sf001, "dataset_catalog"), cells)
    feats = tl.tileset_features(export, cells, read_table(spark, sf001, "map_layers"))
    bad = feats.where((F.col("x0") < 0) | (F.col("y0") < 0) | (F.col("x1") > 4096)
                      | (F.col("y1") > 4096) | (F.col("x0") >= F.col("x1"))
                      | (F.col("y0") >= F.col("y1")) | (F.col("z") < 2) | (F.col("z") > 5))
    assert bad.count() == 0
    world = feats.where(~F.col("tileset").contains("-"))
    assert world.where(F.exists(F.map_values("attrs"), lambda v: v != F.floor(v))).count() == 0


def test_world_tileset_from_global_facts(spark, sf01):
    """Global datasets go to one world tileset whose attributes are floored mids."""
    from climagrid.plans import ingest_jobs

    facts = ingest_jobs.ingest_all_datasets(spark, sf01)
    tiles, _ = tile_jobs.build_tiles(spark, sf01, facts=facts)
    world = tiles.where(~F.col("tileset").contains("-"))
    assert world.count() > 0
    feats = vt.decode_tiles(world)
    allowed = read_table(spark, sf01, "map_layers").where("tileset_kind = 'world'") \
        .select("allowed_output").first()[0]
    cols = [c for c in allowed]
    assert all(c.endswith("_mid") for c in cols)
    rows = feats.select(*cols).collect()
    assert rows
    for r in rows:
        for v in r:
            assert v is None or v == int(v)
    regional = tiles.where(F.col("tileset").contains("-")).select("tileset").distinct().collect()
    assert all(t.tileset.endswith("-v3") for t in regional)


def test_tile_files_are_never_replaced(spark, sf001):
    """Writing the same tiles again is harmless; different tiles under the same names fail."""
    tiles, _ = tile_jobs.build_tiles(spark, sf001)
    out = f"{run_dir(spark, 'tile_rewrite_test')}/mvt"
    vt.write_tile_files(tiles, out)
    before = vt.read_tile_files(spark, out).count()
    vt.write_tile_files(tiles, out)
    assert vt.read_tile_files(spark, out).count() == before
    other = tiles.withColumn("tile", F.concat(F.col("tile"), F.col("tile")))
    with pytest.raises(Exception):
        vt.write_tile_files(other, out)
    assert vt.read_tile_files(spark, out).count() == before
