"""GeoJSON feature lines and grid replacement, checked row by row."""

import json
import os

import pytest
from pyspark.sql import functions as F

from climagrid.operators import maintenance as mt
from climagrid.operators import scenarios as sc
from climagrid.plans import store_jobs, tile_jobs
from climagrid.schema import WIDE_COLUMNS
from climagrid.session import run_dir
from climagrid.sources import geojson as gj
from climagrid.sources.tables import read_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_feature_lines(spark, odd):
    feats, out_dir = tile_jobs.export_features(spark, odd)
    cells = {r.coordinate_hash: r for r in read_table(spark, odd, "grid_cells").collect()}
    export = sc.export_projection(read_table(spark, odd, "stored_facts"),
                                  read_table(spark, odd, "dataset_catalog"),
                                  read_table(spark, odd, "grid_cells"))
    want = {(r.dataset_id, r.coordinate_hash, r.occurrence): r for r in export.collect()}
    got = feats.collect()
    assert len(got) == len(want)
    for row in got:
        obj = json.loads(row.feature)
        assert list(obj) == ["type", "geometry", "properties"] and obj["type"] == "Feature"
        assert list(obj["properties"]) == WIDE_COLUMNS
        exp = want[(row.dataset_id, row.coordinate_hash, row.occurrence)]
        for c in WIDE_COLUMNS:
            v = exp[c]
            assert obj["properties"][c] == (None if v is None else float(v))
        cell = cells[row.coordinate_hash]
        geom = obj["geometry"]
        rings = ([geom["coordinates"][0]] if geom["type"] == "Polygon"
                 else [p[0] for p in geom["coordinates"]])
        assert (geom["type"] == "MultiPolygon") == (cell.east > 180 or cell.west < -180)
        for ring in rings:
            assert ring[0] == ring[-1] and len(ring) == 5
            (w, n), (w2, s), (e, s2), (e2, n2) = ring[:4]
            assert w == w2 and e == e2 and s == s2 and n == n2 and w < e and s < n
            if geom["type"] == "Polygon":
                assert (w, s, e, n) == (cell.west, cell.south, cell.east, cell.north)
            else:
                assert -180 <= w and e <= 180 and -90 <= s and n <= 90
    # Lines are stored per version and dataset.
    root = _local(out_dir)
    assert os.listdir(root) == ["version=v3"]
    live = gj.live_lines(spark, out_dir)
    assert {r.dataset_id for r in live.select("dataset_id").distinct().collect()} == \
        {d for d, _h, _o in want}
    assert {r.version for r in live.select("version").distinct().collect()} == {"v3"}


def test_rewrite_replaces_dataset_files(spark, sf001):
    """Exporting again replaces each dataset's lines as a whole; old files are kept, unread."""
    out_dir = f"{run_dir(spark, 'geojson_test')}/features"
    tile_jobs.export_features(spark, sf001, out_dir=out_dir)
    lines = gj.live_lines(spark, out_dir).count()
    first = sorted(r.value for r in gj.live_lines(spark, out_dir).collect())
    tile_jobs.export_features(spark, sf001, out_dir=out_dir)
    assert gj.live_lines(spark, out_dir).count() == lines
    assert sorted(r.value for r in gj.live_lines(spark, out_dir).collect()) == first


def test_replace_grid_refuses_dangling_facts(spark, sf001):
    cells = read_table(spark, sf001, "grid_cells")
    facts = read_table(spark, sf001, "stored_facts")
    used = facts.join(cells.where(F.col("grid") == "RCM"), "coordinate_hash", "left_semi") \
        .select("coordinate_hash").first()[0]
    smaller = cells.where((F.col("grid") == "RCM") & (F.col("coordinate_hash") != used))
    with pytest.raises(ValueError):
        mt.replace_grid(cells, smaller, facts, "RCM")
    rebuilt = store_jobs.replace_grid(spark, sf001)
    assert sorted(r.coordinate_hash for r in rebuilt.collect()) == \
        sorted(r.coordinate_hash for r in cells.collect())


def test_lattice_holds_every_stored_cell(spark, odd):
    cells = tile_jobs.lattice_cells(spark, odd)
    counts = {(r.grid, r.in_table, r.on_lattice): r["count"]
              for r in cells.groupBy("grid", "in_table", "on_lattice").count().collect()}
    assert counts[("RCM", True, True)] + counts[("RCM", False, True)] == 1800 * 901
    assert counts[("GCM", True, True)] + counts[("GCM", False, True)] == 240 * 120
    table = read_table(spark, odd, "grid_cells")
    assert counts[("RCM", True, True)] + counts[("GCM", True, True)] == table.count()
    assert not any(on is False for (_g, _t, on) in counts)
    matched = cells.where("in_table").join(
        table.select("coordinate_hash", *[F.col(c).alias(f"t_{c}") for c in
                                          ("lon", "lat", "west", "south", "east", "north")]),
        "coordinate_hash")
    worst = matched.select(*[F.max(F.abs(F.col(c) - F.col(f"t_{c}"))).alias(c) for c in
                             ("lon", "lat", "west", "south", "east", "north")]).first()
    assert all(v < 1e-6 for v in worst)
