"""Places, regions and histories against plain loops over whole tables."""

import collections
import datetime
import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from climagrid.functions.keys import rcm_hash
from climagrid.operators import history, ingest, regions, spelling
from climagrid.plans import enrich_jobs, ingest_jobs, scenario_jobs, tile_jobs
from climagrid.schema import MID_COLUMNS, PERCENTILE_COLUMNS, RCM_VARIABLES, SCENARIOS
from climagrid.sources.tables import read_table

KEY = ["dataset_id", "coordinate_hash", "warming_scenario"]


def rows_of(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def edits(a, b):
    """Edit distance, one row of the table at a time."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def mids(tables, datasets=None):
    """dataset -> cell -> scenario -> mid without sentinels, absolute for change datasets."""
    kinds = {c["id"]: c["is_change"] for c in rows_of(tables, "dataset_catalog")}
    most = {}
    for r in rows_of(tables, "stored_facts") + rows_of(tables, "global_facts"):
        key = r["dataset_id"], r["coordinate_hash"], r["warming_scenario"]
        if key[0] in kinds and (datasets is None or key[0] in datasets) and r["mid_value"] is not None:
            most[key] = max(most.get(key, r["mid_value"]), r["mid_value"])
    out = collections.defaultdict(lambda: collections.defaultdict(dict))
    for (d, cell, s), value in most.items():
        base = most.get((d, cell, "0.5")) if kinds[d] and s != "0.5" else 0
        if s in SCENARIOS and base is not None and not {float(value), float(base)} & {-99999.0, -88888.0}:
            out[d][cell][s] = float(value + base)
    return out


def test_misspelt_addresses(spark, sf01, odd):
    plain = lambda s: None if s is None else s.strip().lower()
    for tables in (sf01, odd):
        places = [p for p in rows_of(tables, "gazetteer") if p["place_type"] in ("place", "locality")]
        exact = {(p["country"], p["city"]) for p in places}
        want = {}
        for a in rows_of(tables, "addresses"):
            if (a["country"], a["city"]) in exact:
                continue
            near = [] if a["city"] is None else [
                (n, p["rank"], p["place_id"], p["place_name"], p["long"], p["lat"]) for p in places
                if plain(p["country"]) == plain(a["country"]) and (n := edits(plain(a["city"]), plain(p["city"]))) <= 2]
            n, _, place, name, lon, lat = min(near, default=(None, None, None, "NOT FOUND", -9999.0, -9999.0))
            want[a["pf_id"]] = (a["city"], a["country"], place, name, lon, lat, n)
        assert {r[0]: tuple(r[1:]) for r in enrich_jobs.approximate_geocode(spark, tables).collect()} == want


def test_similar_names_finds_every_pair(spark):
    draw = np.random.default_rng(4)
    words = sorted({"".join(draw.choice(list("abé"), draw.integers(0, 8))) for _ in range(300)})
    df = spark.createDataFrame([("x", w) for w in words], "nation string, name string")
    got = {(r["name"], r["match"], r["edits"]) for r in spelling.similar_names(df, df).collect()}
    assert got == {(a, b, n) for a in words for b in words if (n := edits(a, b)) <= 2}


def km(lon, lat, lons, lats):
    lon, lat, lons, lats = map(np.radians, (lon, lat, lons, lats))
    a = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(a)))


@pytest.mark.parametrize("dataset", [40104, 20601, -1])
def test_nearest_valued_cell(spark, sf01, odd, dataset):
    for tables in (sf01, odd):
        best = collections.defaultdict(dict)
        for r in rows_of(tables, "stored_facts"):
            if r["dataset_id"] == dataset and r["mid_value"] is not None and r["warming_scenario"] in SCENARIOS:
                now = best[r["coordinate_hash"]]
                now[r["warming_scenario"]] = max(now.get(r["warming_scenario"], r["mid_value"]), r["mid_value"])
        cells = {c["coordinate_hash"]: c for c in rows_of(tables, "grid_cells")}
        valued = sorted(c for c, v in best.items() if c in cells and {float(x) for x in v.values()} - {-99999.0, -88888.0})
        lons, lats = (np.array([cells[c][k] for c in valued]) for k in ("lon", "lat"))
        own = {r.point_id: r.coordinate_hash for r in enrich_jobs.enrich_points(spark, tables, dataset).collect()}
        got = {r.point_id: r for r in enrich_jobs.nearest_valued_cell(spark, tables, dataset).collect()}
        assert set(got) == set(own)
        for p in rows_of(tables, "points"):
            r, cell, far = got[p["point_id"]], own[p["point_id"]], 0.0
            if cell is None or not valued:
                assert all(x is None for x in r[1:])
                continue
            if cell not in valued:
                apart = km(p["lon"], p["lat"], lons, lats)
                far, cell = min(((d, c) for d, c in zip(apart, valued) if d < apart.min() + 0.001), key=lambda x: x[1])
            assert r.coordinate_hash == cell and r.distance_km == pytest.approx(far, abs=1e-6)
            assert [r[m] for m in MID_COLUMNS] == [best[cell].get(s) for s in SCENARIOS]


@pytest.mark.parametrize("datasets", [(40104, 20201, 20601), (20601,)])
def test_climate_analogues(spark, sf01, odd, datasets):
    for tables in (sf01, odd):
        values = mids(tables, datasets)
        cells = {c["coordinate_hash"]: (c["lon"], c["lat"]) for c in rows_of(tables, "grid_cells")}
        places = sorted(c for c in cells if all("0.5" in values[d].get(c, ()) for d in datasets))
        base = np.array([[values[d][c]["0.5"] for d in datasets] for c in places])
        spread = base.std(axis=0)
        got = {r.point_id: r for r in enrich_jobs.climate_analogues(spark, tables, datasets).collect()}
        own = {r.point_id: r.coordinate_hash for r in enrich_jobs.enrich_points(spark, tables).collect()}
        assert set(got) == set(own)
        for point, cell in own.items():
            future = [values[d].get(cell, {}).get("2.0") for d in datasets]
            if None in future:
                assert all(x is None for x in got[point][1:])
                continue
            apart = np.sqrt((((base - future) / spread)[:, spread > 0] ** 2).sum(axis=1))
            first = places[int(np.argmax(apart <= apart.min() + 1e-9))]
            assert got[point].analogue_hash == first and got[point].distance == pytest.approx(apart.min(), abs=1e-8)
            assert (got[point].lon, got[point].lat) == cells[first]


def shares(tables, world):
    """(cell, layer) -> shared area on the unit sphere, and the area of each layer."""
    area = lambda w, s, e, n: max(0, math.radians(e - w)) * max(0, math.sin(math.radians(n)) - math.sin(math.radians(s)))
    out, whole = {}, {}
    for layer in rows_of(tables, "map_layers"):
        if (layer["tileset_kind"] == "world") != world:
            continue
        whole[layer["layer"]] = area(*[layer[k] for k in ("west", "south", "east", "north")])
        for c in rows_of(tables, "grid_cells"):
            if (c["grid"] == "GCM") == world:
                total = 0
                for turn in (-360, 0, 360):
                    w, e = max(c["west"] + turn, layer["west"], -180), min(c["east"] + turn, layer["east"], 180)
                    s, n = max(c["south"], layer["south"], -90), min(c["north"], layer["north"], 90)
                    total += area(w, s, e, n) if w < e and s < n else 0
                if total > 0:
                    out[c["coordinate_hash"], layer["layer"]] = total
    return out, whole


def test_region_averages(spark, sf01, odd):
    for tables in (sf01, odd):
        values, grids = mids(tables), {c["id"]: c["grid"] for c in rows_of(tables, "dataset_catalog")}
        want = {}
        for world in (False, True):
            share, whole = shares(tables, world)
            by_cell = collections.defaultdict(list)
            for (cell, layer), a in share.items():
                by_cell[cell].append((layer, a))
            sums = collections.defaultdict(lambda: [0, 0.0, 0.0])
            for d, of in values.items():
                for cell, levels in of.items():
                    for layer, a in by_cell[cell]:
                        for s, v in levels.items():
                            x = sums[d, layer, s]
                            x[0], x[1], x[2] = x[0] + 1, x[1] + a, x[2] + a * v
            want |= {k: (n, total / a, a / whole[k[1]]) for k, (n, a, total) in sums.items()}
        got = {tuple(r[:3]): tuple(r[3:]) for r in scenario_jobs.region_averages(spark, tables).collect()}
        assert set(got) == set(want) and {grids[k[0]] for k in got} == {"RCM", "GCM"}
        for k, v in want.items():
            assert got[k] == pytest.approx(v, rel=1e-9)


def test_region_percentiles(spark, sf01, odd):
    for tables in (sf01, odd):
        share, _ = shares(tables, False)
        layers = collections.defaultdict(list)
        for (cell, layer), a in share.items():
            layers[cell].append((layer, a))
        whole, falling = regions.percentile_curves(read_table(spark, tables, "pctl_rows"), read_table(spark, tables, "dataset_catalog"))
        assert falling.isEmpty()
        groups = collections.defaultdict(list)
        for r in whole.collect():
            for layer, a in layers[r.coordinate_hash]:
                groups[r.dataset_id, layer, r.warming_scenario].append((a, [(p.value, p.part) for p in r.curve[1:-1]]))
        got = collections.defaultdict(dict)
        for r in scenario_jobs.region_percentiles(spark, tables).collect():
            got[r.dataset_id, r.layer, r.warming_scenario][r.percentile] = r.value
        assert set(got) == set(groups)
        for key, curves in groups.items():
            def height(v, strict):
                """The part of outcomes up to ``v``, or below it."""
                total = 0
                for a, points in curves:
                    xs, ps = zip(*points)
                    if v < xs[0] or strict and v == xs[0]:
                        continue
                    if v > xs[-1] or v == xs[-1] and not strict:
                        total += a
                        continue
                    i = max(j for j, x in enumerate(xs) if x < v or x == v and not strict)
                    total += a * (ps[i] + (ps[i + 1] - ps[i]) * (v - xs[i]) / (xs[i + 1] - xs[i]))
                return total / sum(a for a, _ in curves)

            found = got[key]
            assert sorted(found) == list(range(0, 101, 10))
            assert found[0] == min(p[0][0] for _, p in curves) and found[100] == max(p[-1][0] for _, p in curves)
            for p in range(10, 100, 10):
                assert height(found[p], True) <= p / 100 + 1e-6 and height(found[p], False) >= p / 100 - 1e-6


def test_falling_percentiles_are_set_aside(spark, sf001):
    catalog = read_table(spark, sf001, "dataset_catalog")
    file = catalog.where("filename_pctl IS NOT NULL").first()["filename_pctl"]
    row = lambda lon, *values: (file, 1.0, 10.0, lon, *map(float, values))
    nan = float("nan")
    rows = spark.createDataFrame(
        [row(10.0, *range(11)), row(10.2, 5, 4, *[nan] * 9), row(10.4, *[-99999] * 11), row(10.6, 3, -88888, 3, *[nan] * 8),
         row(10.0, *range(11))], "source_file string, wl double, lat double, lon double, " + ", ".join(f"{c} double" for c in PERCENTILE_COLUMNS))
    whole, falling = regions.percentile_curves(rows, catalog)
    assert sorted(len(r.curve) for r in whole.collect()) == [4, 13]
    assert [[p.value for p in r.curve] for r in falling.collect()] == [[5.0, 4.0]]


def table(df):
    return sorted((tuple(r) for r in df.select(*KEY, *history.VALUES).collect()), key=str)


def test_delivery_history(spark, sf001, odd):
    for tables in (sf001, odd):
        cube, gcm, catalog = (read_table(spark, tables, t) for t in ("cube_rows", "gcm_rows", "dataset_catalog"))
        kept = ingest_jobs.delivery_history(spark, tables).cache()
        times = sorted({r[0] for rows in (cube, gcm) for r in rows.select("delivered_at").distinct().collect()})
        assert table(kept.where("valid_to IS NULL")) == table(ingest.all_statistics(cube, gcm, catalog))
        for time in (times[0], times[len(times) // 2], times[-2]):
            known = [rows.where(F.col("delivered_at") <= F.lit(time)) for rows in (cube, gcm)]
            assert table(history.as_of(kept, time)) == table(ingest.all_statistics(*known, catalog))
        spans = collections.defaultdict(list)
        for r in kept.collect():
            spans[tuple(r[k] for k in KEY)].append((r.valid_from, r.valid_to, [r[v] for v in history.VALUES]))
        for found in spans.values():
            found.sort(key=lambda s: s[0])
            for (_, end, old), (start, _, new) in zip(found, found[1:]):
                assert end is not None and (end < start or end == start and old != new)


def made_up_deliveries(spark, catalog, rows):
    """The only entry of a whole-number regional dataset, and cube rows of its file for (day, lon, values)."""
    entry = catalog.where("grid = 'RCM' AND unit <> 'z-score'").orderBy("id").limit(1)
    file = entry.first()["filename"]
    schema = "source_file string, delivered_at timestamp, wl double, lat double, lon double, " + ", ".join(
        f"{c} double" for c in RCM_VARIABLES)
    cube = [(file, day and datetime.datetime(2025, 1, day), 1.0, 10.0, lon, *map(float, values)) for day, lon, values in rows]
    return entry, spark.createDataFrame(cube, schema).repartition(4)


def cell_shuffles(df):
    """Shuffles by cell in the plan of a table that has not been computed yet: lines of the plan from each to the next."""
    found = []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        if "Exchange hashpartitioning" in line and "coordinate_hash" in line:
            found.append([])
        if found:
            found[-1].append(line)
    return found


def test_redelivery_with_repeated_and_missing_rows(spark, sf001):
    nan = float("nan")
    entry, cube = made_up_deliveries(spark, read_table(spark, sf001, "dataset_catalog"), [
        (1, 10.0, [5] * 4), (2, 10.0, [7] * 4), (2, 10.0, [9] * 4), (3, 10.0, [9] * 4),  # same as the larger repeat
        (2, 10.2, [1, nan, nan, 3]), (2, 10.2, [nan, 2, 2, nan]), (3, 10.2, [1, 2, 2, 3]),  # same, from two halves
        (3, 10.4, [1] * 4), (1, 10.6, [4] * 4), (1, 10.8, [1] * 4), (3, 10.8, [4] * 4),  # added, removed, changed
        (None, 11.0, [1] * 4)])  # without a time: neither old nor new, so counted as added and as removed
    found = ingest.redelivery_changes(cube, entry)
    assert len(cell_shuffles(found)) == 1
    assert [tuple(r)[1:] for r in found.collect()] == [("1.0", 2, 2, 2, 1, 3)]


def test_history_with_repeated_and_missing_rows(spark, sf001):
    nan = float("nan")
    entry, cube = made_up_deliveries(spark, read_table(spark, sf001, "dataset_catalog"), [
        (1, 10.0, [5] * 4), (2, 10.0, [7] * 4), (2, 10.0, [9] * 4), (3, 10.0, [9] * 4),  # the larger repeat counts
        (1, 10.2, [1] * 4), (3, 10.2, [1] * 4),  # gone for a while
        (2, 10.4, [2, nan, nan, nan]), (2, 10.4, [nan, 2, 2, 2]), (3, 10.4, [2] * 4),  # whole from two halves
        (None, 11.0, [1] * 4)])  # held at no time
    kept = history.delivery_history(cube, read_table(spark, sf001, "gcm_rows"), entry)
    per_delivery = cell_shuffles(kept)[0]
    assert not any("Join" in line for line in per_delivery)
    cells = {r.key: r.lon for r in cube.select("lon", rcm_hash(F.col("lon"), F.col("lat")).alias("key")).collect()}
    days = lambda r: tuple(t and t.day for t in (r.valid_from, r.valid_to))
    assert sorted((cells[r.coordinate_hash], int(r.mid_value), *days(r)) for r in kept.collect()) == [
        (10.0, 5, 1, 2), (10.0, 9, 2, None), (10.2, 1, 1, 2), (10.2, 1, 3, None), (10.4, 2, 2, None)]


def test_tile_differences(spark, sf01, odd):
    for tables in (sf01, odd):
        cube, catalog = read_table(spark, tables, "cube_rows"), read_table(spark, tables, "dataset_catalog")
        known = {r.filename for r in catalog.where("grid = 'RCM'").collect()}
        times = collections.defaultdict(set)
        for r in cube.select("source_file", "delivered_at").distinct().collect():
            if r.source_file in known:
                times[r.source_file].add(r.delivered_at)
        facts = []
        for place in (-1, -2):
            one = spark.createDataFrame([(f, sorted(t)[place]) for f, t in times.items() if len(t) > 1], "source_file string, delivered_at timestamp")
            rows = cube.join(one, ["source_file", "delivered_at"], "left_semi")
            facts.append({tuple(r[k] for k in KEY): tuple(r[v] for v in history.VALUES)
                          for r in ingest.regional_statistics(rows, catalog).collect()})
        changed = {k[:2] for k in {*facts[0], *facts[1]} if facts[0].get(k) != facts[1].get(k)}
        tiles = collections.defaultdict(set)
        for r in tile_jobs.tile_cover(spark, tables).collect():
            tiles[r.coordinate_hash].add((r.z, r.x, r.y))
        want = collections.Counter((d, *tile) for d, cell in changed for tile in tiles[cell])
        assert {tuple(r[:4]): r.cells for r in ingest_jobs.tile_differences(spark, tables).collect()} == want
