"""Connected areas and merged tile features against cell-by-cell and pixel-by-pixel versions."""

import collections
import random

import pytest

from climagrid.functions.keys import rcm_hash
from climagrid.operators import areas, merging
from climagrid.plans import tile_jobs
from pyspark.sql import functions as F

FEATURE = ("tileset string, z int, x int, y int, layer string, x0 int, y0 int, x1 int, y1 int, "
           "attrs map<string,double>")


def flooded(classes):
    """(cells, class) of each connected area of ``classes``: (column, row) -> class."""
    left, found = set(classes), []
    while left:
        area, edge = set(), [min(left)]
        while edge:
            i, j = cell = edge.pop()
            if cell in left:
                left.remove(cell)
                area.add(cell)
                edge += [n for n in (((i + 1) % 1800, j), ((i - 1) % 1800, j), (i, j + 1), (i, j - 1))
                         if n in left and classes[n] == classes[cell]]
        found.append((area, classes[cell]))
    return found


def described(cells, name):
    row, column = min((j, i) for i, j in cells)
    columns = {i for i, _ in cells}
    spans = []
    for west in columns:
        far = max((i - west) % 1800 for i in columns)
        spans.append((far, west, (west + far) % 1800))
    _, west, east = min(spans)
    return (column, row, name, len(cells), row, max(j for _, j in cells), west, east)


@pytest.mark.parametrize("seed", range(4))
def test_connected_areas(spark, seed):
    draw = random.Random(seed)
    maps = {}
    for d, s in ((1, "0.5"), (1, "1.0"), (2, "0.5")):
        columns = [*range(1790, 1800), *range(0, 12)] if seed < 3 else range(1800)
        rows = range(20) if seed < 3 else range(3)
        maps[d, s] = {(i, j): draw.choice("aaab") for i in columns for j in rows if draw.random() < (0.8 if seed < 3 else 0.97)}
    if seed == 3:
        maps[2, "0.5"] = {(i, 5): "ring" for i in range(1800)}
    df = spark.createDataFrame([(d, s, i, j, c) for (d, s), cells in maps.items() for (i, j), c in cells.items()],
                               "dataset_id int, warming_scenario string, i int, j int, class string").repartition(5)
    lon, lat = (lambda i: (2 * i - 1798) / 10), (lambda j: (2 * j - 900) / 10)
    places = {(lon(i), lat(j)) for cells in maps.values() for i, j in cells}
    keys = {(r.lon, r.lat): r.key for r in spark.createDataFrame(sorted(places), "lon double, lat double").select(
        "lon", "lat", rcm_hash(F.col("lon"), F.col("lat")).alias("key")).collect()}
    want = []
    for (d, s), cells in maps.items():
        for area, name in flooded(cells):
            i, j, name, n, south, north, west, east = described(area, name)
            want.append((d, s, keys[lon(i), lat(j)], name, n, lat(south), lat(north), lon(west), lon(east)))
    assert sorted(tuple(r) for r in areas.connected_areas(df).collect()) == sorted(want)


def by_pixel(features):
    """The merged boxes of features, found by painting their pixels."""
    painted = collections.defaultdict(lambda: collections.defaultdict(set))
    for *tile, x0, y0, x1, y1, attrs in features:
        for y in range(y0, y1):
            painted[(*tile, tuple(sorted(attrs.items())))][y].update(range(x0, x1))
    out = []
    for key, rows in painted.items():
        open_boxes = {}
        for y in range(min(rows), max(rows) + 2):
            columns = rows.get(y, set())
            runs = set()
            for x in columns:
                if x - 1 not in columns:
                    end = x
                    while end in columns:
                        end += 1
                    runs.add((x, end))
            for run in [r for r in open_boxes if r not in runs]:
                out.append((*key[:-1], run[0], open_boxes.pop(run), run[1], y, key[-1]))
            for run in runs:
                open_boxes.setdefault(run, y)
    return sorted(out)


def plain(df):
    return sorted((*r[:-1], tuple(sorted(r[-1].items()))) for r in df.select(
        *merging.TILE_LAYER, "x0", "y0", "x1", "y1", "attrs").collect())


def test_merged_boxes_cover_the_same_pixels(spark):
    draw = random.Random(1)
    rows = []
    for _ in range(400):
        x, y = draw.randrange(30), draw.randrange(30)
        attrs = {"a": float(draw.randrange(2)), "b": 1.0} if draw.random() < 0.8 else {}
        if draw.random() < 0.5:
            attrs = dict(reversed(attrs.items()))
        rows.append((f"t{draw.randrange(2)}", 2, 0, draw.randrange(2), "l", x, y, x + draw.randint(1, 6), y + draw.randint(1, 6), attrs))
    df = spark.createDataFrame(rows + rows[:50], FEATURE)
    merged = merging.merge_features(df)
    assert plain(merged) == by_pixel(rows)
    report = merging.merge_report(df, merged).collect()
    assert sum(r.features_before for r in report) == 450 and sum(r.features_after for r in report) == merged.count()


def test_merging_shuffles_once(spark):
    df = spark.createDataFrame([("t", 2, 0, 0, "l", 0, 0, 1, 1, {"a": 1.0})], FEATURE)
    plan = merging.merge_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_merging_of_zeros_missing_numbers_and_missing_keys(spark):
    nan = float("nan")
    box = lambda x, attrs, layer="l": ("t", 2, 0, 0, layer, x, 0, x + 1, 1, attrs)
    rows = [box(0, {"a": -0.0}), box(1, {"a": 0.0}), box(5, {"a": nan}), box(6, {"a": nan}), box(10, {"a": None}),
            box(11, {"a": None}), box(20, {}), box(21, {}), box(30, None), box(31, {"a": 1.0}, None)]
    merged = merging.merge_features(spark.createDataFrame(rows, FEATURE).repartition(3)).collect()
    assert sorted((r.x0, r.x1, str(r.attrs)) for r in merged) == [
        (0, 2, "{'a': 0.0}"), (5, 7, "{'a': nan}"), (10, 12, "{'a': None}"), (20, 22, "{}")]


def test_merged_tiles_of_the_stored_datasets(spark, sf001):
    merged, report = tile_jobs.run_merged_features(spark, sf001)
    facts = tile_jobs.read_table(spark, sf001, "stored_facts").unionByName(tile_jobs.read_table(spark, sf001, "global_facts"))
    before = tile_jobs._tile_features(spark, sf001, facts).select(*merging.TILE_LAYER, "x0", "y0", "x1", "y1", "attrs")
    assert plain(merged) == by_pixel([tuple(r) for r in before.collect()])
    assert report.where("features_after > features_before").isEmpty()
