"""Connected areas of equal legend class on the regional lattice."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions.keys import rcm_hash
from climagrid.functions.values import is_known_scenario, quantize, scenario_label
from climagrid.operators import ingest as ing
from climagrid.operators.common import bounded_broadcast
from climagrid.operators.scenarios import absolute
from climagrid.operators.tiling import legend_class
from climagrid.schema import RCM_LAT0, RCM_LON0, RCM_NX, RCM_NY, SCENARIOS
from climagrid.session import ship_package

MAP = ["dataset_id", "warming_scenario"]
AREA = ("dataset_id int, warming_scenario string, class string, first_column int, first_row int, cells long, "
        "last_row int, west int, east int")


def cell_classes(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Legend class per dataset, level and cell (column i, row j) of scanned regional files.

    A file's name is its dataset's id, and all files of a dataset form one map.  Values follow
    the rules of the ingest; those of change datasets are made absolute.
    """
    named = rows.withColumn("source_file", F.regexp_extract("source_file", r"([0-9]+)\.nc$", 1))
    files = ing.catalog_files(catalog.withColumn("filename", F.col("id").cast("string")), "RCM")
    place = lambda c, first: F.rint((F.col(c) - first) / 0.2).cast("int")
    facts = ing.map_variables(ing.drop_empty_cells(ing.tag_dataset(named, files))).select(
        "dataset_id", place("lon", RCM_LON0).alias("i"), place("lat", RCM_LAT0).alias("j"),
        scenario_label(F.col("wl")).alias("warming_scenario"), quantize(F.col("mid"), F.col("unit")).alias("mid"))
    levels = [f"mid_{n}" for n in range(len(SCENARIOS))]
    wide = facts.where(is_known_scenario(F.col("warming_scenario"))).groupBy("dataset_id", "i", "j").agg(
        *[F.max(F.when(F.col("warming_scenario") == s, F.col("mid"))).alias(c) for s, c in zip(SCENARIOS, levels)])
    legends = bounded_broadcast(catalog.select(F.col("id").alias("dataset_id"), "grid", "is_change", "legend_stops", "legend_colors"))
    base = F.col(levels[0])
    values = [base] + [F.when(F.col("is_change"), absolute(F.col(c), base)).otherwise(F.col(c)) for c in levels[1:]]
    each = F.array(*[F.struct(F.lit(s).alias("warming_scenario"), v.cast("decimal(7,1)").alias("value"))
                     for s, v in zip(SCENARIOS, values)])
    name, _ = legend_class(F.col("value"), F.col("grid"), F.col("legend_stops"), F.col("legend_colors"))
    return (wide.join(legends, "dataset_id").select("dataset_id", "i", "j", "grid", "legend_stops", "legend_colors", F.inline(each))
            .select(*MAP, "i", "j", name.alias("class")).where("class IS NOT NULL"))


def class_runs(classes: DataFrame) -> DataFrame:
    """Unbroken runs of one class along each lattice row: columns i0 to i1."""
    row = Window.partitionBy(*MAP, "j").orderBy("i")
    goes_on = (F.lag("i").over(row) == F.col("i") - 1) & (F.lag("class").over(row) == F.col("class"))
    return (classes.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(row))
            .groupBy(*MAP, "j", "run").agg(F.first("class").alias("class"), F.min("i").alias("i0"), F.max("i").alias("i1")))


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each of n runs' component, given linked pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        lower = label.copy()
        np.minimum.at(lower, label[a], low)
        np.minimum.at(lower, label[b], low)
        while not np.array_equal(lower, lower[lower]):
            lower = lower[lower]
        if np.array_equal(lower, label):
            return label
        label = lower


def _areas(runs: pd.DataFrame) -> pd.DataFrame:
    """The connected areas of one map.  Runs touch if they share a column in neighbouring rows, or
    meet where the lattice closes at longitude 180."""
    kind = pd.factorize(runs["class"], sort=True)[0].astype(np.int64)
    runs = runs.assign(kind=kind).sort_values(["kind", "j", "i0"], ignore_index=True)
    kind, j, i0, i1 = (runs[c].to_numpy(np.int64) for c in ("kind", "j", "i0", "i1"))
    place = lambda row, column: (kind * (RCM_NY + 1) + row) * RCM_NX + column
    starts, ends = place(j, i0), place(j, i1)
    first, stop = np.searchsorted(ends, place(j + 1, i0)), np.searchsorted(starts, place(j + 1, i1), "right")
    count = np.maximum(stop - first, 0)
    below = np.repeat(np.arange(len(runs)), count)
    above = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    closing = np.flatnonzero(i1 == RCM_NX - 1)
    opening = np.searchsorted(starts, place(j, 0)[closing])
    meets = (opening < len(runs)) & (starts[np.minimum(opening, len(runs) - 1)] == place(j, 0)[closing])
    area = _components(len(runs), np.append(below, closing[meets]), np.append(above, opening[meets]))

    # The widest gap between an area's columns is what its span leaves out.
    order = np.lexsort((i0, area))
    part, low = area[order], i0[order]
    reach = np.maximum.accumulate(i1[order] + part * RCM_NX) - part * RCM_NX
    is_first = np.append(True, part[1:] != part[:-1])
    last = np.append(np.flatnonzero(is_first)[1:] - 1, len(part) - 1)
    before = np.where(is_first, 0, np.append(0, reach[:-1]))
    before[is_first] = reach[last]
    gap = low - before - 1 + np.where(is_first, RCM_NX, 0)
    widest = np.lexsort((low, -gap, part))[np.flatnonzero(is_first)]
    out = runs.assign(area=area, n=i1 - i0 + 1).groupby("area", sort=True).agg(
        **{"class": ("class", "first"), "first_column": ("i0", "first"), "first_row": ("j", "first"), "cells": ("n", "sum"),
           "last_row": ("j", "max")})
    return out.assign(west=low[widest], east=before[widest], dataset_id=runs["dataset_id"].iloc[0],
                      warming_scenario=runs["warming_scenario"].iloc[0])


def connected_areas(classes: DataFrame) -> DataFrame:
    """Every largest connected set of cells of one class, per dataset and warming level.

    Cells are connected over lattice edges, also across longitude 180, not over corners.  An area is
    named by its southernmost cell (of these, the westernmost).  ``west`` to ``east`` is the shortest eastward span
    that holds its cells.  Runs are found by Spark; those of one map, whose number the lattice
    bounds, are linked in one task.
    """
    ship_package(classes.sparkSession)
    areas = class_runs(classes).groupBy(*MAP).applyInPandas(lambda runs: _areas(runs)[[f.split()[0] for f in AREA.split(", ")]], AREA)
    lon = lambda c: (F.col(c) * 2 + round(RCM_LON0 * 10)) / 10.0
    lat = lambda c: (F.col(c) * 2 + round(RCM_LAT0 * 10)) / 10.0
    return areas.select(*MAP, rcm_hash(lon("first_column"), lat("first_row")).alias("coordinate_hash"), "class", "cells",
                        lat("first_row").alias("south"), lat("last_row").alias("north"),
                        lon("west").alias("west"), lon("east").alias("east"))


def hot_regions(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Connected areas of one legend class in scanned regional files."""
    return connected_areas(cell_classes(rows, catalog))
