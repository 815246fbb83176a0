"""Comparing regional with global projections on the global grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.functions.keys import gcm_hash
from climagrid.operators.common import bounded_broadcast
from climagrid.operators.geometry import split_antimeridian
from climagrid.operators.scenarios import pivot_scenarios_max
from climagrid.schema import (BARREN_VALUE, ERROR_VALUE, GCM_NX, GCM_NY, GCM_STEP, MID_COLUMNS,
                              SCENARIOS)


def box_area(west: Column, south: Column, east: Column, north: Column) -> Column:
    """Area of a box in degrees on the unit sphere."""
    return F.radians(east - west) * (F.sin(F.radians(north)) - F.sin(F.radians(south)))


def comparable_datasets(catalog: DataFrame) -> DataFrame:
    """Global and regional datasets of the same measure: equal unit and last four id digits.

    Change datasets are left out.  Pairs are bounded by the catalog.
    """
    plain = catalog.where(~F.col("is_change"))
    sides = [plain.where(F.col("grid") == grid).select(F.col("id").alias(name), "unit",
                                                       (F.col("id") % 10000).alias("measure"))
             for grid, name in (("GCM", "global_id"), ("RCM", "regional_id"))]
    return sides[0].join(sides[1], ["unit", "measure"]).select("global_id", "regional_id")


def shared_areas(cells: DataFrame) -> DataFrame:
    """Each regional cell with the global cells (column i, row j) it overlaps and the area shared.

    A cell's box names the few columns and rows it can touch, so nothing is
    joined.
    """
    def touched(low: Column, high: Column, origin: float, count: int) -> Column:
        first, last = [F.floor((edge - F.lit(origin)) / F.lit(GCM_STEP)).cast("int") for edge in (low, high)]
        return F.explode(F.sequence(first, F.least(last, F.lit(count - 1))))

    west, south, east, north = (F.col(c) for c in ("west", "south", "east", "north"))
    edge_x, edge_y = F.col("i") * GCM_STEP - 180.0, F.col("j") * GCM_STEP - 90.0
    w, e = F.greatest(west, edge_x), F.least(east, edge_x + GCM_STEP)
    s, n = F.greatest(south, edge_y), F.least(north, edge_y + GCM_STEP)
    return (split_antimeridian(cells.where(F.col("grid") == "RCM"))
            .where((west < 180.0) & (south < 90.0))
            .withColumn("i", touched(west, east, -180.0, GCM_NX))
            .withColumn("j", touched(south, north, -90.0, GCM_NY))
            .where((w < e) & (s < n))
            .select("coordinate_hash", "i", "j", box_area(w, s, e, n).alias("area")))


def compare_models(facts: DataFrame, catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Regional values averaged over each global cell, beside the global value there.

    The mean is weighted by the area each regional cell shares with the global
    cell; ``covered`` is the part of the cell that such values cover.  Missing,
    error and barren values take no part.  All six levels travel in one row and
    are summed before the datasets are paired.
    """
    pairs = bounded_broadcast(comparable_datasets(catalog))

    def mids(side: str) -> DataFrame:
        ids = pairs.select(F.col(side).alias("dataset_id")).distinct()
        wide = pivot_scenarios_max(facts.join(F.broadcast(ids), "dataset_id", "left_semi"))
        return wide.select(F.col("dataset_id").alias(side), "coordinate_hash", *[
            F.when(~F.col(c).isin(ERROR_VALUE, BARREN_VALUE), F.col(c)).alias(c) for c in MID_COLUMNS])

    sums = []
    for c in MID_COLUMNS:
        sums.append(F.sum(F.col(c).cast("double") * F.col("area")).alias(f"total_{c}"))
        sums.append(F.sum(F.when(F.col(c).isNotNull(), F.col("area"))).alias(f"area_{c}"))
    lon, lat = F.col("i") * GCM_STEP - 179.25, F.col("j") * GCM_STEP - 89.25
    regional = (mids("regional_id").join(shared_areas(cells), "coordinate_hash")
                .groupBy("regional_id", "i", "j").agg(*sums)
                .join(pairs, "regional_id")
                .withColumn("lon", lon).withColumn("lat", lat)
                .withColumn("coordinate_hash", gcm_hash(F.col("lon"), F.col("lat"))))
    half = GCM_STEP / 2
    cell = box_area(F.col("lon") - half, F.col("lat") - half, F.col("lon") + half, F.col("lat") + half)
    levels = F.array(*[F.struct(F.lit(s).alias("warming_scenario"),
                                F.try_divide(F.col(f"total_{c}"), F.col(f"area_{c}")).alias("regional_mean"),
                                (F.col(f"area_{c}") / cell).alias("covered"),
                                F.col(c).alias("global_mid"))
                       for s, c in zip(SCENARIOS, MID_COLUMNS)])
    return (regional.join(mids("global_id"), ["global_id", "coordinate_hash"], "left")
            .select("global_id", "regional_id", "lon", "lat", F.inline(levels))
            .where(F.col("regional_mean").isNotNull()))
