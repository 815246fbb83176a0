"""Map regions: averages and percentiles of all cells of a layer, weighted by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions.keys import rcm_hash
from climagrid.functions.values import is_known_scenario, scenario_label
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.operators.comparison import box_area
from climagrid.operators.geometry import split_antimeridian
from climagrid.operators.ingest import catalog_files
from climagrid.operators.scenarios import absolute, pivot_scenarios_max
from climagrid.operators.tiling import layer_kind_of_grid
from climagrid.schema import BARREN_VALUE, ERROR_VALUE, MID_COLUMNS, PERCENTILE_COLUMNS, SCENARIOS

REGION = ["dataset_id", "layer", "warming_scenario"]


def valid_mids(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """The six mids of each catalogued dataset and cell as doubles; sentinels become NULL.

    Change datasets get absolute values.
    """
    kinds = bounded_broadcast(catalog.select(F.col("id").alias("dataset_id"), "grid", "is_change"))
    base = F.col(MID_COLUMNS[0])
    mids = [base] + [F.when(F.col("is_change"), absolute(F.col(c), base)).otherwise(F.col(c)) for c in MID_COLUMNS[1:]]
    return pivot_scenarios_max(facts.join(kinds, "dataset_id", "left_semi")).join(kinds, "dataset_id").select(
        "dataset_id", "grid", "coordinate_hash",
        *[F.when(~m.isin(ERROR_VALUE, BARREN_VALUE), m.cast("double")).alias(c) for m, c in zip(mids, MID_COLUMNS)])


def layer_shares(cells: DataFrame, layers: DataFrame) -> DataFrame:
    """(coordinate_hash, layer, share, layer_area): the area that each cell has in each layer's box.

    Regional cells lie in east and west layers, global ones in world layers.  A cell that crosses
    180 counts with both parts.
    """
    box = ("west", "south", "east", "north")
    boxes = bounded_broadcast(layers.select(
        "layer", F.when(F.col("tileset_kind") == "world", "world").otherwise("regional").alias("family"),
        *[F.col(c).alias(f"l_{c}") for c in box], box_area(*map(F.col, box)).alias("layer_area")))
    west, south = (F.greatest(F.col(c), F.col(f"l_{c}")) for c in box[:2])
    east, north = (F.least(F.col(c), F.col(f"l_{c}")) for c in box[2:])
    parts = split_antimeridian(cells, keep=("grid",)).withColumn("family", layer_kind_of_grid(F.col("grid")))
    return (parts.join(boxes, "family").where((west < east) & (south < north))
            .groupBy("coordinate_hash", "layer").agg(F.sum(box_area(west, south, east, north)).alias("share"),
                                                     F.first("layer_area").alias("layer_area"))
            .where("share > 0"))


def region_averages(facts: DataFrame, catalog: DataFrame, cells: DataFrame, layers: DataFrame) -> DataFrame:
    """Area-weighted mean of every dataset over each map layer and warming level.

    ``cells`` counts the values, ``covered`` is the part of the layer's box they cover.  All six levels
    of a cell travel in one row and are summed before the shuffle, so a task passes on one row
    per dataset and layer.
    """
    sums = []
    for c in MID_COLUMNS:
        share = F.when(F.col(c).isNotNull(), F.col("share"))
        sums += [F.count(share).alias(f"n_{c}"), F.sum(share).alias(f"share_{c}"),
                 F.sum(F.col(c) * F.col("share")).alias(f"total_{c}")]
    by_region = valid_mids(facts, catalog).join(layer_shares(cells, layers), "coordinate_hash").groupBy(
        "dataset_id", "layer").agg(F.first("layer_area").alias("layer_area"), *sums)
    levels = F.array(*[F.struct(
        F.lit(s).alias("warming_scenario"), F.col(f"n_{c}").alias("cells"),
        F.try_divide(F.col(f"total_{c}"), F.col(f"share_{c}")).alias("mean_value"),
        (F.col(f"share_{c}") / F.col("layer_area")).alias("covered")) for s, c in zip(SCENARIOS, MID_COLUMNS)])
    return by_region.select("dataset_id", "layer", F.inline(levels)).where("cells > 0")


def percentile_curves(pctl_rows: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each distinct percentile row's points of its distribution, and the rows whose points fall.

    ``curve`` holds (value, part) for the entries present: ``part`` of the outcomes are at or below
    ``value``.  It starts with part 0 at the lowest value and ends with part 1 at the highest.  Missing entries, sentinels included, are left out, and so are rows without any.
    A row whose values fall anywhere is no distribution; it goes to the second table instead.
    """
    files = catalog_files(catalog, None, "filename_pctl")
    entries = F.array(*[F.struct(F.col(c).cast("double").alias("value"), F.lit(int(c.split("_")[1]) / 100).alias("part"))
                        for c in PERCENTILE_COLUMNS])
    present = F.filter(entries, lambda e: e["value"].isNotNull() & ~F.isnan(e["value"])
                       & ~e["value"].isin(float(ERROR_VALUE), float(BARREN_VALUE)))
    rows = pctl_rows.join(files, "source_file").select(
        "dataset_id", rcm_hash(F.col("lon"), F.col("lat")).alias("coordinate_hash"),
        scenario_label(F.col("wl")).alias("warming_scenario"), present.alias("curve")
    ).where(is_known_scenario(F.col("warming_scenario")) & (F.size("curve") > 0)).distinct()
    falls = F.exists(F.sequence(F.lit(1), F.size("curve")), lambda i: F.get("curve", i)["value"] < F.get("curve", i - 1)["value"])
    falls = F.coalesce(falls, F.lit(False))
    end = lambda at, part: F.array(F.struct(F.element_at("curve", at)["value"].alias("value"), F.lit(part).alias("part")))
    whole = rows.where(~falls).withColumn("curve", F.concat(end(1, 0.0), "curve", end(-1, 1.0)))
    return whole, rows.where(falls)


def _curve_changes(curve: Column) -> Column:
    """Where a distribution jumps or bends: (value, jump, bend), to be added up over rows.

    Between two entries it rises evenly; entries with the same value, and the first and last
    one of a row with missing ends, make it jump.
    """
    def changes(i: Column) -> Column:
        low, high = F.get(curve, i - 1), F.get(curve, i)
        rise, width = high["part"] - low["part"], high["value"] - low["value"]
        flat = width <= F.abs(high["value"]) * 1e-9
        slope = F.when(flat, F.lit(0.0)).otherwise(F.try_divide(rise, width))
        change = lambda at, jump, bend: F.struct(at.alias("value"), jump.alias("jump"), bend.alias("bend"))
        return F.array(change(low["value"], F.lit(0.0), slope), change(high["value"], F.when(flat, rise).otherwise(F.lit(0.0)), -slope))

    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(curve) - 1), changes))


def region_percentiles(curves: DataFrame, cells: DataFrame, layers: DataFrame) -> DataFrame:
    """Percentiles 0, 10, ... 100 of all outcomes in each regional layer, weighted by area.

    The distribution of a region is the mean of its cells' distributions, which is again made of straight
    lines.  Their bends and jumps are summed per value, then run up in order of value: what a
    layer, dataset and level has of them is bounded by the cells of its box.
    """
    regional = layers.where(F.col("tileset_kind") != "world")
    weighted = materialized(curves.join(layer_shares(cells.where("grid = 'RCM'"), regional), "coordinate_hash"))
    share = F.col("share")
    totals = weighted.groupBy(*REGION).agg(
        F.sum("share").alias("total"), F.min(F.get("curve", 0)["value"]).alias("least"),
        F.max(F.element_at("curve", -1)["value"]).alias("most"))
    changes = (weighted.select(*REGION, "share", F.inline(_curve_changes(F.col("curve"))))
               .groupBy(*REGION, "value").agg(F.sum(F.col("jump") * share).alias("jump"), F.sum(F.col("bend") * share).alias("bend")))
    order = Window.partitionBy(*REGION).orderBy("value")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    sloped = changes.withColumn("slope", F.sum("bend").over(so_far)).withColumns({
        "before": F.lag("value").over(order), "slope_before": F.lag("slope").over(order)})
    risen = F.coalesce(F.col("slope_before") * (F.col("value") - F.col("before")), F.lit(0.0))
    heights = sloped.withColumn("height", F.sum(risen + F.col("jump")).over(so_far)).withColumn(
        "height_before", F.coalesce(F.lag("height").over(order), F.lit(0.0)))
    # A height that misses its goal by rounding alone has reached it.
    goal = lambda percent: (percent / 100 - 1e-9) * F.col("total")
    reached = F.filter(F.array(*[F.lit(p) for p in range(10, 100, 10)]),
                       lambda p: (goal(p) > F.col("height_before")) & (goal(p) <= F.col("height")))
    on_slope = F.col("before") + F.try_divide(goal(F.col("percentile")) - F.col("height_before"),
                                              F.when(F.col("slope_before") > 0, F.col("slope_before")))
    crossed = heights.join(totals, REGION).select("*", F.explode(reached).alias("percentile")).select(
        *REGION, "percentile", F.least("value", F.coalesce(on_slope, "value")).alias("value"))
    found = crossed.groupBy(*REGION, "percentile").agg(F.min("value").alias("value"))
    ends = totals.select(*REGION, F.inline(F.array(*[F.struct(F.lit(p).alias("percentile"), F.col(c).alias("value"))
                                                     for p, c in ((0, "least"), (100, "most"))])))
    return found.unionByName(ends)
