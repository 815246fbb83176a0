"""Merging neighbouring tile features with equal values into larger boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions.keys import normalize_zero

TILE_LAYER = ["tileset", "z", "x", "y", "layer"]
SPREAD = [*TILE_LAYER, "values_hash"]
GROUP = [*SPREAD, "values"]


def merge_spans(boxes: DataFrame, keys: Sequence[str], low: str, high: str) -> DataFrame:
    """Spans ``low`` to ``high`` with equal ``keys`` that overlap or touch, as one each.

    A merged span starts where no earlier one reaches, and ends where those before the next start end.
    """
    order = Window.partitionBy(*keys).orderBy(low, high)
    reach = F.max(high).over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = F.max(high).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    starts = (boxes.select(*keys, low, reach.alias("reach"), last.alias("last"))
              .where(F.col("reach").isNull() | (F.col(low) > F.col("reach"))))
    end = F.coalesce(F.lead("reach").over(Window.partitionBy(*keys).orderBy(low)), F.col("last"))
    return starts.select(*keys, low, end.alias(high))


def merge_features(features: DataFrame) -> DataFrame:
    """Features of one tile layer with equal ``attrs`` as the fewest rows-of-pixels boxes.

    The boxes of such a group cover exactly the pixels that it covered before, without overlap:
    each pixel row is cut into its longest runs, and equal runs in successive rows form one box.
    Cells of one lattice row are merged first, which leaves few boxes to cut where others begin or end.
    Features without attributes or without a part of their tile layer's key are left out.
    One shuffle by tile, layer and hash of the values serves all steps; what it brings together is
    bounded by the pixels of a tile.  The values themselves cannot serve as its key: Spark groups by
    a normalised form of doubles, does not recognise the partitioning and would shuffle for each step.
    """
    attrs = F.transform_values("attrs", lambda _, value: normalize_zero(value))
    boxes = features.dropna(subset=[*TILE_LAYER, "attrs"]).select(
        *TILE_LAYER, F.array_sort(F.map_entries(attrs)).alias("values"), "x0", "y0", "x1", "y1")
    spread = boxes.withColumn("values_hash", F.hash("values")).repartition(*SPREAD)
    rows = merge_spans(spread, [*GROUP, "y0", "y1"], "x0", "x1")
    group = Window.partitionBy(*GROUP)
    edges = F.array_union(F.collect_set("y0").over(group), F.collect_set("y1").over(group))
    inside = F.array_sort(F.filter("edges", lambda e: (e >= F.col("y0")) & (e <= F.col("y1"))))
    strips = F.transform(F.slice("inside", 1, F.size("inside") - 1), lambda e, i: F.struct(
        e.alias("top"), F.get("inside", i + 1).alias("bottom")))
    cut = rows.withColumn("edges", edges).withColumn("inside", inside).select(*GROUP, "x0", "x1", F.inline(strips))
    runs = merge_spans(cut, [*GROUP, "top", "bottom"], "x0", "x1")
    merged = merge_spans(runs, [*GROUP, "x0", "x1"], "top", "bottom")
    return merged.select(*TILE_LAYER, "x0", F.col("top").alias("y0"), "x1", F.col("bottom").alias("y1"),
                         F.map_from_entries("values").alias("attrs"))


def merge_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Features and estimated KiB per tile layer before and after merging.

    A feature takes about 20 bytes, and each of its values 12, as in the layer budget.
    """
    def sizes(features: DataFrame, name: str) -> DataFrame:
        kib = F.sum(20 + 12 * F.size("attrs")) / 1024.0
        return features.groupBy(*TILE_LAYER).agg(F.count("*").alias(f"features_{name}"), kib.alias(f"kib_{name}"))

    return sizes(before, "before").join(sizes(after, "after"), TILE_LAYER).withColumn(
        "kib_saved", F.col("kib_before") - F.col("kib_after"))
