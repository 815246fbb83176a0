"""What successive deliveries of a file changed: full history, and the map tiles to build again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.operators import ingest as ing
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.operators.tiling import tile_cover

KEY = ["dataset_id", "coordinate_hash", "warming_scenario"]
VALUES = ["low_value", "mid_value", "high_value"]


def deliveries(tagged: DataFrame) -> DataFrame:
    """Each dataset's deliveries, numbered from 1 by time, with the time of the following one.

    One row per delivery of a catalogued file, so the table stays small.
    """
    order = Window.partitionBy("dataset_id").orderBy("delivered_at")
    last = F.count("*").over(Window.partitionBy("dataset_id"))
    return bounded_broadcast(materialized(
        tagged.groupBy("dataset_id", "delivered_at").agg(F.lit(1).alias("one")).select(
            "dataset_id", "delivered_at", F.row_number().over(order).alias("number"),
            F.lead("delivered_at").over(order).alias("replaced_at"), last.alias("deliveries"))))


def _regional_facts(tagged: DataFrame) -> DataFrame:
    return ing.to_statistics(ing.map_variables(ing.drop_empty_cells(tagged)))


def _per_delivery(facts: DataFrame) -> DataFrame:
    """One fact per key and delivery; repeated rows collapse as they do in the ingest."""
    return facts.groupBy(*KEY, "delivered_at").agg(*[F.max(c).alias(c) for c in VALUES])


def delivery_history(cube_rows: DataFrame, gcm_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each fact with the span of time in which it held: ``valid_from`` to before ``valid_to``.

    Every delivery is read by the rules of the ingest and replaces its dataset.  Deliveries that
    repeat a fact lengthen its span; a fact that vanishes and comes back has two spans.  A key's
    facts meet in one window, which holds at most one row per delivery.  Facts are shuffled with the
    bytes of their cell key, half as long as its text, and before the delivery's columns are joined.
    """
    spans = None
    for rows, grid, to_facts in ((cube_rows, "RCM", _regional_facts), (gcm_rows, "GCM", ing.global_facts)):
        tagged = ing.tag_dataset(rows, ing.catalog_files(catalog, grid))
        facts = to_facts(tagged).withColumn("coordinate_hash", F.unhex("coordinate_hash"))
        facts = _per_delivery(facts).repartition(*KEY).join(deliveries(tagged), ["dataset_id", "delivered_at"])
        order = Window.partitionBy(*KEY).orderBy("number")
        fact = F.struct(*VALUES)
        repeats = (F.lag("number").over(order) == F.col("number") - 1) & F.lag(fact).over(order).eqNullSafe(fact)
        whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        starts = facts.withColumns({
            "repeats": F.coalesce(repeats, F.lit(False)), "ended_before": F.lag("replaced_at").over(order),
            "ended_last": F.last("replaced_at").over(whole)}).where("NOT repeats")
        # A span ends when the last fact before the next span was replaced.
        valid_to = F.coalesce(F.lead("ended_before").over(order), F.col("ended_last"))
        part = starts.select(*KEY, *VALUES, F.col("delivered_at").alias("valid_from"), valid_to.alias("valid_to")) \
            .withColumn("coordinate_hash", F.lower(F.hex("coordinate_hash")))
        spans = part if spans is None else spans.unionByName(part)
    return spans


def as_of(history: DataFrame, time: datetime | str) -> DataFrame:
    """The statistics table as it stood at ``time``."""
    at = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *KEY, *VALUES)


def tile_differences(cube_rows: DataFrame, catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Tiles that the newest delivery of each regional file makes out of date, with the changed cells.

    Only the last two deliveries are read.  A cell has changed if one of them lacks a fact of it or
    has another value at any level; deliveries with equal facts leave all tiles as they are.
    """
    tagged = ing.tag_dataset(cube_rows, ing.catalog_files(catalog, "RCM"))
    last_two = deliveries(tagged).where("deliveries > 1 AND number >= deliveries - 1").select(
        "dataset_id", "delivered_at", (F.col("number") == F.col("deliveries")).alias("is_new"))
    facts = _per_delivery(_regional_facts(tagged.join(F.broadcast(last_two.drop("is_new")), ["dataset_id", "delivered_at"], "left_semi")))
    side = lambda new: F.max(F.when(F.col("is_new") == new, F.struct(*VALUES)))
    changed = materialized(
        facts.join(F.broadcast(last_two), ["dataset_id", "delivered_at"]).groupBy(*KEY)
        .agg(side(True).alias("new"), side(False).alias("old"))
        .where(~F.col("new").eqNullSafe(F.col("old"))).select("dataset_id", "coordinate_hash").distinct())
    tiles = tile_cover(cells.join(changed, "coordinate_hash", "left_semi")).select("coordinate_hash", "z", "x", "y").distinct()
    return changed.join(tiles, "coordinate_hash").groupBy("dataset_id", "z", "x", "y").agg(F.count("*").alias("cells"))
