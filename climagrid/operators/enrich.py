"""Attaching climate statistics to addresses and arbitrary points."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions.keys import rcm_hash, snap_rcm
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.session import ship_package
from climagrid.operators.scenarios import absolute, percent_of, pivot_scenarios_max
from climagrid.operators.tiling import legend_class
from climagrid.schema import (CHANGE_STEMS, MID_COLUMNS, NOT_FOUND_COORD, NOT_FOUND_NAME,
                              SCENARIOS)

PLACE_TYPES = ("place", "locality")
LOOKUP_KEY = ["country", "city"]


def best_match(gazetteer: DataFrame) -> DataFrame:
    """One best place per (country, city): lowest rank, then lowest place_id.

    A single aggregate: ``min_by`` on (rank, place_id) runs partial before the
    shuffle, so a city with many candidates never moves whole.
    """
    cand = gazetteer.where(F.col("place_type").isin(*PLACE_TYPES))
    order = F.struct("rank", "place_id")
    best = F.min_by(F.struct("place_id", "place_name", "long", "lat"), order)
    return (cand.groupBy(*LOOKUP_KEY)
            .agg(best.alias("b"), F.count(F.lit(1)).alias("candidates"))
            .select(*LOOKUP_KEY, "b.place_id", "b.place_name", "b.long", "b.lat", "candidates"))


def resolve(keys: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Look distinct (country, city) keys up in the gazetteer; misses are marked."""
    best = best_match(gazetteer).select(*LOOKUP_KEY, "place_name", "long", "lat")
    found = F.col("place_name").isNotNull()
    return (keys.join(best, LOOKUP_KEY, "left")
            .select(*LOOKUP_KEY,
                    F.coalesce("place_name", F.lit(NOT_FOUND_NAME)).alias("place_name"),
                    F.when(found, F.col("long")).otherwise(F.lit(NOT_FOUND_COORD)).alias("long"),
                    F.when(found, F.col("lat")).otherwise(F.lit(NOT_FOUND_COORD)).alias("lat"),
                    found.alias("found")))


RESOLVED = ("country string, city string, place_name string, long double, lat double, "
            "status string")


def external_lookup(misses: DataFrame, resolver) -> DataFrame:
    """Keys the gazetteer missed, passed through a caller's ``resolver``.

    ``resolver`` takes a pandas DataFrame of ``country, city`` and returns one
    row per key with ``place_name, long, lat`` and ``status`` ('hit', 'miss'
    or 'error').  It runs on the executors in Arrow batches of distinct keys,
    so each key is asked for once per run.
    """
    def run(batches):
        for keys in batches:
            if len(keys):
                yield resolver(keys[LOOKUP_KEY])

    ship_package(misses.sparkSession)
    return misses.select(*LOOKUP_KEY).mapInPandas(run, RESOLVED)


def geocode(addresses: DataFrame, gazetteer: DataFrame, cache: DataFrame | None = None,
            resolver=None) -> tuple[DataFrame, DataFrame]:
    """Geocode addresses by exact (country, city); returns (result, updated cache).

    Each distinct key is looked up once: keys already in ``cache`` (hits and
    misses) are reused, and only the rest are resolved and added.  A NULL city
    never matches.  The result keeps every input column, one row per address.
    Keys the gazetteer misses go to ``resolver`` when one is given (see
    ``external_lookup``); a key it reports as an error counts as a miss in
    this result but stays out of the cache, so a later run asks again.
    The lookup has one row per distinct key, so it is broadcast after a
    bounded row count and the addresses are never shuffled, however many of
    them share one city.  Only a lookup beyond that bound is joined by a
    shuffle, where adaptive execution splits a hot city's partition.
    """
    keys = (addresses.where(F.col("city").isNotNull() & F.col("country").isNotNull())
            .select(*LOOKUP_KEY).distinct())
    todo = keys if cache is None else \
        keys.join(cache.select(*LOOKUP_KEY), LOOKUP_KEY, "left_anti")
    resolved = resolve(todo, gazetteer).withColumn("_error", F.lit(False))
    if resolver is not None:
        asked = external_lookup(resolved.where(~F.col("found")), resolver)
        hit = F.col("status") == "hit"
        answered = asked.select(
            *LOOKUP_KEY,
            F.when(hit, F.col("place_name")).otherwise(F.lit(NOT_FOUND_NAME)).alias("place_name"),
            F.when(hit, F.col("long")).otherwise(F.lit(NOT_FOUND_COORD)).alias("long"),
            F.when(hit, F.col("lat")).otherwise(F.lit(NOT_FOUND_COORD)).alias("lat"),
            hit.alias("found"), (F.col("status") == "error").alias("_error"))
        resolved = resolved.where(F.col("found")).unionByName(answered)
    if cache is not None:
        resolved = resolved.unionByName(cache.withColumn("_error", F.lit(False)))
    # The answers are stored once; the result and the cache both come from that copy.
    looked_up = materialized(resolved)
    new_cache = looked_up.where(~F.col("_error")).drop("_error")
    lookup = bounded_broadcast(looked_up.select(*LOOKUP_KEY, "place_name", "long", "lat"))
    joined = addresses.join(lookup, LOOKUP_KEY, "left")
    miss = F.col("place_name").isNull()
    out = joined.select(
        *addresses.columns,
        F.when(miss, F.lit(NOT_FOUND_NAME)).otherwise(F.col("place_name")).alias("place_name"),
        F.when(miss, F.lit(NOT_FOUND_COORD)).otherwise(F.col("long")).alias("long"),
        F.when(miss, F.lit(NOT_FOUND_COORD)).otherwise(F.col("lat")).alias("lat"))
    return out, new_cache


def snap_points(points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Adds the key of the regional cell containing each point (NULL when none)."""
    clon, clat = snap_rcm(F.col(lon), F.col(lat))
    return points.withColumn("coordinate_hash",
                             F.when(clon.isNotNull(), rcm_hash(clon, clat)))


def dataset_mids(facts: DataFrame, dataset_id: int) -> DataFrame:
    """Six mids per cell of one dataset, by the largest-value pivot."""
    wide = pivot_scenarios_max(facts.where(F.col("dataset_id") == dataset_id))
    return wide.select("coordinate_hash", *MID_COLUMNS)


def enrich_points(points: DataFrame, facts: DataFrame, dataset_id: int) -> DataFrame:
    """Each point with its snapped cell key and that cell's six mids; points never drop.

    The mids are first looked up for the distinct cells the points fall in;
    that lookup is broadcast back to the points when a bounded count allows,
    so points crowding into one cell are not shuffled together.  A larger
    lookup is joined by a shuffle, where adaptive execution splits a crowded
    cell's partition.
    """
    snapped = snap_points(points)
    touched = snapped.select("coordinate_hash").where(F.col("coordinate_hash").isNotNull()) \
        .distinct()
    lookup = bounded_broadcast(materialized(
        touched.join(dataset_mids(facts, dataset_id), "coordinate_hash")))
    return (snapped.join(lookup, "coordinate_hash", "left")
            .select("point_id", "coordinate_hash", *MID_COLUMNS))


def points_scenario_percentages(points: DataFrame, facts: DataFrame, dataset_id: int) -> DataFrame:
    """Each point's level mids as whole percentages of its baseline mid."""
    e = enrich_points(points, facts, dataset_id)
    base = F.col("data_baseline_mid")
    cols = [percent_of(F.col(f"data_{s}_mid"), base).alias(f"data_{s}_mid_percent")
            for s in CHANGE_STEMS]
    return e.select("point_id", "coordinate_hash", *cols)


def address_climate(geocoded: DataFrame, facts: DataFrame, dataset_id: int) -> DataFrame:
    """Geocoded addresses with the six mids of the cell at each found place.

    Many addresses share a place, so each distinct place is snapped to its
    cell and given that cell's mids first; the result (one row per place) is
    broadcast back to the addresses after a bounded count.  Addresses of a
    crowded city therefore never meet in one shuffle partition.
    """
    places = geocoded.select("long", "lat").distinct()
    located = (snap_points(places, "long", "lat")
               .join(dataset_mids(facts, dataset_id), "coordinate_hash", "left"))
    lookup = bounded_broadcast(materialized(located))
    return (geocoded.join(lookup, ["long", "lat"], "left")
            .select("pf_id", "place_name", "coordinate_hash", *MID_COLUMNS))


def exposure_report(points: DataFrame, facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many points fall in each legend class, per regional dataset and warming level.

    Points are counted per cell first, so a crowded cell is one row, and only
    the facts of those cells are pivoted.  Change datasets count by their
    absolute values.  Points without a value have the class 'none'; it is what
    the other classes leave of all points, so datasets without facts have it too.
    """
    total = points.count()
    cells = bounded_broadcast(materialized(
        snap_points(points).where(F.col("coordinate_hash").isNotNull())
        .groupBy("coordinate_hash").agg(F.count(F.lit(1)).alias("points"))))
    datasets = bounded_broadcast(catalog.where(F.col("grid") == "RCM").select(
        F.col("id").alias("dataset_id"), "grid", "is_change", "legend_stops", "legend_colors"))
    wide = (pivot_scenarios_max(facts.join(cells, "coordinate_hash", "left_semi"))
            .join(datasets, "dataset_id").join(cells, "coordinate_hash"))
    base = F.col(MID_COLUMNS[0])
    mids = [base] + [F.when(F.col("is_change"), absolute(F.col(c), base)).otherwise(F.col(c))
                     for c in MID_COLUMNS[1:]]
    levels = F.array(*[F.struct(F.lit(s).alias("warming_scenario"), m.cast("decimal(7,1)").alias("value"))
                       for s, m in zip(SCENARIOS, mids)])
    name, color = legend_class(F.col("value"), F.col("grid"), F.col("legend_stops"), F.col("legend_colors"))
    key = ["dataset_id", "warming_scenario"]
    classes = materialized(
        wide.select("dataset_id", "grid", "legend_stops", "legend_colors", "points", F.inline(levels))
        .where(F.col("value").isNotNull())
        .groupBy(*key, name.alias("class"), color.alias("color")).agg(F.sum("points").alias("n")))
    valued = classes.groupBy(*key).agg(F.sum("n").alias("valued"))
    rest = (datasets.select("dataset_id", F.explode(F.array(*map(F.lit, SCENARIOS))).alias("warming_scenario"))
            .join(valued, key, "left")
            .select(*key, F.lit("none").alias("class"), F.lit(None).cast("string").alias("color"),
                    (F.lit(total) - F.coalesce("valued", F.lit(0))).alias("n"))
            .where(F.col("n") > 0))
    return classes.unionByName(rest).withColumn("share", F.col("n") / F.lit(float(total)))
