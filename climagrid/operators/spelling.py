"""Finding places whose names are spelt almost as in an address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.operators.enrich import LOOKUP_KEY, PLACE_TYPES, best_match
from climagrid.schema import NOT_FOUND_COORD, NOT_FOUND_NAME

#: Characters inserted, deleted or replaced between two spellings of one name.
MAX_EDITS = 2
OUTER_SPACE = r"(?U)^\s+|\s+$"


def plain_name(name: Column) -> Column:
    """Lower case, without white space at either end."""
    return F.lower(F.regexp_replace(name, OUTER_SPACE, ""))


def _piece(length: Column, number: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of one of ``MAX_EDITS + 1`` pieces of a name of this length."""
    start = F.floor(length * number / (MAX_EDITS + 1))
    return start, F.floor(length * (number + 1) / (MAX_EDITS + 1)) - start


def similar_names(keys: DataFrame, names: DataFrame) -> DataFrame:
    """(nation, name, match, edits): all pairs of one nation at most ``MAX_EDITS`` edits apart.

    Both tables have nation and name.  Each of ``names`` is cut into one piece more than there may be
    edits, so one piece is left whole in every spelling searched for, moved by at most as many places
    as there are edits.  Names therefore meet by an equi-join on length and piece, and the distance
    is only computed for those that share one.
    """
    numbers, shifts = (F.array(*map(F.lit, r)) for r in (range(MAX_EDITS + 1), range(-MAX_EDITS, MAX_EDITS + 1)))
    start, size = _piece(F.col("length"), F.col("number"))
    index = (names.withColumn("length", F.length("name")).withColumn("number", F.explode(numbers))
             .select("nation", "length", "number", F.expr("name").alias("match"),
                     F.substring("name", start.cast("int") + 1, size.cast("int")).alias("piece")))
    own = F.length("name")
    at = start + F.col("shift")
    probes = (keys.withColumn("length", F.explode(F.sequence(F.greatest(own - MAX_EDITS, F.lit(0)), own + MAX_EDITS)))
              .withColumn("number", F.explode(numbers)).withColumn("shift", F.explode(shifts))
              .where((at >= 0) & (at + size <= own))
              .select("nation", "name", "length", "number", F.substring("name", at.cast("int") + 1, size.cast("int")).alias("piece"))
              .distinct())
    edits = F.levenshtein("name", "match", MAX_EDITS)
    return (probes.join(bounded_broadcast(index), ["nation", "length", "number", "piece"])
            .select("nation", "name", "match", edits.alias("edits")).where("edits >= 0").distinct())


def approximate_geocode(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The intended place of every address that the exact lookup misses.

    Names are compared in lower case and without outer white space.  The fewest edits win, then the
    lowest rank, then the lowest place_id.  Each distinct name is searched once and the answers are
    joined back, so a misspelling that many addresses share is no larger than a rare one.
    """
    exact = bounded_broadcast(best_match(gazetteer).select(*LOOKUP_KEY))
    missed = addresses.select("pf_id", "city", "country").join(exact, LOOKUP_KEY, "left_anti").withColumns(
        {"nation": plain_name(F.col("country")), "name": plain_name(F.col("city"))})
    order = F.struct("rank", "place_id", "place_name", "long", "lat")
    places = materialized(gazetteer.where(F.col("place_type").isin(*PLACE_TYPES)).groupBy(
        plain_name(F.col("country")).alias("nation"), plain_name(F.col("city")).alias("match")).agg(F.min(order).alias("place")))
    keys = missed.where("name IS NOT NULL").select("nation", "name").distinct()
    pairs = similar_names(keys, places.select("nation", F.col("match").alias("name")))
    answers = bounded_broadcast(materialized(
        pairs.join(places, ["nation", "match"]).groupBy("nation", "name")
        .agg(F.min(F.struct("edits", "place")).alias("best")).select("nation", "name", "best.edits", "best.place.*")))
    found = F.col("edits").isNotNull()
    coordinate = lambda c: F.when(found, F.col(c)).otherwise(F.lit(NOT_FOUND_COORD)).alias(c)
    return missed.join(answers, ["nation", "name"], "left").select(
        "pf_id", "city", "country", "place_id", F.coalesce("place_name", F.lit(NOT_FOUND_NAME)).alias("place_name"),
        coordinate("long"), coordinate("lat"), F.col("edits").cast("int").alias("edits"))
