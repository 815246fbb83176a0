"""Nearest-neighbour joins: the closest cell with values, and the closest climate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.operators.enrich import snap_points
from climagrid.operators.regions import valid_mids
from climagrid.operators.scenarios import pivot_scenarios_max
from climagrid.functions.keys import snap_rcm
from climagrid.schema import BARREN_VALUE, ERROR_VALUE, MID_COLUMNS, SCENARIOS

EARTH_KM = 6371.0
#: Places within this distance count as equally near.
SAME_KM = 0.001
#: A regional cell reaches less than this far from its centre, as a part of the Earth's radius.
CELL_REACH = 0.0025
SAME_CLIMATE = 1e-9
GROWTH = 3.0


def nearest_candidates(queries: DataFrame, targets: DataFrame, axes: Sequence[str], first_range: float,
                       margin: float, keep: Sequence[str]) -> DataFrame:
    """(id, candidates) per query: every target at most ``margin`` farther than its nearest one.

    ``queries`` (id and ``axes``) and ``targets`` (``axes`` and the columns ``keep``) are dealt to
    cubes whose side is the search range, and meet by an equi-join on the cubes around each query.
    A query is done once its nearest target and the margin lie within the range; only the others
    are searched again, with a range ``GROWTH`` times as long.  The last range spans all rows, so
    every query finds its target if there is any.  A round first takes the minimum per query,
    then collects the few targets near it.
    """
    spans = [rows.agg(F.max(F.greatest(F.lit(0.0), *[F.abs(a) for a in axes]))).first()[0] for rows in (queries, targets)]
    reach = 0.0 if None in spans else 2 * len(axes) ** 0.5 * max(spans) + margin
    apart = F.sqrt(sum(((F.col(a) - F.col(f"t_{a}")) * (F.col(a) - F.col(f"t_{a}")) for a in axes), F.lit(0.0)))
    cube = [f"c_{a}" for a in axes]
    found, side = None, first_range
    while True:
        last = side >= reach
        around = queries
        for a in axes:
            near = F.array(*[F.floor(F.col(a) / side) + i for i in (-1, 0, 1)])
            around = around.withColumn(f"c_{a}", F.explode(near))
        dealt = targets.select(*[F.floor(F.col(a) / side).alias(f"c_{a}") for a in axes],
                               *[F.col(a).alias(f"t_{a}") for a in axes], F.struct(*keep).alias("target"))
        least = materialized(around.join(dealt, cube).groupBy("id").agg(F.min(apart).alias("least"))
                             .where(F.lit(last) | (F.col("least") + margin <= side)))
        near = (around.join(least, "id").join(dealt, cube).where(apart <= F.col("least") + margin)
                .groupBy("id").agg(F.collect_list("target").alias("candidates")))
        found = near if found is None else found.unionByName(near)
        if last:
            return found
        queries = materialized(queries.join(least, "id", "left_anti"))
        if queries.isEmpty():
            return found
        side *= GROWTH


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    """The place on a sphere of radius 1, where distances hold across 180 and at the poles."""
    lam, phi = F.radians(lon), F.radians(lat)
    return [(F.cos(phi) * F.cos(lam)).alias("x"), (F.cos(phi) * F.sin(lam)).alias("y"), F.sin(phi).alias("z")]


def distance_km(lon: Column, lat: Column, to_lon: Column, to_lat: Column) -> Column:
    """Great-circle distance."""
    a = F.pow(F.sin(F.radians(to_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(to_lat)) * F.pow(
        F.sin(F.radians(to_lon - lon) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def nearest_valued_cell(points: DataFrame, facts: DataFrame, cells: DataFrame, dataset_id: int) -> DataFrame:
    """Each point with the six mids of its own cell, or else of the nearest cell that has any.

    The search runs once per lattice cell that holds points but no values, not per point: whatever
    is nearest to a point is almost as near to its cell's centre.  Each point then picks among its
    cell's few candidates; of those equally near, the lowest key.
    """
    has_value = F.greatest(*[F.coalesce(~F.col(c).isin(ERROR_VALUE, BARREN_VALUE), F.lit(False)) for c in MID_COLUMNS])
    wide = pivot_scenarios_max(facts.where(F.col("dataset_id") == dataset_id)).where(has_value)
    keep = ["coordinate_hash", "lon", "lat", *MID_COLUMNS]
    valued = materialized(cells.select("coordinate_hash", "lon", "lat").join(wide, "coordinate_hash").select(*keep))

    centre = dict(zip(("clon", "clat"), snap_rcm(F.col("lon"), F.col("lat"))))
    snapped = snap_points(points.select("point_id", "lon", "lat")).withColumnsRenamed({"coordinate_hash": "id"})
    touched = materialized(snapped.where("id IS NOT NULL").select(
        "id", *[c.alias(n) for n, c in centre.items()]).distinct())
    own = touched.join(valued, F.col("id") == F.col("coordinate_hash")).select(
        "id", F.array(F.struct(*keep)).alias("candidates"), F.lit(True).alias("own"))
    bare = touched.join(own, "id", "left_anti").select("id", *unit_vector(F.col("clon"), F.col("clat")))
    near = nearest_candidates(materialized(bare), valued.select(*keep, *unit_vector(F.col("lon"), F.col("lat"))),
                              ("x", "y", "z"), 8 * CELL_REACH, 2 * CELL_REACH, keep)
    lookup = bounded_broadcast(materialized(own.unionByName(near.withColumn("own", F.lit(False)))))

    lon, lat = F.col("lon"), F.col("lat")
    measured = F.transform("candidates", lambda c: F.struct(
        c["coordinate_hash"].alias("coordinate_hash"), F.when(F.col("own"), F.lit(0.0)).otherwise(
            distance_km(lon, lat, c["lon"], c["lat"])).alias("distance_km"), *[c[m].alias(m) for m in MID_COLUMNS]))
    least = F.array_min(F.transform("measured", lambda c: c["distance_km"]))
    return (snapped.join(lookup, "id", "left").withColumn("measured", measured).withColumn("least", least)
            .select("point_id", F.array_min(F.filter(
                "measured", lambda c: c["distance_km"] < F.col("least") + SAME_KM)).alias("best"))
            .select("point_id", "best.*"))


def climate_analogues(points: DataFrame, facts: DataFrame, catalog: DataFrame, cells: DataFrame,
                      datasets: Sequence[int], level: str) -> DataFrame:
    """For each point, the cell whose baseline climate is most like the point's at ``level``.

    Climates are compared over the mids of ``datasets``, each in units of its spread over all
    candidate cells (those with a baseline for every dataset).  Cells of equal climate are
    searched as one, and so are points of one cell.
    """
    chosen = catalog.where(F.col("id").isin(*datasets))
    mids = valid_mids(facts.where(F.col("dataset_id").isin(*datasets)), chosen)
    now, then = MID_COLUMNS[0], MID_COLUMNS[SCENARIOS.index(level)]
    of = lambda column, d: F.max(F.when(F.col("dataset_id") == d, F.col(column)))
    axes = [f"d{i}" for i in range(len(datasets))]
    wide = materialized(mids.groupBy("coordinate_hash").agg(
        *[of(now, d).alias(a) for a, d in zip(axes, datasets)], *[of(then, d).alias(f"f_{a}") for a, d in zip(axes, datasets)]))
    places = materialized(cells.select("coordinate_hash", "lon", "lat").join(wide.dropna(subset=axes), "coordinate_hash"))
    spread = places.agg(*[F.stddev_pop(a) for a in axes]).first()
    # A dataset without any spread tells no places apart, so it gets no say.
    scaled = lambda prefix: [(F.col(prefix + a) / s if s else F.lit(0.0)).alias(a) for a, s in zip(axes, spread)]
    keep = ["coordinate_hash", "lon", "lat", *axes]
    targets = places.select("coordinate_hash", "lon", "lat", *scaled("")).groupBy(*axes).agg(
        F.min(F.struct("coordinate_hash", "lon", "lat")).alias("p")).select("p.*", *axes)

    snapped = snap_points(points.select("point_id", "lon", "lat")).select("point_id", F.col("coordinate_hash").alias("id"))
    future = wide.dropna(subset=[f"f_{a}" for a in axes]).select(F.col("coordinate_hash").alias("id"), *scaled("f_"))
    queries = materialized(future.join(snapped.select("id").distinct(), "id", "left_semi"))
    near = nearest_candidates(queries, materialized(targets), axes, 0.03, SAME_CLIMATE, keep)
    measured = F.transform("candidates", lambda c: F.struct(
        c["coordinate_hash"].alias("analogue_hash"), c["lon"].alias("lon"), c["lat"].alias("lat"),
        F.sqrt(sum(((F.col(a) - c[a]) * (F.col(a) - c[a]) for a in axes), F.lit(0.0))).alias("distance")))
    lookup = near.join(queries, "id").select("id", F.array_min(measured).alias("best")).select("id", "best.*")
    return snapped.join(bounded_broadcast(materialized(lookup)), "id", "left").drop("id")
