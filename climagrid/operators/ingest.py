"""Flattened cube rows -> long statistics facts.

A delivered file is a flat table of ``(wl, lat, lon)`` rows with one column per
file variable.  The catalog says which file feeds which dataset, the unit that
decides quantisation, and which variable plays the low, mid and high role.
Files may be delivered more than once; only the newest delivery of a file
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climagrid.functions.keys import gcm_hash, normalize_zero, rcm_hash
from climagrid.functions.values import (is_known_scenario, is_missing, missing_to_null,
                                        pack_array, quantize, scenario_label)
from climagrid.operators.common import bounded_broadcast, materialized
from climagrid.schema import (BARREN_VALUE, ERROR_VALUE, GCM_VALUE_COLUMNS, PERCENTILE_COLUMNS,
                              RCM_VARIABLES, SCENARIOS, STAT_COLUMNS)

STAT_TYPE = "decimal(6,1)"
ROW_COLUMNS = ["source_file", "delivered_at", "wl", "lat", "lon"] + RCM_VARIABLES


def _role_name(role: str) -> Column:
    matches = F.filter("variables", lambda v: v["role"] == role)
    return F.get(matches, 0)["name"]


def catalog_files(catalog: DataFrame, grid: str | None = None,
                  file_column: str = "filename") -> DataFrame:
    """Catalog entries keyed by file name, with the variable names of each role.

    The catalog has one row per dataset, so it is broadcast after a size check.
    """
    cat = catalog if grid is None else catalog.where(F.col("grid") == grid)
    cat = cat.where(F.col(file_column).isNotNull()).select(
        F.col("id").alias("dataset_id"), "grid", "unit", "is_change",
        F.col(file_column).alias("source_file"), "variables",
        _role_name("low_value").alias("low_name"),
        _role_name("mid_value").alias("mid_name"),
        _role_name("high_value").alias("high_name"),
        *[F.array_contains(F.col("variables")["name"], v).alias(f"declares_{v}")
          for v in RCM_VARIABLES])
    return bounded_broadcast(cat)


def variable_value(name: Column) -> Column:
    """Raw value of the regional file variable called ``name`` (NULL if unknown)."""
    expr = F.when(name == RCM_VARIABLES[0], F.col(RCM_VARIABLES[0]))
    for var in RCM_VARIABLES[1:]:
        expr = expr.when(name == var, F.col(var))
    return expr


def tag_dataset(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Attach the catalog entry of each row's file; rows of unknown files drop."""
    return rows.join(files, "source_file", "inner")


def latest_deliveries(rows: DataFrame, key: str = "source_file", files_bounded: bool = True) -> DataFrame:
    """Keep only the rows of each file's newest delivery.

    The newest delivery time per file is a partial-then-final aggregate (one
    row per file, so a hot file does not land in one task) and the rows are
    filtered by a semi join.  Callers whose rows are restricted to catalogued
    files leave ``files_bounded``: the catalog bounds the aggregate, so it is
    broadcast and the rows are never shuffled.  For rows of any files it is
    computed once and only broadcast if it is small.
    """
    newest = rows.groupBy(key).agg(F.max("delivered_at").alias("delivered_at"))
    newest = F.broadcast(newest) if files_bounded else bounded_broadcast(materialized(newest))
    return rows.join(newest, [key, "delivered_at"], "left_semi")


def has_declared_value() -> Column:
    """True when at least one variable the catalog lists for the file is present.

    The per-file ``declares_*`` flags come from the catalog side, so the row
    test is plain boolean logic that stays inside generated code.
    """
    test = F.lit(False)
    for v in RCM_VARIABLES:
        test = test | (F.col(f"declares_{v}") & ~is_missing(F.col(v)))
    return test


def drop_empty_cells(tagged: DataFrame) -> DataFrame:
    """Drop rows in which every declared variable is NaN or NULL (ocean cells)."""
    return tagged.where(has_declared_value())


def declared_variables(catalog: DataFrame) -> DataFrame:
    """The variables of each file, taken together over all entries that name it.

    Rows joined to this table are returned once, however many datasets a file feeds.
    """
    flags = [f"declares_{v}" for v in RCM_VARIABLES]
    return bounded_broadcast(catalog_files(catalog).groupBy("source_file").agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in flags]))


def map_variables(tagged: DataFrame) -> DataFrame:
    """Raw low, mid and high by the catalog roles; NaN and absent roles are NULL."""
    return tagged.select(
        "dataset_id", "grid", "unit", "source_file", "delivered_at", "wl", "lat", "lon",
        missing_to_null(variable_value(F.col("low_name"))).alias("low"),
        missing_to_null(variable_value(F.col("mid_name"))).alias("mid"),
        missing_to_null(variable_value(F.col("high_name"))).alias("high"))


def to_statistics(mapped: DataFrame) -> DataFrame:
    """Fact rows: cell key, scenario label and quantised values.

    Rows whose warming level is not one of the six scenarios are rejected.
    """
    unit = F.col("unit")
    facts = mapped.select(
        "delivered_at",
        "dataset_id",
        rcm_hash(F.col("lon"), F.col("lat")).alias("coordinate_hash"),
        scenario_label(F.col("wl")).alias("warming_scenario"),
        quantize(F.col("low"), unit).alias("low_value"),
        quantize(F.col("mid"), unit).alias("mid_value"),
        quantize(F.col("high"), unit).alias("high_value"))
    return facts.where(is_known_scenario(F.col("warming_scenario")))


def one_row_per_key(facts: DataFrame, value_cols: list[str]) -> DataFrame:
    """Collapse facts to one row per (dataset_id, coordinate_hash, warming_scenario).

    Repeated rows are identical, so taking the largest value of each column
    returns the row itself; the choice is deterministic should copies ever
    differ.  The hash aggregate runs partial before the shuffle, so copies
    collapse map-side and a hot file spreads over the cell keys.
    """
    key = ["dataset_id", "coordinate_hash", "warming_scenario"]
    return facts.groupBy(*key).agg(*[F.max(c).alias(c) for c in value_cols])


def regional_statistics(cube_rows: DataFrame, catalog: DataFrame,
                        files: DataFrame | None = None) -> DataFrame:
    """Long statistics of every catalogued regional file's newest delivery.

    ``files`` may pass in an already prepared ``catalog_files(catalog, "RCM")``.
    """
    files = files if files is not None else catalog_files(catalog, "RCM")
    tagged = tag_dataset(cube_rows, files)
    kept = drop_empty_cells(latest_deliveries(tagged))
    facts = to_statistics(map_variables(kept))
    return one_row_per_key(facts, ["low_value", "mid_value", "high_value"])


def unpivot_scenarios(gcm_rows: DataFrame, labels: list[Column] | None = None) -> DataFrame:
    """Six rows per global row, one per warming-level column, NaN as NULL.

    ``labels`` gives the scenario of each column in order; by default the six
    fixed labels '0.5' to '3.0'.
    """
    labels = labels or [F.lit(s) for s in SCENARIOS]
    pairs = F.array(*[F.struct(lab.alias("warming_scenario"),
                               missing_to_null(F.col(c)).alias("value"))
                      for lab, c in zip(labels, GCM_VALUE_COLUMNS)])
    keep = [c for c in gcm_rows.columns if c not in GCM_VALUE_COLUMNS]
    return gcm_rows.select(*keep, F.inline(pairs))


def global_facts(tagged: DataFrame) -> DataFrame:
    """Mid-only fact rows of tagged global rows, with the delivery they came with.

    Each row's six columns become six facts whose scenario is the role of the
    catalog variable in the same position.  Rows without any value are dropped.
    """
    present = F.exists(F.array(*[F.col(c) for c in GCM_VALUE_COLUMNS]),
                       lambda v: ~is_missing(v))
    roles = [F.get(F.col("variables"), i)["role"] for i in range(len(GCM_VALUE_COLUMNS))]
    long = unpivot_scenarios(tagged.where(present), roles)
    return long.select(
        "delivered_at",
        "dataset_id",
        gcm_hash(F.col("lon"), F.col("lat")).alias("coordinate_hash"),
        "warming_scenario",
        F.lit(None).cast(STAT_TYPE).alias("low_value"),
        quantize(F.col("value"), F.col("unit")).alias("mid_value"),
        F.lit(None).cast(STAT_TYPE).alias("high_value"),
    ).where(is_known_scenario(F.col("warming_scenario")))


def global_statistics(gcm_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mid-only long statistics of every catalogued global file's newest delivery."""
    tagged = tag_dataset(gcm_rows, catalog_files(catalog, "GCM"))
    return one_row_per_key(global_facts(latest_deliveries(tagged)), ["low_value", "mid_value", "high_value"])


def all_statistics(cube_rows: DataFrame, gcm_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regional and global facts of the whole catalog in one table."""
    return (regional_statistics(cube_rows, catalog)
            .unionByName(global_statistics(gcm_rows, catalog))
            .select(*STAT_COLUMNS))


def undelivered_entries(catalog: DataFrame, *row_tables: DataFrame) -> DataFrame:
    """Catalog entries whose file never arrived in any of ``row_tables``."""
    files = None
    for rows in row_tables:
        names = rows.select("source_file").distinct()
        files = names if files is None else files.unionByName(names)
    files = files.distinct()
    return (catalog.join(files, catalog["filename"] == files["source_file"], "left_anti")
            .select("id", "slug", "grid", "filename"))


def ingest_report(tagged_latest: DataFrame, written: DataFrame) -> DataFrame:
    """Rows read, dropped and written per dataset of one ingest run."""
    read = tagged_latest.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~has_declared_value()).alias("rows_empty"))
    out = written.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return (read.join(out, "dataset_id", "full_outer")
            .na.fill(0, ["rows_read", "rows_empty", "rows_written"])
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_written")))


def pack_percentiles(pctl_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each percentile row's perc_0..perc_100 packed into one quantised array."""
    files = catalog_files(catalog, None, "filename_pctl")
    tagged = pctl_rows.join(files, "source_file", "inner")
    values = pack_array(F.array(*[F.col(c) for c in PERCENTILE_COLUMNS]), F.col("unit"))
    return tagged.select("dataset_id", "source_file", "wl", "lat", "lon",
                         values.alias("values"))


def percentile_statistics(pctl_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Facts carrying only the packed percentile array, one per key."""
    packed = pack_percentiles(pctl_rows, catalog).where(F.size("values") > 0)
    facts = packed.select(
        "dataset_id",
        rcm_hash(F.col("lon"), F.col("lat")).alias("coordinate_hash"),
        scenario_label(F.col("wl")).alias("warming_scenario"),
        "values",
    )
    return one_row_per_key(facts, ["values"])


def sample_rows(kept_latest: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` rows of each file in (wl, lat, lon) order, numbered from 1.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per file in each
    partition before the shuffle, so a hot file never moves whole.
    """
    order = [normalize_zero(F.col(c)) for c in ("wl", "lat", "lon")]
    ties = [F.col(c).asc_nulls_last() for c in RCM_VARIABLES]
    w = Window.partitionBy("source_file").orderBy(*order, *ties)
    return (kept_latest.select(*ROW_COLUMNS)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))


def batch_slice(kept_latest: DataFrame, b: int, n: int) -> DataFrame:
    """Rows at positions ``(b-1)n+1 .. bn`` of one file in (wl, lat, lon) order.

    Positions come from two prefix sums instead of one global sort: counts per
    (wl, lat) row of the grid (at most levels x latitudes groups) give each row
    its offset, and a window within each (wl, lat) row numbers its cells.  No
    group is larger than one grid row, and identical copies are counted, not
    shuffled.
    """
    lo, hi = (b - 1) * n + 1, b * n
    norm = kept_latest.select(
        *ROW_COLUMNS,
        normalize_zero(F.col("wl")).alias("_wl"),
        normalize_zero(F.col("lat")).alias("_lat"),
        normalize_zero(F.col("lon")).alias("_lon"))
    copies = norm.groupBy(*norm.columns).agg(F.count(F.lit(1)).alias("_c"))
    rows_of_line = copies.groupBy("_wl", "_lat").agg(F.sum("_c").alias("_line_n"))
    line_order = Window.orderBy("_wl", "_lat").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows_of_line.select(
        "_wl", "_lat", F.coalesce(F.sum("_line_n").over(line_order), F.lit(0)).alias("_off"))
    in_line = (Window.partitionBy("_wl", "_lat")
               .orderBy("_lon", *[F.col(c).asc_nulls_last() for c in RCM_VARIABLES],
                        F.col("lon").cast("string"))
               .rowsBetween(Window.unboundedPreceding, 0))
    placed = (copies.join(F.broadcast(offsets), ["_wl", "_lat"])
              .withColumn("_end", F.col("_off") + F.sum("_c").over(in_line))
              .withColumn("_start", F.col("_end") - F.col("_c") + 1)
              .where((F.col("_end") >= lo) & (F.col("_start") <= hi)))
    first = F.greatest(F.col("_start"), F.lit(lo))
    last = F.least(F.col("_end"), F.lit(hi))
    return (placed.withColumn("_pos", F.explode(F.sequence(first, last)))
            .select(*ROW_COLUMNS, "_pos"))


def largest_file(rows: DataFrame) -> DataFrame:
    """The file with the most rows (ties to the smallest name), as a one-row frame."""
    counts = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), "source_file").limit(1).select("source_file")


def grid_axes(rows: DataFrame) -> DataFrame:
    """Per file: min, max, distinct count and smallest step of each axis.

    Distinct axis values are a partial aggregate (at most one grid axis per
    file), so the window over them stays small even for a hot file.
    """
    out = None
    for axis in ("lon", "lat"):
        vals = rows.select("source_file", normalize_zero(F.col(axis)).alias("v")).distinct()
        w = Window.partitionBy("source_file").orderBy("v")
        stats = (vals.withColumn("gap", F.col("v") - F.lag("v").over(w))
                 .groupBy("source_file")
                 .agg(F.min("v").alias(f"{axis}_min"), F.max("v").alias(f"{axis}_max"),
                      F.count(F.lit(1)).alias(f"{axis}_n"), F.min("gap").alias(f"{axis}_step")))
        out = stats if out is None else out.join(stats, "source_file")
    return out


def delivery_log(*row_tables: DataFrame) -> DataFrame:
    """One row per file delivery with its row count and whether it is the newest."""
    counts = None
    for rows in row_tables:
        c = rows.groupBy("source_file", "delivered_at").agg(F.count(F.lit(1)).alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    w = Window.partitionBy("source_file")
    return counts.withColumn("latest", F.col("delivered_at") == F.max("delivered_at").over(w))


def redelivery_changes(cube_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """What the newest delivery of each redelivered regional file changes, per dataset and level.

    Every delivery is turned into facts by the rules of the ingest.  A key's
    new fact is that of the newest delivery, its old one that of the last
    earlier delivery holding the key; of rows repeated in a delivery the largest
    values count.  One aggregate finds both, so each fact is shuffled once.
    Files delivered once are left out before any value is converted.
    """
    tagged = tag_dataset(cube_rows, catalog_files(catalog, "RCM"))
    # One row per dataset: a bounded broadcast.
    newest = F.broadcast(tagged.groupBy("dataset_id")
                         .agg(F.max("delivered_at").alias("newest"), F.min("delivered_at").alias("oldest"))
                         .where(F.col("newest") > F.col("oldest")))
    kept = drop_empty_cells(tagged.join(newest, "dataset_id"))
    key = ["dataset_id", "coordinate_hash", "warming_scenario"]
    values = ["low_value", "mid_value", "high_value"]
    is_new = F.col("delivered_at") == F.col("newest")
    # The cell key is only compared here, and its bytes are half as long as their text.
    facts = to_statistics(map_variables(kept)).withColumn("coordinate_hash", F.unhex("coordinate_hash"))
    pairs = facts.join(newest, "dataset_id").groupBy(*key).agg(
        F.bool_or(is_new).alias("has_new"), F.bool_or(~is_new).alias("has_old"),
        *[F.max(F.when(is_new, F.col(c))).alias(f"new_{c}") for c in values],
        *[F.max(F.when(~is_new, F.struct("delivered_at", c)))[c].alias(f"old_{c}") for c in values])
    new, old = [F.when(F.col(f"has_{side}"), F.struct(*[F.col(f"{side}_{c}").alias(c) for c in values]))
                for side in ("new", "old")]
    both = new.isNotNull() & old.isNotNull()
    equal = new.eqNullSafe(old)
    mids = [F.when(~side["mid_value"].isin(ERROR_VALUE, BARREN_VALUE), side["mid_value"])
            for side in (new, old)]
    return pairs.groupBy("dataset_id", "warming_scenario").agg(
        F.count_if(old.isNull()).alias("added"), F.count_if(new.isNull()).alias("removed"),
        F.count_if(both & equal).alias("same"), F.count_if(both & ~equal).alias("changed"),
        F.max(F.abs(mids[0] - mids[1])).cast("decimal(7,1)").alias("max_change"))
