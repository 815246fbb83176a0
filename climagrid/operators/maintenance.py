"""Keeping the fact table consistent: replacement, merges, audit stamps,
cascades and integrity rules.

These are the table-level forms of what a relational store does with
transactions, triggers and constraints: each is a join, an anti join or an
aggregate over the whole table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climagrid.operators.common import bounded_broadcast
from climagrid.schema import SCENARIOS, STAT_COLUMNS

FACT_KEY = ["dataset_id", "coordinate_hash", "warming_scenario"]


def run_time_column(run_time: datetime | str | None) -> Column:
    """The run time T as a timestamp column (the current time when not given)."""
    if run_time is None:
        return F.current_timestamp()
    return F.lit(run_time).cast("timestamp")


def stamp_update(updated: Column, created_at: Column, updated_at: Column,
                 run_time: Column) -> tuple[Column, Column]:
    """Audit stamps after an update.

    An updated row keeps ``created_at`` and gets ``updated_at = T``, or its old
    ``updated_at`` plus one millisecond when that is not before T, so the
    stamp never moves backward.  Untouched rows keep both stamps.
    """
    bumped = F.when(updated_at >= run_time, updated_at + F.expr("INTERVAL 1 MILLISECOND")).otherwise(run_time)
    return created_at, F.when(updated, bumped).otherwise(updated_at)


def stamp_insert(df: DataFrame, run_time: Column) -> DataFrame:
    """Inserted rows get ``created_at = updated_at = T``."""
    return df.withColumn("created_at", run_time).withColumn("updated_at", run_time)


def select_datasets(facts: DataFrame, catalog: DataFrame, ids: list[int] | None = None) -> DataFrame:
    """Facts of the chosen datasets; an id missing from the catalog fails the job.

    By default every id above 40000.  The id check reads only the catalog; the
    fact filter is an ``isin`` that prunes dataset partitions at the scan.
    """
    known = {r["id"] for r in catalog.select("id").collect()}  # one row per dataset
    if ids is None:
        ids = sorted(i for i in known if i > 40000)
    unknown = sorted(set(ids) - known)
    if unknown:
        raise ValueError(f"dataset ids not in the catalog: {unknown}")
    return facts.where(F.col("dataset_id").isin(list(ids)))


def replace_datasets(stored: DataFrame, new_facts: DataFrame) -> DataFrame:
    """The table after replacing every dataset that ``new_facts`` holds.

    The new dataset ids are one row per dataset, so the anti join broadcasts
    them and the stored table is filtered without a shuffle.
    """
    ids = new_facts.select("dataset_id").distinct()
    kept = stored.join(F.broadcast(ids), "dataset_id", "left_anti")
    return kept.unionByName(new_facts, allowMissingColumns=True)


def merge_values(stored: DataFrame, updates: DataFrame, run_time: Column) -> tuple[DataFrame, DataFrame]:
    """Set ``values`` on stored facts whose key matches an update; insert nothing.

    Scenario text matches case-insensitively; a NULL scenario never matches.
    Returns the merged table (every stored row once per occurrence) and the
    updates that matched no row.  Duplicate update keys are rejected.
    """
    upd = updates.select(
        F.col("dataset_id").alias("_u_id"), F.col("coordinate_hash").alias("_u_hash"),
        F.lower(F.col("warming_scenario")).alias("_u_scen"), F.col("values").alias("_u_values"))
    cond = ((stored["dataset_id"] == upd["_u_id"])
            & (stored["coordinate_hash"] == upd["_u_hash"])
            & (F.lower(stored["warming_scenario"]) == upd["_u_scen"]))
    joined = stored.join(upd, cond, "left_outer")
    matched = F.col("_u_id").isNotNull()
    created, updated = stamp_update(matched, F.col("created_at"), F.col("updated_at"), run_time)
    merged = joined.select(
        *[c for c in STAT_COLUMNS],
        F.when(matched, F.col("_u_values")).otherwise(F.col("values")).alias("values"),
        created.alias("created_at"), updated.alias("updated_at"))
    skey = stored.select(F.col("dataset_id").alias("_u_id"),
                         F.col("coordinate_hash").alias("_u_hash"),
                         F.lower(F.col("warming_scenario")).alias("_u_scen"))
    unmatched = (upd.join(skey, ["_u_id", "_u_hash", "_u_scen"], "left_anti")
                 .select(F.col("_u_id").alias("dataset_id"),
                         F.col("_u_hash").alias("coordinate_hash"),
                         F.col("_u_scen").alias("warming_scenario"),
                         F.col("_u_values").alias("values")))
    return merged, unmatched


def duplicate_update_keys(updates: DataFrame) -> DataFrame:
    key = [F.col("dataset_id"), F.col("coordinate_hash"), F.lower(F.col("warming_scenario"))]
    return updates.groupBy(*key).count().where(F.col("count") > 1)


def upsert_by_key(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """For each key in either table: the new row if there is one, else the old row."""
    return old.join(new.select(key), key, "left_anti").unionByName(new)


def delete_datasets(facts: DataFrame, ids: list[int]) -> DataFrame:
    """Facts that remain after deleting datasets (rows of unknown datasets stay)."""
    return facts.where(~F.col("dataset_id").isin(list(ids)))


def category_digits(id_col: Column) -> Column:
    """Digits 2-3 of a five-digit dataset id."""
    return F.substring(id_col.cast("string"), 2, 2)


def rekey_facts(facts: DataFrame, id_map: DataFrame | None = None,
                scenario_map: DataFrame | None = None) -> DataFrame:
    """Carry renamed keys to every fact through old -> new maps.

    ``id_map`` has ``(old_id, new_id)``; ``scenario_map`` has
    ``(old_scenario, new_scenario)`` and matches case-insensitively.  Maps are
    one row per renamed key and are broadcast after a size check.
    """
    out = facts
    if id_map is not None:
        m = bounded_broadcast(id_map.select(F.col("old_id").alias("dataset_id"), "new_id"))
        out = (out.join(m, "dataset_id", "left")
               .withColumn("dataset_id", F.coalesce(F.col("new_id"), F.col("dataset_id")))
               .drop("new_id"))
    if scenario_map is not None:
        m = bounded_broadcast(scenario_map.select(
            F.lower(F.col("old_scenario")).alias("_old"), F.col("new_scenario")))
        out = (out.join(m, F.lower(out["warming_scenario"]) == m["_old"], "left")
               .withColumn("warming_scenario",
                           F.coalesce(F.col("new_scenario"), F.col("warming_scenario")))
               .drop("new_scenario", "_old"))
    return out


def replace_grid(cells: DataFrame, new_cells: DataFrame, facts: DataFrame, grid: str) -> DataFrame:
    """Cells after replacing all cells of ``grid``; refused while facts would dangle.

    Returns the new cell table, or raises when some stored fact refers to a
    cell of that grid that the new set lacks.
    """
    vanishing = (cells.where(F.col("grid") == grid).select("coordinate_hash")
                 .join(new_cells.select("coordinate_hash"), "coordinate_hash", "left_anti"))
    orphans = facts.select("coordinate_hash").join(vanishing, "coordinate_hash", "left_semi")
    if orphans.limit(1).count() > 0:
        raise ValueError(f"stored facts still refer to {grid} cells that would vanish")
    return cells.where(F.col("grid") != grid).unionByName(
        new_cells.where(F.col("grid") == grid))


def integrity_report(facts: DataFrame, cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every broken key, reference, uniqueness or range rule as ``(rule, key, n)``.

    Reference checks are anti joins against the catalog and cell tables;
    uniqueness checks are aggregates with partial combining.  NULL references
    pass, as foreign keys do.
    """
    def as_row(df: DataFrame, rule: str, key: Column) -> DataFrame:
        return df.select(F.lit(rule).alias("rule"), key.cast("string").alias("key"), "n")

    ids = bounded_broadcast(catalog.select(F.col("id").alias("dataset_id")).distinct())
    unknown_ds = (facts.where(F.col("dataset_id").isNotNull())
                  .join(ids, "dataset_id", "left_anti")
                  .groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n")))
    hashes = (facts.where(F.col("coordinate_hash").isNotNull())
              .groupBy("coordinate_hash").agg(F.count(F.lit(1)).alias("n")))
    unknown_cell = hashes.join(cells.select("coordinate_hash"), "coordinate_hash", "left_anti")
    scen = facts.where(F.col("warming_scenario").isNotNull()
                       & ~F.lower(F.col("warming_scenario")).isin(*SCENARIOS))
    unknown_scen = scen.groupBy("warming_scenario").agg(F.count(F.lit(1)).alias("n"))
    # Facts without a scenario, or with an empty one, have the same key, which ends with a bar.
    dup_fact = (facts.withColumn("warming_scenario", F.coalesce("warming_scenario", F.lit("")))
                .groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    dup_key = F.concat_ws("|", F.col("dataset_id").cast("string"), F.col("coordinate_hash"),
                          F.col("warming_scenario"))
    dup_cell = (cells.groupBy("coordinate_hash").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1))
    dup_slug = (catalog.groupBy(F.lower(F.col("slug")).alias("slug"))
                .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return (as_row(unknown_ds, "unknown_dataset", F.col("dataset_id"))
            .unionByName(as_row(unknown_cell, "unknown_cell", F.col("coordinate_hash")))
            .unionByName(as_row(unknown_scen, "unknown_scenario", F.col("warming_scenario")))
            .unionByName(as_row(dup_fact, "duplicate_fact", dup_key))
            .unionByName(as_row(dup_cell, "duplicate_cell", F.col("coordinate_hash")))
            .unionByName(as_row(dup_slug, "duplicate_slug", F.col("slug"))))


def quality_counts(facts: DataFrame) -> DataFrame:
    """Per dataset: facts, cells, error/barren cells, gaps, zero baselines, NULL mids.

    Two aggregates: per (dataset, cell) first, with partial combining, then
    per dataset over the much smaller cell rows.
    """
    valid = facts.where(F.col("warming_scenario").isin(*SCENARIOS))
    vals = [F.col("low_value"), F.col("mid_value"), F.col("high_value")]
    any_is = lambda v: F.max(F.greatest(*[F.coalesce(c == v, F.lit(False)) for c in vals]))
    per_cell = valid.groupBy("dataset_id", "coordinate_hash").agg(
        F.count(F.lit(1)).alias("facts"),
        any_is(-99999).alias("has_error"),
        any_is(-88888).alias("has_barren"),
        F.count_distinct("warming_scenario").alias("n_scen"),
        F.max(F.coalesce((F.col("warming_scenario") == "0.5") & (F.col("mid_value") == 0),
                         F.lit(False))).alias("zero_base"),
        F.count_if(F.col("mid_value").isNull()).alias("null_mid"))
    return per_cell.groupBy("dataset_id").agg(
        F.sum("facts").alias("facts"),
        F.count(F.lit(1)).alias("cells"),
        F.count_if("has_error").alias("error_cells"),
        F.count_if("has_barren").alias("barren_cells"),
        F.count_if(F.col("n_scen") < len(SCENARIOS)).alias("cells_missing_scenario"),
        F.count_if("zero_base").alias("zero_baseline_cells"),
        F.sum("null_mid").alias("null_mid_facts"))
