"""Table maintenance jobs over the stored facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import ingest as ing
from climagrid.operators import maintenance as mt
from climagrid.schema import STAT_COLUMNS
from climagrid.session import run_dir
from climagrid.sources.store import DatasetStore
from climagrid.sources.tables import read_table, stored

FACT_COLUMNS = STAT_COLUMNS + ["values", "created_at", "updated_at"]


def copy_of_stored_facts(spark: SparkSession, tables_dir: str, job: str) -> DatasetStore:
    """A store seeded with the current stored facts, as the table to change."""
    store = DatasetStore(spark, f"{run_dir(spark, job)}/statistics")
    store.write(read_table(spark, tables_dir, "stored_facts"))
    return store


def run_replace_dataset(spark: SparkSession, tables_dir: str,
                        run_time: datetime | str | None = None, dry_run: bool = False,
                        store: DatasetStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the facts of every freshly ingested regional dataset.

    Returns the resulting table and its row counts per dataset.  A dry run
    computes the same counts and writes nothing.
    """
    new = ing.regional_statistics(read_table(spark, tables_dir, "cube_rows"),
                                  read_table(spark, tables_dir, "dataset_catalog"))
    new = mt.stamp_insert(new.withColumn("values", F.lit(None).cast("array<decimal(6,1)>")),
                          mt.run_time_column(run_time)).select(*FACT_COLUMNS)
    if dry_run:
        result = mt.replace_datasets(read_table(spark, tables_dir, "stored_facts"), new)
    else:
        store = store or copy_of_stored_facts(spark, tables_dir, "replace_dataset")
        store.write(new)
        result = store.read()
    result = result.select(*FACT_COLUMNS)
    counts = result.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows"))
    return result, counts


def replace_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with every freshly ingested dataset replaced as a whole."""
    return run_replace_dataset(spark, tables_dir)[0]


def run_merge_percentiles(spark: SparkSession, tables_dir: str,
                          run_time: datetime | str | None = None,
                          store: DatasetStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge percentile arrays into the facts of ``store`` (by default a copy of the stored facts).

    Only datasets with at least one matched update are rewritten.  Returns
    the merged table and the updates that matched nothing, which are also
    written as a table of their own.
    """
    folder = run_dir(spark, "merged_percentiles")
    store = store or copy_of_stored_facts(spark, tables_dir, "merge_percentiles")
    facts = store.read(read_table(spark, tables_dir, "stored_facts"))
    updates = stored(ing.percentile_statistics(read_table(spark, tables_dir, "pctl_rows"),
                                               read_table(spark, tables_dir, "dataset_catalog")),
                     f"{folder}/updates")
    if mt.duplicate_update_keys(updates).limit(1).count():
        raise ValueError("percentile updates repeat a key")
    merged, unmatched = mt.merge_values(facts, updates, mt.run_time_column(run_time))
    unmatched = stored(unmatched, f"{folder}/unmatched")
    keys = facts.select("dataset_id", "coordinate_hash",
                         F.lower(F.col("warming_scenario")).alias("warming_scenario"))
    touched = (updates.select("dataset_id", "coordinate_hash", "warming_scenario")
               .join(keys, ["dataset_id", "coordinate_hash", "warming_scenario"], "left_semi")
               .select("dataset_id").distinct())
    # One row per dataset: a bounded broadcast filter.
    store.write(merged.join(F.broadcast(touched), "dataset_id", "left_semi"))
    return store.read().select(*FACT_COLUMNS), unmatched


def merge_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with percentile arrays set from the percentile files."""
    return run_merge_percentiles(spark, tables_dir)[0]


def select_datasets(spark: SparkSession, tables_dir: str, ids: list[int] | None = None) -> DataFrame:
    """Stored facts of the chosen datasets (default: every id above 40000)."""
    facts = read_table(spark, tables_dir, "stored_facts")
    return mt.select_datasets(facts, read_table(spark, tables_dir, "dataset_catalog"),
                              ids).select(*STAT_COLUMNS)


def run_cascade_delete(spark: SparkSession, tables_dir: str,
                       ids: list[int] | None = None,
                       store: DatasetStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Delete datasets with their facts and catalog entries.

    By default every catalog id whose category digits are 09, from a copy of
    the stored facts unless a ``store`` is given.  Returns the remaining facts
    and the remaining catalog, written as a new table.  The fact partitions of the
    deleted datasets are dropped from the live table without rewriting the
    others.
    """
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    if ids is None:
        ids = [r["id"] for r in catalog.where(mt.category_digits(F.col("id")) == "09")
               .select("id").collect()]  # one row per dataset
    store = store or copy_of_stored_facts(spark, tables_dir, "cascade_delete")
    store.drop(ids)
    remaining = stored(catalog.where(~F.col("id").isin(ids)), f"{run_dir(spark, 'catalog')}/dataset_catalog")
    return store.read(read_table(spark, tables_dir, "stored_facts")).select(*STAT_COLUMNS), remaining


def cascade_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts left after deleting the datasets of category 09."""
    return run_cascade_delete(spark, tables_dir)[0]


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken key, reference, uniqueness and range rules of the stored tables."""
    return mt.integrity_report(read_table(spark, tables_dir, "stored_facts"),
                               read_table(spark, tables_dir, "grid_cells"),
                               read_table(spark, tables_dir, "dataset_catalog"))


def statistics_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dataset quality counts of the stored facts."""
    return mt.quality_counts(read_table(spark, tables_dir, "stored_facts"))


def replace_grid(spark: SparkSession, tables_dir: str, grid: str = "RCM",
                 new_cells: DataFrame | None = None) -> DataFrame:
    """Cells after replacing all cells of ``grid``, refused while facts would dangle.

    The new cell table is written to a fresh folder and returned read back.  Without ``new_cells`` the grid is rebuilt from its own cells' centres, with
    keys and boxes recomputed, which is the refresh done after a key format
    change.
    """
    from climagrid.operators.geometry import build_cells

    cells = read_table(spark, tables_dir, "grid_cells")
    facts = read_table(spark, tables_dir, "stored_facts")
    if new_cells is None:
        new_cells = build_cells(cells.where(F.col("grid") == grid).select("grid", "lon", "lat"))
    return stored(mt.replace_grid(cells, new_cells, facts, grid), f"{run_dir(spark, 'replace_grid')}/grid_cells")
