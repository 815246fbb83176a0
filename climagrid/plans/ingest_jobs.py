"""Ingest jobs: delivered files -> published statistics table.

Each job takes a Spark session and the folder holding the input tables, and
returns the resulting DataFrame.  Jobs that publish a table write it under the
session's shared folder and return it read back from storage, which also cuts
the lineage of what they computed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import history as hs
from climagrid.operators import ingest as ing
from climagrid.operators import maintenance as mt
from climagrid.schema import STAT_COLUMNS
from climagrid.plans.store_jobs import FACT_COLUMNS, copy_of_stored_facts
from climagrid.session import run_dir
from climagrid.sources.store import DatasetStore
from climagrid.sources.tables import read_table, stored


# The datasets that a refresh loads unless told otherwise, and its run time.
REFRESH_IDS = (40104, 20102, 20901, 10101, 40801)
REFRESH_TIME = "2026-07-01T00:00:00Z"


@dataclass
class IngestRun:
    """The live table after a run, its row counts per dataset, the catalog entries without a
    file, and the catalog after the run where the run changes it.  All but the first are small
    tables written beside the statistics."""

    statistics: DataFrame
    report: DataFrame
    undelivered: DataFrame | None = None
    catalog: DataFrame | None = None


def _publish(facts: DataFrame, store: DatasetStore) -> tuple[DataFrame, DataFrame]:
    """Replace the datasets of ``facts``; the live table, and its rows of those datasets."""
    ids = store.write(facts)
    live = store.read(facts)
    return live, live.where(F.col("dataset_id").isin(ids))


def _chosen(catalog: DataFrame, ids: list[int] | None) -> DataFrame:
    """The catalog entries with these ids (all without ids); an unknown id is an error."""
    if ids is None:
        return catalog
    chosen = catalog.where(F.col("id").isin(ids))
    unknown = set(ids) - {r["id"] for r in chosen.select("id").distinct().collect()}
    if unknown:
        raise ValueError(f"not in the catalog: {sorted(unknown)}")
    return chosen


def run_regional_ingest(spark: SparkSession, tables_dir: str, store: DatasetStore | None = None,
                        ids: list[int] | None = None) -> IngestRun:
    """Load the newest delivery of every catalogued regional file, or of those of the datasets
    ``ids``, replacing its dataset."""
    cube = read_table(spark, tables_dir, "cube_rows")
    catalog = _chosen(read_table(spark, tables_dir, "dataset_catalog"), ids)
    files = ing.catalog_files(catalog, "RCM")
    folder = run_dir(spark, "ingest_regional")
    live, written = _publish(ing.regional_statistics(cube, catalog, files),
                             store or DatasetStore(spark, f"{folder}/statistics"))
    tagged = ing.latest_deliveries(ing.tag_dataset(cube, files))
    report = stored(ing.ingest_report(tagged, written), f"{folder}/report")
    return IngestRun(live.select(*STAT_COLUMNS), report)


def ingest_regional_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional cube files -> long statistics (quantised low, mid, high per cell and level)."""
    return run_regional_ingest(spark, tables_dir).statistics


def ingest_global_files(spark: SparkSession, tables_dir: str, store: DatasetStore | None = None,
                        ids: list[int] | None = None) -> DataFrame:
    """Global files (one column per level) -> mid-only long statistics, replacing their datasets."""
    gcm = read_table(spark, tables_dir, "gcm_rows")
    catalog = _chosen(read_table(spark, tables_dir, "dataset_catalog"), ids)
    store = store or DatasetStore(spark, f"{run_dir(spark, 'ingest_global')}/statistics")
    return _publish(ing.global_statistics(gcm, catalog), store)[0].select(*STAT_COLUMNS)


def run_catalog_ingest(spark: SparkSession, tables_dir: str,
                       store: DatasetStore | None = None) -> IngestRun:
    """Load every catalog dataset, regional and global, in one run."""
    cube = read_table(spark, tables_dir, "cube_rows")
    gcm = read_table(spark, tables_dir, "gcm_rows")
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    folder = run_dir(spark, "ingest_all")
    live, written = _publish(ing.all_statistics(cube, gcm, catalog),
                             store or DatasetStore(spark, f"{folder}/statistics"))
    return IngestRun(live.select(*STAT_COLUMNS), stored(_row_counts(written), f"{folder}/report"),
                     stored(ing.undelivered_entries(catalog, cube, gcm), f"{folder}/undelivered"))


def ingest_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog dataset in one statistics table."""
    return run_catalog_ingest(spark, tables_dir).statistics


def run_refresh(spark: SparkSession, tables_dir: str, ids: Iterable[int] = REFRESH_IDS,
                run_time: datetime | str | None = REFRESH_TIME, store: DatasetStore | None = None,
                live_catalog: DataFrame | None = None, dry_run: bool = False) -> IngestRun:
    """Load chosen datasets, regional or global, with their percentiles into the live table.

    An unknown id fails the run before anything changes.  Datasets without a
    delivered file keep their rows and are listed.  The chosen entries replace
    those of ``live_catalog``.  Without a ``store`` the run changes a copy of
    the stored regional and global facts.  A dry run counts the new rows per
    dataset and writes nothing; its tables are what the run would give.
    """
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    chosen = _chosen(catalog, sorted(set(ids)))
    cube, gcm = (read_table(spark, tables_dir, name) for name in ("cube_rows", "gcm_rows"))
    percentiles = ing.percentile_statistics(read_table(spark, tables_dir, "pctl_rows"), chosen)
    new = mt.stamp_insert(ing.all_statistics(cube, gcm, chosen).join(percentiles, mt.FACT_KEY, "left"),
                          mt.run_time_column(run_time)).select(*FACT_COLUMNS)
    missing = ing.undelivered_entries(chosen, cube, gcm)
    revised = mt.upsert_by_key(live_catalog if live_catalog is not None else catalog, chosen)
    if dry_run:
        old = store.read(new) if store else _existing_facts(spark, tables_dir)
        return IngestRun(mt.replace_datasets(old, new).select(*FACT_COLUMNS), _row_counts(new), missing, revised)
    folder = run_dir(spark, "refresh")
    if store is None:
        store = DatasetStore(spark, f"{folder}/statistics")
        store.write(_existing_facts(spark, tables_dir))
    live, written = _publish(new, store)
    return IngestRun(live.select(*FACT_COLUMNS), stored(_row_counts(written), f"{folder}/report"),
                     stored(missing, f"{folder}/undelivered"), stored(revised, f"{folder}/dataset_catalog"))


def _existing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_facts").unionByName(
        read_table(spark, tables_dir, "global_facts"))


def _row_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_written"))


def refresh_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics table after loading a few chosen datasets with their percentiles."""
    return run_refresh(spark, tables_dir).statistics


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that each redelivered file adds, removes, keeps and changes."""
    return ing.redelivery_changes(read_table(spark, tables_dir, "cube_rows"),
                                  read_table(spark, tables_dir, "dataset_catalog"))


def delivery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every statistic of every delivery with the span of time in which it held."""
    return hs.delivery_history(*[read_table(spark, tables_dir, t) for t in ("cube_rows", "gcm_rows", "dataset_catalog")])


def statistics_as_of(spark: SparkSession, tables_dir: str, time: datetime | str) -> DataFrame:
    """The statistics table as it stood at a past time."""
    return hs.as_of(delivery_history(spark, tables_dir), time)


def tile_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map tiles that redelivered files make out of date."""
    return hs.tile_differences(*[read_table(spark, tables_dir, t) for t in ("cube_rows", "dataset_catalog", "grid_cells")])


def undelivered_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries whose file never arrived (reported, not an error)."""
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    return ing.undelivered_entries(catalog, read_table(spark, tables_dir, "cube_rows"),
                                   read_table(spark, tables_dir, "gcm_rows"))


def _rcm_tagged(spark: SparkSession, tables_dir: str, grid: str | None = None) -> DataFrame:
    cube = read_table(spark, tables_dir, "cube_rows")
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    return ing.tag_dataset(cube, ing.catalog_files(catalog, grid))


def tag_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flattened row with its catalog dataset id, grid and unit."""
    return _rcm_tagged(spark, tables_dir).select(
        "dataset_id", "grid", "unit", *ing.ROW_COLUMNS)


def _file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of catalogued files, each once, with the variables that their files declare."""
    files = ing.declared_variables(read_table(spark, tables_dir, "dataset_catalog"))
    return read_table(spark, tables_dir, "cube_rows").join(files, "source_file")


def drop_empty_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows with at least one declared variable present."""
    return ing.drop_empty_cells(_file_rows(spark, tables_dir)).select(*ing.ROW_COLUMNS)


def map_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw low, mid and high of every regional row by the catalog roles."""
    return ing.map_variables(_rcm_tagged(spark, tables_dir, "RCM")).select(
        "dataset_id", "delivered_at", "wl", "lat", "lon", "low", "mid", "high")


def to_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept row as a fact row, all deliveries and repeats kept."""
    kept = ing.drop_empty_cells(_rcm_tagged(spark, tables_dir, "RCM"))
    return ing.to_statistics(ing.map_variables(kept))


def unpivot_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six rows per global row, one per warming level."""
    return ing.unpivot_scenarios(read_table(spark, tables_dir, "gcm_rows"))


def _latest_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.drop_empty_cells(ing.latest_deliveries(_file_rows(spark, tables_dir)))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` non-empty rows of each file's newest delivery, in index order."""
    return ing.sample_rows(_latest_kept(spark, tables_dir), n)


def batch_slice(spark: SparkSession, tables_dir: str, file: str | None = None,
                b: int = 1, n: int = 1_500_000) -> DataFrame:
    """Batch ``b`` of ``n`` rows of one file (default: the file with most rows)."""
    if file is None:
        catalogued = _file_rows(spark, tables_dir).select("source_file")
        file = ing.largest_file(catalogued).first()["source_file"]
    kept = _latest_kept(spark, tables_dir).where(F.col("source_file") == file)
    return ing.batch_slice(kept, b, n).drop("_pos")


def grid_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Axis ranges, sizes and steps of every file's newest delivery."""
    cube = read_table(spark, tables_dir, "cube_rows")
    gcm = read_table(spark, tables_dir, "gcm_rows")
    parts = [ing.latest_deliveries(rows.select("source_file", "delivered_at", "lon", "lat"), files_bounded=False)
             for rows in (cube, gcm)]
    return ing.grid_axes(parts[0].unionByName(parts[1]))


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file delivery with its row count and whether it is the newest."""
    return ing.delivery_log(read_table(spark, tables_dir, "cube_rows"),
                            read_table(spark, tables_dir, "gcm_rows"))


def pack_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each percentile row packed into one quantised array."""
    packed = ing.pack_percentiles(read_table(spark, tables_dir, "pctl_rows"),
                                  read_table(spark, tables_dir, "dataset_catalog"))
    return packed.select("source_file", "wl", "lat", "lon", "values",
                         F.size("values").alias("n"))


def load_percentiles(spark: SparkSession, tables_dir: str,
                     store: DatasetStore | None = None) -> DataFrame:
    """Percentile files as facts carrying only ``values``, replacing their datasets in ``store``
    (by default a copy of the stored facts).  Returns the rows of those datasets."""
    facts = ing.percentile_statistics(read_table(spark, tables_dir, "pctl_rows"),
                                      read_table(spark, tables_dir, "dataset_catalog"))
    store = store or copy_of_stored_facts(spark, tables_dir, "load_percentiles")
    return _publish(facts, store)[1].select("dataset_id", "coordinate_hash", "warming_scenario", "values")


def normalize_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File coordinates with -0.0 replaced by 0.0, every other value unchanged."""
    from climagrid.functions.keys import normalize_zero as nz

    cube = read_table(spark, tables_dir, "cube_rows")
    return cube.select("source_file", "delivered_at", "wl",
                       nz(F.col("lat")).alias("lat"), nz(F.col("lon")).alias("lon"))


def quantize_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw value of catalogued files quantised by the dataset's unit."""
    from climagrid.functions.values import quantize

    tagged = _rcm_tagged(spark, tables_dir)
    return tagged.select("source_file", "delivered_at", "wl", "lat", "lon",
                         *[quantize(F.col(v), F.col("unit")).alias(f"q_{v}")
                           for v in ing.RCM_VARIABLES])


def quantize_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older-format conversions of each mean: nanosecond days and one-decimal degrees."""
    from climagrid.functions.values import is_missing, legacy_days, round_tenth_even

    cube = read_table(spark, tables_dir, "cube_rows").where(~is_missing(F.col("mean")))
    ns = (F.col("mean") * F.lit(86400e9)).try_cast("long")
    return cube.select("source_file", "wl", "lat", "lon", legacy_days(ns).alias("days"),
                       round_tenth_even(F.col("mean")).alias("temp_c"))


def scenario_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct warming level, its label, whether it is known, and its row count."""
    from climagrid.functions.values import is_known_scenario
    from climagrid.functions.values import scenario_label as label

    cube = read_table(spark, tables_dir, "cube_rows")
    counts = cube.groupBy("wl").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("wl", label(F.col("wl")).alias("label"),
                         is_known_scenario(label(F.col("wl"))).alias("known"), "rows")
