"""Exchange jobs: CSV exports, COPY text loads, GeoJSON reads, address files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import enrich as en
from climagrid.session import run_dir
from climagrid.sources import geojson as gj
from climagrid.sources import netcdf
from climagrid.sources import text_tables as tt
from climagrid.sources.store import DatasetStore
from climagrid.sources.tables import read_table, stored


def table_csv_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export datasets, coordinates and statistics CSV files; return statistics read back."""
    out_dir = out_dir or run_dir(spark, "table_csv_export")
    paths = tt.export_tables(read_table(spark, tables_dir, "dataset_catalog"),
                             read_table(spark, tables_dir, "grid_cells"),
                             read_table(spark, tables_dir, "stored_facts"), out_dir)
    return tt.read_csv(spark, paths["statistics"], tt.STAT_CSV_SCHEMA)


def bulk_load_statistics(spark: SparkSession, copy_path: str,
                         store: DatasetStore | None = None) -> tuple[DataFrame, DataFrame]:
    """Replace the statistics table with COPY text: truncate, then load.

    Readers of ``store`` see the old table until the new one is complete.
    Returns the new table and the rejected lines, which are also written as a
    table of their own.
    """
    folder = run_dir(spark, "table_bulk_load")
    rows, rejected = tt.load_copy_text(spark, copy_path)
    store = store or DatasetStore(spark, f"{folder}/statistics")
    return store.replace(rows).select(*rows.columns), stored(rejected, f"{folder}/rejected")


def scan_features(spark: SparkSession, features_dir: str) -> tuple[DataFrame, DataFrame]:
    """Exported feature lines read back into typed rows with bounds, and how many were invalid."""
    rows, invalid = gj.read_features(spark, features_dir)
    return rows, stored(invalid, f"{run_dir(spark, 'feature_scan')}/invalid")


def geocode_address_file(spark: SparkSession, csv_path: str, tables_dir: str,
                         out_path: str | None = None) -> DataFrame:
    """Read an address CSV, geocode it and write the enriched CSV; return it read back."""
    addresses = tt.read_address_csv(spark, csv_path)
    out, _cache = en.geocode(addresses, read_table(spark, tables_dir, "gazetteer"))
    out_path = out_path or f"{run_dir(spark, 'address_csv')}/geocoded"
    tt.write_csv(out, out_path)
    return tt.read_csv(spark, out_path, tt.GEOCODED_CSV_SCHEMA)


def scan_grid_files(spark: SparkSession, files_dir: str, tables_dir: str) -> DataFrame:
    """Delivered gridded files as one row per level and cell, with every catalogued variable.

    A file lacks most variables; those are NULL, like its missing values.  The
    warming level is the dimension ``wl``, or ``time`` in older files.
    """
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    names = catalog.select(F.explode("variables.name").alias("name")).distinct()  # a few per dataset
    variables = sorted(r["name"] for r in names.collect())
    rows = netcdf.read_grid_files(spark, files_dir, ["wl", "time", "lat", "lon"], variables)
    return rows.withColumn("wl", F.coalesce("wl", "time")).drop("time")
