"""Scenario views over stored statistics: pivots, percentages, rebasing, export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climagrid.operators import regions
from climagrid.operators import scenarios as sc
from climagrid.operators.comparison import compare_models as compare
from climagrid.operators.common import bounded_broadcast
from climagrid.schema import WIDE_COLUMNS
from climagrid.session import run_dir
from climagrid.sources.tables import read_table, stored

OCC_KEY = ["dataset_id", "coordinate_hash", "occurrence"]


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_facts")


def pivot_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows per dataset and cell, repeated facts kept as occurrences."""
    return sc.pivot_scenarios(_facts(spark, tables_dir)).select(*OCC_KEY, *WIDE_COLUMNS)


def pivot_scenarios_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one wide row per dataset and cell, largest value per column."""
    return sc.pivot_scenarios_max(_facts(spark, tables_dir))


def percent_of_baseline(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Each level's mid as a whole percentage of the baseline mid."""
    return sc.percent_of_baseline(sc.pivot_scenarios(_facts(spark, tables_dir)), OCC_KEY, compat)


def rebase_baseline(spark: SparkSession, tables_dir: str, neutral_low_high: float = 0.0,
                    neutral_mid: float = 1.0, compat: bool = False) -> DataFrame:
    """Baseline moved to absolute columns, neutral values in its place."""
    return sc.rebase_baseline(sc.pivot_scenarios(_facts(spark, tables_dir)), OCC_KEY,
                              neutral_low_high, neutral_mid, compat)


def change_to_absolute(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Absolute values of change datasets (baseline plus each delta)."""
    catalog = read_table(spark, tables_dir, "dataset_catalog")
    change_ids = bounded_broadcast(
        catalog.where(F.col("is_change")).select(F.col("id").alias("dataset_id")))
    facts = _facts(spark, tables_dir).join(change_ids, "dataset_id", "left_semi")
    return sc.change_to_absolute(sc.pivot_scenarios_max(facts), compat)


def export_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export's 18 values and centre per cell and occurrence."""
    return sc.export_projection(_facts(spark, tables_dir),
                                read_table(spark, tables_dir, "dataset_catalog"),
                                read_table(spark, tables_dir, "grid_cells"))


def attach_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows joined to their cell's centre and box."""
    wide = sc.pivot_scenarios(_facts(spark, tables_dir))
    return sc.attach_cells(wide, read_table(spark, tables_dir, "grid_cells"))


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional projections averaged onto the global grid, beside the global ones."""
    facts = _facts(spark, tables_dir).unionByName(read_table(spark, tables_dir, "global_facts"))
    return compare(facts, read_table(spark, tables_dir, "dataset_catalog"),
                   read_table(spark, tables_dir, "grid_cells"))


def region_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset averaged over each map region and warming level, weighted by area."""
    facts = _facts(spark, tables_dir).unionByName(read_table(spark, tables_dir, "global_facts"))
    return regions.region_averages(facts, *[read_table(spark, tables_dir, t)
                                            for t in ("dataset_catalog", "grid_cells", "map_layers")])


def run_region_percentiles(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Percentiles of each map region, and the quarantined rows whose percentiles fall."""
    curves, falling = regions.percentile_curves(read_table(spark, tables_dir, "pctl_rows"),
                                                read_table(spark, tables_dir, "dataset_catalog"))
    found = regions.region_percentiles(curves, read_table(spark, tables_dir, "grid_cells"),
                                       read_table(spark, tables_dir, "map_layers"))
    return found, stored(falling, f"{run_dir(spark, 'region_percentiles')}/quarantined")


def region_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spread of outcomes over each map region and warming level."""
    return run_region_percentiles(spark, tables_dir)[0]
