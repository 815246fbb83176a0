"""Enrichment jobs: geocoding and attaching cell statistics to points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climagrid.operators import enrich as en
from climagrid.operators import nearest as nr
from climagrid.operators import spelling
from climagrid.session import run_dir
from climagrid.sources.tables import read_table, stored

DEFAULT_DATASET = 40104
# What makes up a place's climate when places are compared.
ANALOGUE_DATASETS = (40104, 20201, 20601)


def best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best gazetteer place for each country and city."""
    return en.best_match(read_table(spark, tables_dir, "gazetteer")).select(
        "country", "city", "place_id", "place_name", "candidates")


def run_geocode(spark: SparkSession, tables_dir: str, cache: DataFrame | None = None,
                resolver=None) -> tuple[DataFrame, DataFrame]:
    """Every address with its place, and the lookup cache of hits and misses for the next run.

    The cache is written as a table of its own; ``cache`` is that of an earlier run.
    """
    out, cache = en.geocode(read_table(spark, tables_dir, "addresses"),
                            read_table(spark, tables_dir, "gazetteer"), cache, resolver)
    return out, stored(cache, f"{run_dir(spark, 'geocode')}/cache")


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address with its best place or the miss marker."""
    return run_geocode(spark, tables_dir)[0]


def enrich_points(spark: SparkSession, tables_dir: str,
                  dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Each point with the six mids of the cell containing it."""
    return en.enrich_points(read_table(spark, tables_dir, "points"),
                            read_table(spark, tables_dir, "stored_facts"), dataset_id)


def points_scenario_percentages(spark: SparkSession, tables_dir: str,
                                dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Each point's level mids as percentages of its baseline."""
    return en.points_scenario_percentages(read_table(spark, tables_dir, "points"),
                                          read_table(spark, tables_dir, "stored_facts"),
                                          dataset_id)


def address_climate_enrichment(spark: SparkSession, tables_dir: str,
                               dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Geocoded addresses with the six mids of the cell at each place."""
    geocoded, _cache = en.geocode(read_table(spark, tables_dir, "addresses"),
                                  read_table(spark, tables_dir, "gazetteer"))
    return en.address_climate(geocoded, read_table(spark, tables_dir, "stored_facts"),
                              dataset_id)


def exposure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per legend class, for every regional dataset and warming level."""
    return en.exposure_report(read_table(spark, tables_dir, "points"),
                              read_table(spark, tables_dir, "stored_facts"),
                              read_table(spark, tables_dir, "dataset_catalog"))


def approximate_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended place of every address that the exact lookup misses."""
    return spelling.approximate_geocode(read_table(spark, tables_dir, "addresses"),
                                        read_table(spark, tables_dir, "gazetteer"))


def nearest_valued_cell(spark: SparkSession, tables_dir: str, dataset_id: int = DEFAULT_DATASET) -> DataFrame:
    """Each point with the six mids of the nearest cell that has any."""
    return nr.nearest_valued_cell(read_table(spark, tables_dir, "points"), read_table(spark, tables_dir, "stored_facts"),
                                  read_table(spark, tables_dir, "grid_cells"), dataset_id)


def climate_analogues(spark: SparkSession, tables_dir: str, datasets: tuple[int, ...] = ANALOGUE_DATASETS,
                      level: str = "2.0") -> DataFrame:
    """For each point, the place whose climate today is most like the point's at a warming level."""
    return nr.climate_analogues(
        read_table(spark, tables_dir, "points"), read_table(spark, tables_dir, "stored_facts"),
        read_table(spark, tables_dir, "dataset_catalog"), read_table(spark, tables_dir, "grid_cells"), datasets, level)
