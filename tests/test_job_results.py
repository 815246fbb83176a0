"""What jobs leave beside their output, and changes to one dataset of a live table."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from climagrid.operators import enrich
from climagrid.plans import enrich_jobs, exchange_jobs, ingest_jobs, reconcile_jobs, store_jobs

FACTS = "dataset_id int, coordinate_hash string, warming_scenario string, mid_value decimal(6,1)"


def test_catalog_without_deleted_and_undelivered_entries(spark, sf01):
    catalog = spark.read.parquet(f"{sf01}/dataset_catalog.parquet")
    _facts, left = store_jobs.run_cascade_delete(spark, sf01)
    assert left.count() == catalog.where("substring(string(id), 2, 2) != '09'").count()
    files = {r.source_file for t in ("cube_rows", "gcm_rows")
             for r in spark.read.parquet(f"{sf01}/{t}.parquet").select("source_file").distinct().collect()}
    run = ingest_jobs.run_catalog_ingest(spark, sf01)
    assert {r.id for r in run.undelivered.collect()} == {
        r.id for r in catalog.collect() if r.filename not in files}


def test_invalid_feature_lines_are_counted(spark, tmp_path):
    # Made-up lines that are no features.
    (tmp_path / "lines.txt").write_text('{"type":"Other"}\nnot json\n')
    rows, invalid = exchange_jobs.scan_features(spark, str(tmp_path))
    assert rows.count() == 0 and invalid.first().invalid == 2


def test_checks_report_and_fail(spark, sf01):
    points, counts = reconcile_jobs.run_validate_points(spark, sf01)
    assert counts.first().asDict() == {
        "processed": points.count(), "valid": points.where("status != 'mismatch'").count()}
    failing = reconcile_jobs.validate_checksums(spark, sf01).where(F.size("failed") > 0).count()
    if failing:
        with pytest.raises(SystemExit, match=f"^{failing} tiles"):
            reconcile_jobs.require_valid_checksums(spark, sf01)
    else:
        assert reconcile_jobs.require_valid_checksums(spark, sf01).count()


def test_each_missing_address_key_is_looked_up_once(spark, sf01, tmp_path):
    calls = str(tmp_path / "calls")

    def resolver(keys: pd.DataFrame) -> pd.DataFrame:
        with open(calls, "a") as file:
            file.writelines(f"{a}|{b}\n" for a, b in zip(keys["country"], keys["city"]))
        return keys.assign(place_name=None, long=None, lat=None, status="miss")

    out, cache = enrich_jobs.run_geocode(spark, sf01, resolver=resolver)
    out.collect()
    misses = cache.where(F.col("place_name") == enrich.NOT_FOUND_NAME).count()
    asked = open(calls).read().splitlines() if misses else []
    assert len(asked) == len(set(asked)) == misses
    again, _cache = enrich_jobs.run_geocode(spark, sf01, cache=cache, resolver=resolver)
    assert again.count() == out.count()
    assert (open(calls).read().splitlines() if misses else []) == asked


def test_source_points_are_not_shuffled_to_their_tiles(spark, sf01):
    plan = reconcile_jobs.bbox_filter(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(file_key" not in plan
    assert "hashpartitioning(dataset_id" not in plan.split("BroadcastExchange")[0]
