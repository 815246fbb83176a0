"""Table replacement and merging, checked against SQL over the same tables with a fixed run time."""

from pyspark.sql import functions as F

from climagrid.plans import ingest_jobs, reference_sql, store_jobs
from tests.compare import assert_same, rows_of

T = "2026-07-01 00:00:00"
def _rows(df):
    return rows_of([r.asDict() for r in df.collect()], df.columns)


FACTS = ("dataset_id, coordinate_hash, warming_scenario, low_value, mid_value, high_value, "
         '"values", created_at, updated_at')


def test_merge_percentiles(spark, sf01, odd):
    updates = reference_sql("load_percentiles")
    sql = f"""
        WITH u AS ({updates})
        SELECT s.dataset_id, s.coordinate_hash, s.warming_scenario, s.low_value, s.mid_value,
               s.high_value,
               CASE WHEN u.dataset_id IS NULL THEN s."values" ELSE u."values" END AS "values",
               s.created_at,
               CASE WHEN u.dataset_id IS NULL THEN s.updated_at
                    WHEN s.updated_at >= TIMESTAMP '{T}' THEN s.updated_at + INTERVAL 1 MILLISECOND
                    ELSE TIMESTAMP '{T}' END AS updated_at
        FROM stored_facts s LEFT JOIN u
          ON u.dataset_id = s.dataset_id AND u.coordinate_hash = s.coordinate_hash
         AND u.warming_scenario = lower(s.warming_scenario)"""
    for tables in (sf01, odd):
        merged, unmatched = store_jobs.run_merge_percentiles(spark, tables, run_time=T)
        assert_same(merged, tables, sql)
        assert_same(unmatched.select("dataset_id", "coordinate_hash", "warming_scenario"), tables,
                    f"""WITH u AS ({updates})
                        SELECT dataset_id, coordinate_hash, warming_scenario FROM u
                        WHERE NOT EXISTS (SELECT 1 FROM stored_facts s
                                          WHERE s.dataset_id = u.dataset_id
                                            AND s.coordinate_hash = u.coordinate_hash
                                            AND lower(s.warming_scenario) = u.warming_scenario)""")


def test_partial_batches_tile_the_file(spark, sf01):
    """Batches of 100 rows, taken one after another, give back the whole file in order."""
    whole = ingest_jobs.batch_slice(spark, sf01)
    parts = None
    b = 1
    while True:
        part = ingest_jobs.batch_slice(spark, sf01, b=b, n=100)
        if part.limit(1).count() == 0:
            break
        assert part.count() <= 100
        parts = part if parts is None else parts.unionByName(part)
        b += 1
    assert _rows(parts) == _rows(whole)
    assert ingest_jobs.batch_slice(spark, sf01, b=10**6, n=100).count() == 0
    sql = reference_sql("batch_slice").replace("BETWEEN 1 AND 1500000", "BETWEEN 201 AND 300")
    assert_same(ingest_jobs.batch_slice(spark, sf01, b=3, n=100), sf01, sql)
    assert whole.where(F.col("source_file").isNull()).count() == 0
