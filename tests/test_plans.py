"""Physical plans: join strategies, pushdown, pruning and where Python runs."""

import inspect

import pytest

from climagrid.plans import (enrich_jobs, exchange_jobs, ingest_jobs, reconcile_jobs,
                             reference_sql_names, scenario_jobs, store_jobs, tile_jobs)

MODULES = [ingest_jobs, scenario_jobs, store_jobs, tile_jobs, reconcile_jobs, enrich_jobs,
           exchange_jobs]
# Jobs that encode or decode bytes run Python on the executors; no other job may.
PYTHON_JOBS = {"build_tilesets"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapGroupsInArrow")


def _jobs():
    names = set(reference_sql_names()) | PYTHON_JOBS
    out = []
    for name in sorted(names):
        for m in MODULES:
            fn = getattr(m, name, None)
            if fn is not None:
                out.append((name, fn))
                break
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark, sf001):
    return {name: plan_text(fn(spark, sf001)) for name, fn in _jobs()}


def test_no_cartesian_products(plans):
    bad = {n for n, p in plans.items()
           if "CartesianProduct" in p or "BroadcastNestedLoopJoin" in p}
    assert not bad


def test_python_only_where_bytes_are_coded(plans):
    for name, p in plans.items():
        uses = [node for node in PYTHON_NODES if node in p]
        assert "BatchEvalPython" not in p, name
        if name not in PYTHON_JOBS:
            assert not uses, (name, uses)


def test_dataset_filter_reaches_the_scan(spark, sf001):
    """The one-dataset statistics behind point enrichment read only that dataset."""
    from climagrid.operators import enrich
    from climagrid.sources.tables import read_table

    facts = read_table(spark, sf001, "stored_facts")
    p = plan_text(enrich.dataset_mids(facts, 40104))
    assert "EqualTo(dataset_id,40104)" in p


def test_export_reads_only_needed_fact_columns(spark, sf001):
    p = plan_text(scenario_jobs.export_projection(spark, sf001))
    facts_scans = [line for line in p.splitlines()
                   if "stored_facts" in line or "coordinate_hash:string,warming" in line]
    assert facts_scans
    for line in facts_scans:
        assert "created_at" not in line and "values" not in line


def test_jobs_take_spark_and_folder():
    for name, fn in _jobs():
        params = [p for p in inspect.signature(fn).parameters.values()
                  if p.default is inspect.Parameter.empty]
        assert [p.name for p in params] == ["spark", "tables_dir"], name
