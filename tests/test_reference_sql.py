"""Every job that has reference SQL beside it returns the same rows as that SQL."""

import pytest

from climagrid.plans import (enrich_jobs, exchange_jobs, ingest_jobs, reconcile_jobs,
                             reference_sql, reference_sql_names, scenario_jobs, store_jobs,
                             tile_jobs)
from tests.compare import assert_same

MODULES = [ingest_jobs, scenario_jobs, store_jobs, tile_jobs, reconcile_jobs, enrich_jobs,
           exchange_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, sf01, name):
    assert_same(job(name)(spark, sf01), sf01, reference_sql(name))


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same comparison over tables full of NULLs, repeated rows and repeated keys."""
    assert_same(job(name)(spark, odd), odd, reference_sql(name))
