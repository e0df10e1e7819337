"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same raw files, with the same column names."""

from __future__ import annotations

import pytest

from emporium.plans import catalog
from emporium.reference_sql import all_reference_sql
from tests.conftest import data_dir
from tests.helpers import as_bag, duckdb_over

REFERENCE = all_reference_sql()
WRITING_JOBS = {
    "load_raw_layer",
    "build_staging_layer",
    "build_dimensional_model",
    "refresh_warehouse",
    "stream_daily_completed_sales",
    "stream_daily_review_scores",
    "run_quality_suite",
}


def _check(spark, folder, name):
    con = duckdb_over(folder)
    expected = con.execute(REFERENCE[name]).fetchall()
    columns = [d[0] for d in con.description]
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == columns
    assert as_bag(df.collect()) == as_bag(expected)


@pytest.mark.parametrize("name", sorted(set(REFERENCE) - WRITING_JOBS))
def test_query_matches_reference(spark, sample, name):
    _check(spark, sample, name)


@pytest.mark.parametrize("name", sorted(WRITING_JOBS & set(REFERENCE)))
def test_writing_job_matches_reference(spark, sample, name):
    _check(spark, sample, name)


ODD = data_dir() / "odd"


@pytest.mark.skipif(not ODD.exists(), reason="no sample with NULLs and repeated keys")
@pytest.mark.parametrize("name", sorted(set(REFERENCE) - WRITING_JOBS))
def test_query_matches_reference_on_nulls_and_repeats(spark, name):
    _check(spark, str(ODD), name)


def test_every_query_with_reference_is_registered():
    assert all(hasattr(catalog, name) for name in REFERENCE)
