"""Every job that ships reference SQL returns the same rows as that SQL."""

import pytest

from bolla.plans import queries, reference_sql, reference_sql_names
from tests.compare import diff, duckdb_rows, multiset


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(queries, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, reference_sql(name))
    assert df.columns == cols
    got = df.collect()
    assert multiset(got) == multiset(expected), diff(got, expected)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql_on_odd_rows(spark, name):
    """The same check on a small copy of the tables with nulls, repeated rows and keys."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables")
    df = getattr(queries, name)(spark, folder)
    cols, expected = duckdb_rows(folder, reference_sql(name))
    assert df.columns == cols
    got = df.collect()
    assert multiset(got) == multiset(expected), diff(got, expected)
