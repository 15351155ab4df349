"""Every job that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from schemaward.jobs import reference_sql
from schemaward.jobs import warehouse

from .helpers import as_multiset, duckdb_rows

SQL = reference_sql()
FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    got = getattr(warehouse, name)(spark, path).collect()
    expected = duckdb_rows(path, SQL[name])
    assert as_multiset(got) == as_multiset(expected)


def test_every_reference_sql_names_a_job():
    for name in SQL:
        assert callable(getattr(warehouse, name))
