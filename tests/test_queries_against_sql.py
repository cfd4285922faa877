"""Check that each job with a ``<JOB>_SQL`` constant returns the same columns, types and rows as that SQL in DuckDB."""

import importlib
import pkgutil

import pytest

from feedhouse import queries
from tests.support import assert_same_rows, to_dicts, run_duckdb_query


def _find_jobs_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, job in members.items():
            if callable(job) and f"{name.upper()}_SQL" in members:
                yield pytest.param(job, members[f"{name.upper()}_SQL"], id=name)


def _column_types(table):
    return [(field.name, field.type) for field in table.schema]


@pytest.mark.parametrize(("job", "statement"), list(_find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    expected = run_duckdb_query(data_dir, statement)
    actual = job(spark, data_dir).toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_dicts(actual), to_dicts(expected))
