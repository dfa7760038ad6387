"""Every query with a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from terrace.plans import runs
from terrace.plans.reference_sql import ORACLE_SQL
from tests.compare import diff, duck

# Queries whose registered run lives outside the library's runs module.
RUN_NAMES = {
    "silver_temperatures": "silver_temperatures_job",
    "gold_immigration": "gold_immigration_job",
    "gold_demographics": "gold_demographics_job",
}


def _compare(spark, folder, name):
    run = getattr(runs, RUN_NAMES.get(name, name))
    got = run(spark, folder)
    rows = [tuple(r) for r in got.collect()]
    expected = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    problem = diff(rows, expected)
    assert not problem, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, tables, name):
    _compare(spark, tables, name)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql_on_odd_rows(spark, tables_odd, name):
    _compare(spark, tables_odd, name)
