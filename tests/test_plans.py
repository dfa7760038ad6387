"""Physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from terrace.plans import runs


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(df) -> list[set[str]]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [set(m.split(",")) for m in re.findall(r"FileScan parquet [^\[]*\[([^\]]*)\]", plan)]


@pytest.mark.parametrize(
    "name",
    ["top_port_cities", "monthly_arrivals_by_port", "daily_arrivals_rolling_week", "unknown_code_report",
     "arrivals_home_climate", "home_country_temperature", "port_state_rollup"],
)
def test_no_python_and_no_single_partition_over_arrivals(spark, tables, name):
    plan = executed(getattr(runs, name)(spark, tables))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_flagship_reads_only_the_columns_it_needs(spark, tables):
    df = runs.top_port_cities(spark, tables)
    arrival_scans = [cols for cols in scanned_columns(df) if any(c.startswith("cicid#") for c in cols)]
    assert arrival_scans
    for cols in arrival_scans:
        names = {c.split("#")[0] for c in cols}
        assert names <= {"cicid", "i94port", "dtadfile"}


def test_lookups_are_broadcast(spark, tables):
    assert "BroadcastHashJoin" in executed(runs.silver_arrivals(spark, tables))


def test_pairing_query_cuts_arrivals_before_the_shuffle(spark, tables):
    plan = executed(runs.home_country_temperature(spark, tables))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "TakeOrderedAndProject" in plan


def test_rollup_is_one_aggregation(spark, tables):
    plan = executed(runs.port_state_rollup(spark, tables))
    assert "Expand" in plan
