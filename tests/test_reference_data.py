"""Arrivals beside reference data: climate, population and the codebook.  Small rows are made up for the tests."""

from __future__ import annotations

import pytest

from terrace.plans import places, runs
from terrace.plans.reference_sql import HOME_CLIMATE_GAP_SQL
from terrace.sources.codebook import lookup_differences
from tests.compare import duck


@pytest.mark.parametrize("folder", ["tables_small", "tables_odd"])
def test_home_climate_gap(spark, request, folder):
    """Means over many readings differ in the last digits, so they are compared with a tolerance."""
    folder = request.getfixturevalue(folder)
    found = {(r[0], r[1]): tuple(r)[2:] for r in runs.home_climate_gap(spark, folder).collect()}
    expected = {(r[0], r[1]): r[2:] for r in duck(folder).execute(HOME_CLIMATE_GAP_SQL).fetchall()}
    assert found.keys() == expected.keys()
    for key, (arrivals, compared, gap) in expected.items():
        assert found[key][:2] == (arrivals, compared)
        assert found[key][2] == (gap if gap is None else pytest.approx(gap, abs=1e-6))


def test_visitors_per_resident(spark):
    visits = [("Oslo ", "NO")] * 4 + [("OSLO", "NO"), ("Rome", "IT"), ("Rome", "IT"), ("Bern", "CH"), ("Bern", "CH"), (None, "X"), ("Y", None)]
    people = [("oslo", "NO", "1,0", "7"), ("Oslo", "NO", "2000", "n/a"), ("Rome", "FR", "5", "5"), ("Bern", "CH", "0", None)]
    found = places.visitors_per_resident(
        spark.createDataFrame(visits, "port_city string, port_state_or_country string"),
        spark.createDataFrame(people, "city string, state_code string, total_population string, foreign_born string"))
    assert sorted(map(tuple, found.collect())) == [
        ("BERN", "CH", 2, 0, None, None, 2), ("OSLO", "NO", 5, 2000, 7, 2.5, 1), ("ROME", "IT", 2, None, None, None, 2)]


def test_lookup_differences(spark):
    triple = "format string, code string, label string"
    book = spark.createDataFrame(
        [("visa", "1", "Work"), ("visa", "2", "Fun"), ("visa", "2", "Fun"), ("port", "A", "TOWN , XX"), ("port", "B", "CITY")], triple)
    labels = spark.createDataFrame([("visa", "1 ", " Work"), ("visa", "2", "Leisure"), ("mode", "9", "Other")], triple)
    ports = spark.createDataFrame([("A", "TOWN", "XX"), ("B", "CITY", "YY"), ("C", "NEW", "")], "i94_port_code string, city string, state string")
    assert sorted(map(tuple, lookup_differences(book, labels, ports).collect())) == [
        ("mode", "9", "Other", "lookup", False), ("port", "B", "CITY", "codebook", True), ("port", "B", "CITY, YY", "lookup", True),
        ("port", "C", "NEW", "lookup", False), ("visa", "2", "Fun", "codebook", True), ("visa", "2", "Leisure", "lookup", True)]
