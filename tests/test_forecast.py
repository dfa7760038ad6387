"""Forecasts per port, and the list of populous cities.  All counts are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from terrace.plans import runs
from terrace.plans.forecast import port_arrivals_forecast

FORECAST_INPUT = "port_code string, arrival_date date"


def test_forecast_is_close_to_a_weekly_pattern(spark):
    """Ports with a busy weekend and a rising level: the forecast beats the mean of the last four weeks."""
    start = dt.date(2016, 1, 4)
    counts = {
        (port, start + dt.timedelta(days=day)): round(size * (1 + day / 100) * (3 if day % 7 > 4 else 1))
        for port, size in (("A", 4), ("B", 9)) for day in range(196)
    }
    rows = [key for key, n in counts.items() for _ in range(n)]
    rows += [(None, start), ("A", None), ("LATE", start + dt.timedelta(days=190))]
    out = port_arrivals_forecast(spark.createDataFrame(rows, FORECAST_INPUT)).collect()
    assert sorted({r["port_code"] for r in out}) == ["A", "B"]
    assert len(out) == 56
    assert all(r["actual"] == counts[r["port_code"], r["arrival_date"]] for r in out)
    errors = [sum((r[c] - r["actual"]) ** 2 for r in out) for c in ("predicted", "baseline")]
    assert errors[0] < errors[1] / 4


@pytest.mark.parametrize("folder", ["tables", "tables_odd"])
def test_forecast_bound_on_the_tables(spark, request, folder):
    out = runs.port_arrivals_forecast(spark, request.getfixturevalue(folder)).toPandas()
    assert out["predicted"].min() >= 0
    error = ((out["predicted"] - out["actual"]) ** 2).mean()
    assert error <= 1.1 * ((out["baseline"] - out["actual"]) ** 2).mean()
    assert set(out.groupby("port_code").size()) == {28}


def test_forecast_without_earlier_days(spark):
    rows = spark.createDataFrame([("A", dt.date(2016, 1, 1))], FORECAST_INPUT)
    assert port_arrivals_forecast(rows).count() == 0
    assert port_arrivals_forecast(rows.filter("false")).count() == 0
