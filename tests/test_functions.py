"""Column functions on small hand-built rows, including malformed values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from terrace import functions as fn
from terrace.functions.dates import to_date_of_kind


def one_column(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_to_int_from_text_truncates_and_nulls_bad_values(spark):
    df = one_column(spark, ["12", " 12.7 ", "-12.7", "N/A", "NaN", "5e10", "", None], "s string")
    got = [r[0] for r in df.select(fn.to_int("s")).collect()]
    assert got == [12, 12, -12, None, None, None, None, None]


def test_to_int_from_double(spark):
    df = one_column(spark, [12.7, -1.5, float("nan"), 5e10, None], "d double")
    got = [r[0] for r in df.select(fn.to_int("d", DoubleType())).collect()]
    assert got == [12, -1, None, None, None]


def test_to_decimal_rounds_half_up_and_overflows_to_null(spark):
    df = one_column(spark, ["1.2345", "9.9994", "9.9995", " 0.5 ", "--", "0.5 C"], "s string")
    got = [r[0] for r in df.select(fn.to_decimal("s", 4, 3)).collect()]
    assert got == [Decimal("1.235"), Decimal("9.999"), None, Decimal("0.500"), None, None]


def test_code_to_key(spark):
    df = one_column(spark, [101.0, 4.0, 101.9, float("nan"), 1e300, None], "d double")
    got = [r[0] for r in df.select(fn.code_to_key("d")).collect()]
    assert got == ["101", "4", "101", None, None, None]


def test_sas_date(spark):
    df = one_column(spark, [0.0, -1.0, 20545.0, 20545.9, None, float("nan"), 1e12], "d double")
    got = [r[0] for r in df.select(fn.sas_date("d")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), dt.date(2016, 4, 1), dt.date(2016, 4, 1), None, None, None]


def test_unknown_date_kind_is_an_error():
    with pytest.raises(ValueError):
        to_date_of_kind("x", "julian")


def test_compact_date_tries_layouts_and_rejects_non_dates(spark):
    values = ["20160401", "04012016", "02302016", "4012016", "D/S", "2016040", None]
    df = one_column(spark, values, "s string")
    got = [
        (r[0], r[1])
        for r in df.select(fn.compact_date("s"), fn.compact_date("s", ("yyyyMMdd", "MMddyyyy"))).collect()
    ]
    april = dt.date(2016, 4, 1)
    assert got == [(april, april), (None, april), (None, None), (None, None), (None, None), (None, None), (None, None)]


def test_month_of(spark):
    df = one_column(spark, ["2011-03-01", "1750-12-01", "2011-13-01", "--", None], "s string")
    assert [r[0] for r in df.select(fn.month_of("s")).collect()] == [3, 12, None, None, None]


def test_blank_to_null_keeps_whitespace(spark):
    df = one_column(spark, ["", " ", None, "CA"], "s string")
    assert [r[0] for r in df.select(fn.blank_to_null("s")).collect()] == [None, " ", None, "CA"]


def test_split_place_label_at_last_comma(spark):
    df = one_column(spark, ["ALPHA, AA  ", "BETA, PIER 2, BB", "GAMMA", " DELTA ,", None], "s string")
    city, state = fn.split_place_label("s")
    got = [tuple(r) for r in df.select(city, state).collect()]
    assert got == [("ALPHA", "AA"), ("BETA, PIER 2", "BB"), ("GAMMA", ""), ("DELTA", ""), (None, None)]
    city, state = fn.split_place_label("s", blank_state=None)
    assert [r[1] for r in df.select(city, state).collect()][2] is None


def test_split_to_numbers(spark):
    df = one_column(spark, ["40.5, -73.25", "40.5", "x,y", "n/a, n/a", None, "1.5,2.5,3.5"], "s string")
    lat, lon = fn.split_to_numbers("s")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(40.5, -73.25), (40.5, None), (None, None), (None, None), (None, None), (1.5, 2.5)]


def test_upper_key_uses_unicode_rules_without_trimming(spark):
    df = one_column(spark, ["Villa Añora ", "côte"], "s string")
    assert [r[0] for r in df.select(fn.upper_key("s")).collect()] == ["VILLA AÑORA ", "CÔTE"]


def test_functions_stay_in_codegen(spark):
    df = one_column(spark, ["20160401"], "s string").select(
        fn.compact_date("s"), fn.to_int("s"), fn.to_decimal("s", 10, 2), F.upper("s")
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_split_to_numbers_keeps_wide_numbers_and_rounds_decimals(spark):
    df = one_column(spark, ["1234.5, 0.1234567890123456789", "-90.0000000000000000005, 1e2"], "s string")
    lat, lon = fn.split_to_numbers("s")
    got = [tuple(r) for r in df.select(lat, lon).collect()]
    assert got == [(1234.5, 0.123456789012345679), (-90.000000000000000001, 100.0)]


def test_numbers_in_text_are_cut_not_rounded_and_hold_nothing_else(spark):
    texts = ["12.99999999999", "-0.99999999999", "12d", "1.5f", ".5", ".", "-", "1.29e1", " 7 ", "2147483648", "NaN", "1e999", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string").repartition(3)
    out = df.select("i", fn.to_int("s").alias("n"), fn.to_double("s").alias("d")).orderBy("i").collect()
    assert [r["n"] for r in out] == [12, 0, None, None, 0, None, None, 12, 7, None, None, None, None, None]
    assert [r["d"] for r in out] == [12.99999999999, -0.99999999999, None, None, 0.5, None, None, 12.9, 7.0, 2147483648.0, None, None, None, None]
