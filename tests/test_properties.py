"""Properties: results do not depend on partitioning; functions agree with plain-Python references."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import ROUND_DOWN, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrace import functions as fn
from terrace import operators as ops
from terrace.plans import history, silver


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_silver_arrivals_do_not_depend_on_partitioning(spark, tables_odd):
    arrivals = spark.read.parquet(f"{tables_odd}/arrivals.parquet")
    labels = spark.read.parquet(f"{tables_odd}/code_labels.parquet")
    one = bag(silver.immigration(arrivals.repartition(1), labels))
    many = bag(silver.immigration(arrivals.repartition(13, "i94port"), labels))
    shuffled = bag(silver.immigration(arrivals.orderBy(F.rand(7)).repartition(5), labels))
    assert one == many == shuffled


def _compact_reference(text, layouts):
    if text is None or len(text) != 8 or not text.isdigit():
        return None
    for layout in layouts:
        y_at, m_at, d_at = layout.find("yyyy"), layout.find("MM"), layout.find("dd")
        try:
            year = int(text[y_at : y_at + 4])
            if year < 1:
                continue
            return dt.date(year, int(text[m_at : m_at + 2]), int(text[d_at : d_at + 2]))
        except ValueError:
            continue
    return None


digit_dates = st.one_of(
    st.dates(min_value=dt.date(1, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d").zfill(8)),
    st.dates(min_value=dt.date(1000, 1, 1), max_value=dt.date(9999, 12, 31)).map(lambda d: d.strftime("%m%d%Y")),
    st.text(alphabet="0123456789", min_size=8, max_size=8),
    st.text(alphabet="0123456789/DS -", min_size=0, max_size=9),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(digit_dates, min_size=1, max_size=40))
def test_compact_date_matches_calendar(spark, values):
    layouts = ("yyyyMMdd", "MMddyyyy")
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(fn.compact_date("s", layouts)).collect()]
    assert got == [_compact_reference(v, layouts) for v in values]


def _int_reference(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    if abs(value) >= Decimal("1e28"):
        return None
    truncated = int(value.quantize(Decimal("1e-10"), rounding=ROUND_DOWN).to_integral_value(rounding=ROUND_DOWN))
    return truncated if -(2**31) <= truncated < 2**31 else None


number_texts = st.one_of(
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.decimals(min_value=-10**12, max_value=10**12, allow_nan=False, places=3).map(str),
    st.sampled_from(["", " ", "N/A", "NaN", "n/a", "1e5", " 12 ", "-0.5", "2147483647", "2147483648", "--"]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(number_texts, min_size=1, max_size=40))
def test_to_int_matches_decimal_truncation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(fn.to_int("s")).collect()]
    assert got == [_int_reference(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 3)), min_size=1, max_size=60), st.integers(1, 9))
def test_dedup_keeps_one_whole_row_per_key(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, v int").repartition(parts)
    out = [tuple(r) for r in ops.dedup_by_key(df, ["k"]).collect()]
    assert sorted(k for k, _ in out) == sorted({k for k, _ in rows})
    assert all((k, v) in rows for k, v in out)
    expected = {k: min(v for kk, v in rows if kk == k) for k, _ in rows}
    assert dict(out) == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=30))
def test_code_to_key_matches_truncation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(fn.code_to_key("d")).collect()]

    def ref(v):
        if v is None or math.isnan(v) or math.isinf(v):
            return None
        t = math.trunc(v)
        return str(t) if -(2**63) <= t < 2**63 else None

    assert got == [ref(v) for v in values]


label_text = st.text(alphabet="ABCXYZ abc,'()-.0123", min_size=1, max_size=12).filter(lambda t: t.strip(" \t"))
code_text = st.text(alphabet="ABC0123", min_size=1, max_size=4)


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["country", "$port", "mode"]),
            st.lists(st.tuples(code_text, label_text, st.booleans()), min_size=1, max_size=6),
        ),
        min_size=1,
        max_size=3,
    )
)
def test_codebook_round_trip(spark, blocks):
    from terrace.sources.codebook import lookup_from_lines

    lines, expected = ["/* header with an entry-like line: 99 = 'NOT AN ENTRY' */"], []
    for name, entries in blocks:
        lines.append(f"  value {name}")
        for code, label, quoted in entries:
            shown = f"'{code} '" if quoted else code
            lines.append(f"   {shown}\t=\t'{label.replace(chr(39), chr(39) * 2)}  '")
            expected.append((name.lstrip("$"), code.strip(" \t"), label.strip(" \t")))
        lines.append(";")
        lines.append("/* between blocks */")
    df = spark.createDataFrame([(i + 1, t) for i, t in enumerate(lines)], "line_no bigint, line string")
    got = Counter(tuple(r) for r in lookup_from_lines(df).collect())
    assert got == Counter(expected)


def test_versions_of_ids_with_one_and_with_several_records(spark):
    rows = [(1.0, -0.0, "20160105"), (2.0, -0.0, None), (2.0, 0.0, None), (2.0, 3.0, "20160107"), (3.0, None, "none")]
    found = history.admission_versions(spark.createDataFrame(rows, "cicid double, i94bir double, dtadfile string"))
    day = "2016-01-07"
    assert sorted((r.cicid, str(r.i94bir), str(r.valid_from), str(r.valid_to), r.is_current) for r in found.collect()) == [
        (1.0, "0.0", "2016-01-05", "None", True), (2.0, "0.0", "None", day, False), (2.0, "3.0", day, "None", True),
        (3.0, "None", "None", "None", True)]
