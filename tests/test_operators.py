"""Operators on small hand-built rows: the edge cases each one must handle."""

from __future__ import annotations

import warnings

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace import operators as ops
from terrace.operators import relational


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rename_columns_swaps_and_skips_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, C int")
    out = ops.rename_columns(df, {"a": "b", "b": "a", "c": "x", "missing": "y"})
    assert out.columns == ["b", "a", "C"]
    assert rows(out) == [(1, 2, 3)]


def test_drop_columns_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    assert ops.drop_columns(df, ["b", "nope"]).columns == ["a"]


def test_add_default_column_types(spark):
    df = spark.createDataFrame([("x",)], "a string")
    out = ops.add_default_column(ops.add_default_column(df, "id", "int", 0), "note", "string")
    assert out.schema["id"].dataType == T.IntegerType() and rows(out) == [("x", 0, None)]


def test_drop_null_rows_keeps_malformed_text(spark):
    df = spark.createDataFrame([("1", "2"), (None, "2"), ("--", ""), ("1", None)], "a string, b string")
    assert rows(ops.drop_null_rows(df, ["a", "b"])) == [("--", ""), ("1", "2")]


def test_cast_columns_in_place(spark):
    df = spark.createDataFrame([("12.7", "3.5", "x")], "n string, d string, s string")
    out = ops.cast_columns(df, {"n": "int", "d": "double", "missing": "int"})
    assert out.columns == ["n", "d", "s"] and rows(out) == [(12, 3.5, "x")]


def test_conform_to_schema(spark):
    df = spark.createDataFrame([("2011-01-01", "1.5", "Oz")], "DT string, Temp string, COUNTRY string")
    target = T.StructType(
        [
            T.StructField("country", T.StringType()),
            T.StructField("dt", T.DateType()),
            T.StructField("temp", T.DoubleType()),
            T.StructField("station", T.StringType()),
        ]
    )
    out = ops.conform_to_schema(df, target)
    assert out.schema == target
    import datetime as dt

    assert rows(out) == [("Oz", dt.date(2011, 1, 1), 1.5, None)]


def test_filter_in_ignore_case_respects_blanks(spark):
    df = spark.createDataFrame([("Miami",), ("MIAMI ",), ("miami",), (None,)], "city string")
    got = sorted(r[0] for r in ops.filter_in_ignore_case(df, "city", ["MIAMI"]).collect())
    assert got == ["Miami", "miami"]


def test_decode_labels_passes_unknowns_through(spark):
    labels = spark.createDataFrame(
        [("visa", " 1 ", "Business"), ("visa", "2", "Leisure"), ("state", "CA", "CALIFORNIA "), ("state", "CA", "X")],
        "format string, code string, label string",
    )
    facts = spark.createDataFrame([(1.0, "CA"), (4.0, "ca"), (None, None), (2.9, "ZZ")], "v double, s string")
    out = ops.decode_labels(facts, labels, {"v": "visa", "s": "state"}, numeric=["v"])
    assert out.count() == 4
    assert rows(out) == sorted(
        [("Business", "CALIFORNIA "), ("4", "ca"), (None, None), ("Leisure", "ZZ")], key=repr
    )


def test_enrich_lookup_never_changes_row_count(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B"), (4, None), (5, "Z")], "id int, code string")
    lookup = spark.createDataFrame(
        [("A", "CITY A", "S1"), ("A", "CITY A2", "S2"), ("B", "CITY B", None)], "code string, city string, state string"
    )
    out = ops.enrich_lookup(facts, lookup, "code", "code", {"city": "port_city", "state": "port_state"})
    got = rows(out.select("id", "port_city", "port_state"))
    assert len(got) == 5
    assert got[0] == (1, "CITY A", "S1") and got[1] == (2, "CITY A", "S1")
    assert got[3] == (4, None, None) and got[4] == (5, None, None)


def test_resolve_foreign_key_defaults_to_zero(spark):
    dim = spark.createDataFrame([(7, "CA", "LA"), (9, "NY", "NYC")], "city_id int, state_code string, city string")
    child = spark.createDataFrame(
        [("CA", "LA", "r1"), (None, "LA", "r2"), ("TX", "Austin", "r3"), ("CA", "LA", "r4")],
        "state_code string, city string, race string",
    )
    out = ops.resolve_foreign_key(child, dim, ["state_code", "city"], "city_id")
    assert sorted((r["race"], r["city_id"]) for r in out.collect()) == [("r1", 7), ("r2", 0), ("r3", 0), ("r4", 7)]


def test_dedup_by_key_keeps_whole_rows_and_null_group(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "b", 2), (2, "c", 3), (None, "d", 4), (None, "e", 5)], "k int, x string, y int"
    )
    out = rows(ops.dedup_by_key(df, ["k"]))
    assert len(out) == 3
    assert (1, "a", 1) in out and (2, "c", 3) in out and (None, "d", 4) in out
    assert ops.dedup_by_key(df).count() == 5


def test_dedup_latest_by(spark):
    df = spark.createDataFrame(
        [(1, "2016-01-01", "old"), (1, "2016-02-01", "new"), (1, None, "none"), (2, None, "only")],
        "k int, filed string, v string",
    )
    out = ops.dedup_by_key(df, ["k"], latest_by=F.col("filed"))
    assert rows(out.select("k", "v")) == [(1, "new"), (2, "only")]


def test_dedup_is_one_aggregation_with_map_side_step(spark):
    df = spark.range(100).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    plan = ops.dedup_by_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan and "Window" not in plan


def test_rows_of_single_keys_are_not_shuffled(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e"), (3, None)], "k int, x string")
    single, repeated = relational.by_repetition(df, ["k"])
    assert rows(single) == [(2, "c"), (3, None)]
    assert sorted(r["x"] for r in repeated.collect()) == ["a", "b", "d", "e"]
    assert "hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    single, repeated = relational.by_repetition(df, ["k"], max_broadcast_rows=1)
    assert single.count() == 0 and repeated.count() == 6


def test_surrogate_key_dense_in_byte_order(spark):
    df = spark.createDataFrame(
        [("b", "x"), ("a", "y"), ("a", "y"), ("B", "z"), (None, "q"), ("a", "x")], "s string, c string"
    )
    out = rows(ops.surrogate_key(df, ["s", "c"], "id", buckets=3))
    assert out == [(1, "B", "z"), (2, "a", "x"), (3, "a", "y"), (4, "b", "x")]


def test_surrogate_key_numbers_every_row(spark):
    df = spark.createDataFrame([("a",)] * 50 + [("b",)] * 3 + [(None,)], "s string")
    out = ops.surrogate_key(df, ["s"], "id", buckets=4, distinct=False)
    ids = sorted(r["id"] for r in out.collect())
    assert ids == list(range(1, 55))
    assert [r["s"] for r in out.orderBy("id").collect()][-1] is None


def test_group_count_null_group_is_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "g string")
    assert rows(ops.group_count(df, ["g"], "g")) == [("a", 2), (None, 0)]


def test_top_k_and_sort_limit_null_order(spark):
    df = spark.createDataFrame([("x", 1), ("y", None), ("z", 3), ("w", 3)], "k string, m int")
    assert [r["k"] for r in ops.top_k(df, "m", 2, ["k"]).collect()] == ["w", "z"]
    asc = [r["k"] for r in ops.sort_limit(df, [("m", "asc"), ("k", "asc")], 4).collect()]
    desc = [r["k"] for r in ops.sort_limit(df, [("m", "desc"), ("k", "asc")], 4).collect()]
    assert asc == ["x", "w", "z", "y"] and desc == ["y", "w", "z", "x"]
    with pytest.raises(ValueError):
        ops.sort_limit(df, [("m", "sideways")], 1)


def test_union_batches_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([("y", 2)], "s string, id int")
    c = spark.createDataFrame([(3,)], "id int")
    assert rows(ops.union_batches([a, b, c, a])) == [(1, "x"), (1, "x"), (2, "y"), (3, None)]


def test_salted_join_matches_plain_join(spark):
    big = spark.createDataFrame([(i, i % 3) for i in range(60)] + [(100, 0)] * 40, "id int, k int")
    other = spark.createDataFrame([(0, "zero"), (1, "one"), (1, "uno")], "k int, name string")
    plain = big.join(other, "k").select("id", "name")
    for max_rows in (10, 1):
        salted = ops.salted_join(big, other, [F.col("k")], [F.col("k")], max_broadcast_rows=max_rows, salt=4)
        assert rows(salted.select("id", "name")) == rows(plain)


def test_count_checks_warn_or_raise(spark):
    df = spark.createDataFrame([(1,), (2,)], "a int")
    ok = ops.check_count_expected(df, 2).first()
    assert (ok["expected"], ok["actual"], ok["passed"]) == (2, 2, True)
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        bad = ops.check_count_expected(df, 3).first()
    assert bad["passed"] is False and caught
    with pytest.raises(ValueError):
        ops.check_count_expected(df, 3, raise_error=True)
    assert ops.check_count_matches(df, [1, 2]).first()["passed"]
    assert ops.check_count_matches(df, df).first()["passed"]
    with pytest.raises(TypeError):
        ops.check_count_matches(df, 2)
    assert ops.check_count_matches(df, [1], prior_count=1).first()["passed"]


def test_primary_key_and_not_null(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, None)], "k int, v string")
    got = rows(ops.primary_key_violations(df, ["k"]))
    assert got == [(1, "duplicate", 2), (None, "null", 1)]
    with pytest.raises(ValueError):
        ops.check_primary_key(df, ["k"])
    report = {r["column_name"]: (r["null_count"], r["passed"]) for r in ops.null_counts(df, ["k", "v"]).collect()}
    assert report == {"k": (1, False), "v": (1, False)}
    nan = spark.createDataFrame([(float("nan"),)], "d double")
    assert ops.check_not_null(nan, ["d"]).first()["passed"]


def test_column_null_profile(spark):
    df = spark.createDataFrame([(None, ""), ("x", None), ("y", "z")], "a string, b string")
    got = {r["column_name"]: (r["rows"], r["nulls"]) for r in ops.column_null_profile(df, "t").collect()}
    assert got == {"a": (3, 1), "b": (3, 1)}


def test_split_table(spark):
    df = spark.createDataFrame([("A", "CA", "r1"), ("A", "CA", "r2")], "city string, code string, race string")
    parts = ops.split_table(df, {"c": ["city", "code"], "r": ["city", "race"]}, distinct=["c"])
    assert parts["c"].count() == 1 and parts["r"].count() == 2


def test_dedup_of_a_hot_key(spark):
    rows_in = [(k % 50, f"v{k}", k) for k in range(400)] + [(7, "hot", i) for i in range(300)] + [(None, "n", 1)] * 3
    df = spark.createDataFrame(rows_in, "k int, s string, n int").repartition(20)
    latest = {r["k"]: (r["s"], r["n"]) for r in ops.dedup_by_key(df, ["k"], latest_by=F.col("n")).collect()}
    assert latest == {k: max(((s, n) for kk, s, n in rows_in if kk == k), key=lambda v: (v[1], v[0])) for k in {r[0] for r in rows_in}}


def test_snake_case_columns(spark):
    # Headers as the demographics CSV writes them.
    df = spark.createDataFrame([(1, 2, 3, 4)], "`Median Age` int, `Foreign-born` int, `State Code` int, city int")
    assert ops.snake_case_columns(df).columns == ["median_age", "foreign_born", "state_code", "city"]
