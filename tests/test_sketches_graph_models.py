"""Approximate summaries, clusters and models checked against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from terrace.operators.graph import connected_components, link_components
from terrace.plans import runs
from terrace.session import materialize


def test_distinct_admissions_within_tolerance(spark, tables):
    got = runs.distinct_admissions_approx(spark, tables)
    exact = (
        spark.read.parquet(f"{tables}/arrivals.parquet")
        .filter(F.col("i94port").isNotNull())
        .groupBy("i94port")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("admnum").alias("exact"))
    )
    for r in got.join(exact, "i94port").collect():
        assert r["exact_rows"] == r["rows"]
        if r["exact"] < 100:
            assert abs(r["approx_admissions"] - r["exact"]) <= 5
        else:
            assert abs(r["approx_admissions"] - r["exact"]) <= 0.05 * r["exact"]


def test_age_quantiles_rank_error(spark, tables):
    got = {r["visa_purpose"]: r for r in runs.age_quantiles_approx(spark, tables).collect()}
    ages = defaultdict(list)
    for r in runs.silver_arrivals(spark, tables, ["visa_purpose", "age_in_years"]).collect():
        if r["age_in_years"] is not None:
            ages[r["visa_purpose"]].append(r["age_in_years"])
    for purpose, values in ages.items():
        values.sort()
        n = len(values)
        row = got[purpose]
        assert row["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            v = row[name]
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, tables):
    arrivals = spark.read.parquet(f"{tables}/arrivals.parquet")
    n = arrivals.count()
    exact = {r[0]: r[1] for r in arrivals.groupBy("i94port").count().collect()}
    got = {r[0]: r[1] for r in runs.heavy_hitter_ports_approx(spark, tables).collect()}
    for port, c in exact.items():
        if c >= 0.01 * n:
            assert port in got
        if c < 0.005 * n:
            assert port not in got
    for port, approx in got.items():
        assert abs(approx - exact[port]) <= 0.001 * n


def test_stratified_sample_sizes_and_repeatability(spark, tables):
    first = runs.stratified_sample_by_port(spark, tables)
    second = runs.stratified_sample_by_port(spark, tables)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, second.collect()), key=repr)
    sizes = {r[0]: r[1] for r in first.groupBy("i94port").count().collect()}
    totals = {r[0]: r[1] for r in spark.read.parquet(f"{tables}/arrivals.parquet").groupBy("i94port").count().collect()}
    for port, n in totals.items():
        expected = 0.01 * n
        assert abs(sizes.get(port, 0) - expected) <= 4 * math.sqrt(expected) + 2


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for node, *_ in rows:
        parent[node] = node
    for i in range(1, len(rows[0])):
        first = {}
        for row in rows:
            value = row[i]
            if value is None:
                continue
            if value in first:
                union(first[value], row[0])
            else:
                first[value] = row[0]
    return {node: find(node) for node in parent}


def test_connected_components_on_chains_and_hubs(spark):
    # A chain 1-2-3 through alternating links, a hub shared by 10..19, and loners.
    rows = [(1, "a", None), (2, "a", "x"), (3, None, "x"), (4, None, None)]
    rows += [(10 + i, "hub", None) for i in range(10)] + [(30, "z", "q"), (31, "y", "q"), (32, "y", None)]
    df = spark.createDataFrame(rows, "id int, k1 string, k2 string")
    got = {r["id"]: (r["component"], r["component_size"]) for r in connected_components(df, "id", ["k1", "k2"]).collect()}
    brute = _brute_components(rows)
    sizes = defaultdict(int)
    for root in brute.values():
        sizes[root] += 1
    assert got == {node: (root, sizes[root]) for node, root in brute.items()}


def test_long_chains_take_few_rounds(spark):
    """A chain of 1,000 records, in an order that hides it."""
    rows = [((i * 617) % 1000, f"k{i // 2}", f"l{(i + 1) // 2}") for i in range(1000)]
    rounds = []
    links = spark.createDataFrame([(rows[i][0], rows[i + 1][0]) for i in range(999)], "a int, b int")
    found = link_components(links, lambda table: rounds.append(1) or materialize(table))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1000)}
    assert len(rounds) <= 15
    df = spark.createDataFrame(rows, "id int, k string, l string")
    assert {tuple(r) for r in connected_components(df, "id", ["k", "l"]).collect()} == {(i, 0, 1000) for i in range(1000)}


def test_repeat_visitor_links_matches_brute_force(spark, tables):
    got = {r[0]: (r[1], r[2]) for r in runs.repeat_visitor_links(spark, tables).collect()}
    rows = [
        (r["cicid"], r["admnum"], r["insnum"])
        for r in runs.silver_arrivals(spark, tables, ["admnum", "insnum"]).collect()
    ]
    brute = _brute_components(rows)
    sizes = defaultdict(int)
    for root in brute.values():
        sizes[root] += 1
    assert got == {node: (root, sizes[root]) for node, root in brute.items()}


def test_trend_fit_matches_least_squares(spark, tables):
    got = {r["country"]: r for r in runs.temperature_trend_fit(spark, tables).collect()}
    points = defaultdict(list)
    for r in runs.silver_temperatures(spark, tables).collect():
        if r["record_date"] is not None:
            d = r["record_date"]
            points[r["country"]].append((d.year + (d.month - 1) / 12.0, r["average_temperature"]))
    checked = 0
    for country, pts in points.items():
        xs = np.array([p[0] for p in pts])
        if len(set(xs)) < 2:
            assert country not in got
            continue
        ys = np.array([p[1] for p in pts])
        slope, intercept = np.polyfit(xs, ys, 1)
        row = got[country]
        assert row["readings"] == len(pts)
        assert math.isclose(row["slope_per_century"], slope * 100, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(row["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-4)
        checked += 1
    assert checked > 0


def test_visa_classifier_beats_majority_on_holdout(spark, tables):
    predicted = runs.visa_purpose_classifier(spark, tables)
    truth = runs.silver_arrivals(spark, tables, ["visa_purpose"])
    labels = spark.read.parquet(f"{tables}/code_labels.parquet").filter(F.col("format") == "visa")
    known = [r[0] for r in labels.select("label").distinct().collect()]
    truth = truth.filter(F.col("visa_purpose").isin(known))
    holdout = truth.filter(F.col("cicid") % 10 == 7)
    train = truth.filter(F.col("cicid") % 10 != 7)
    majority = train.groupBy("visa_purpose").count().orderBy(F.col("count").desc()).first()[0]
    joined = holdout.join(predicted, "cicid")
    assert joined.count() == holdout.count() == predicted.count()
    accuracy = joined.filter(F.col("visa_purpose") == F.col("predicted")).count() / holdout.count()
    baseline = holdout.filter(F.col("visa_purpose") == majority).count() / holdout.count()
    assert accuracy >= baseline + 0.02, (accuracy, baseline)


def test_visa_classifier_counts_rows_once_per_column_and_in_several_tasks(spark, tables, monkeypatch):
    """Columns with few values are no categories to the forest, which would count a row for every way to split them."""

    class Seen(Exception):
        pass

    def seen(_forest, rows):
        raise Seen(rows)

    monkeypatch.setattr(RandomForestClassifier, "_fit", seen)
    # Partitions of less than a megabyte are put together by default, and these tables are small.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        with pytest.raises(Seen) as caught:
            runs.visa_purpose_classifier(spark, tables)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    rows = caught.value.args[0]
    kinds = rows.schema["__features"].metadata["ml_attr"]["attrs"]
    assert {a["name"] for a in kinds["nominal"]} == {"airline__idx", "residency_country__idx", "port_code__idx"}
    assert {"gender__idx_rank", "arrival_mode__idx_rank"} <= {a["name"] for a in kinds["numeric"]}
    assert rows.select(F.spark_partition_id()).distinct().count() > 1


def test_repeat_visitor_share_matches_brute_force(spark, tables_odd):
    got = {r[0]: (r[1], r[2]) for r in runs.repeat_visitor_share(spark, tables_odd).collect()}
    rows = [
        (r["cicid"], r["admnum"], r["insnum"], r["residency_country"])
        for r in runs.silver_arrivals(spark, tables_odd, ["residency_country", "admnum", "insnum"]).collect()
    ]
    brute = _brute_components([r[:3] for r in rows])
    sizes = defaultdict(int)
    for root in brute.values():
        sizes[root] += 1
    expected = defaultdict(lambda: [0, 0])
    for cicid, _, _, country in rows:
        expected[country][0] += 1
        expected[country][1] += sizes[brute[cicid]] > 1
    assert got == {k: tuple(v) for k, v in expected.items()}
