"""Dataset jobs: refresh idempotence, checks that block writes, incremental loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrace.operators.quality import CheckFailed
from terrace.plans import incremental, jobs, runs
from terrace.sources.catalog import Layers, publish_snapshot, quote, write_checked


def table_rows(spark, layers, layer, name):
    return sorted((tuple(r) for r in layers.read(spark, layer, name).collect()), key=repr)


def test_full_refresh_twice_gives_identical_tables(spark, tables_small):
    layers = Layers.isolated("twice")
    sources = runs.raw_sources(spark, tables_small)
    first = sorted(tuple(r) for r in jobs.full_refresh(spark, sources, layers).collect())
    snapshot = {
        (layer, t): table_rows(spark, layers, layer, t)
        for layer, t in [
            ("silver", "immigration"),
            ("silver", "cities"),
            ("silver", "racial_demographics"),
            ("gold", "immigration"),
            ("gold", "demographics"),
        ]
    }
    second = sorted(tuple(r) for r in jobs.full_refresh(spark, sources, layers).collect())
    assert first == second and len(first) == 16
    for (layer, t), before in snapshot.items():
        assert table_rows(spark, layers, layer, t) == before, (layer, t)
    counts = {(r[0], r[1]): r[2] for r in first}
    assert counts[("gold", "immigration")] == counts[("silver", "immigration")]
    assert counts[("bronze", "arrivals")] == spark.read.parquet(f"{tables_small}/arrivals.parquet").count()


def test_silver_airports_rejects_repeated_ident_and_writes_nothing(spark):
    layers = Layers.isolated("badkey")
    layers.create(spark)
    airports = spark.createDataFrame(
        [("A1", "t", "n", "1", "c", "US", "US-CA", "m", None, None, None, "1.0, 2.0")] * 2,
        "ident string, type string, name string, elevation_ft string, continent string, iso_country string, "
        "iso_region string, municipality string, gps_code string, iata_code string, local_code string, "
        "coordinates string",
    )
    airports.write.saveAsTable(quote(layers.table("bronze", "airport_codes")))
    with pytest.raises(CheckFailed):
        jobs.silver_airports(spark, layers)
    assert not spark.catalog.tableExists(layers.table("silver", "airport_codes"))
    assert not spark.catalog.listTables(layers.silver)


def test_jobs_run_beside_files_of_killed_runs(spark):
    layers = Layers.isolated("killed")
    layers.create(spark)
    frame = spark.range(5).toDF("n")
    place = spark.sql(f"DESCRIBE DATABASE {layers.silver}").filter("info_name = 'Location'").first()["info_value"]
    frame.write.parquet(f"{place}/numbers__staging")
    assert write_checked(frame, layers.table("silver", "numbers")) == 5


def test_rejected_snapshot_is_never_visible(spark):
    layers = Layers.isolated("rejected")
    layers.create(spark)
    name = layers.table("gold", "numbers")
    publish_snapshot(spark.range(5).toDF("n"), name)
    opened = spark.table(name)

    def reject(_table, _written):
        raise CheckFailed("too few rows")

    with pytest.raises(CheckFailed):
        publish_snapshot(spark.range(2).toDF("n"), name, checks=[reject])
    assert spark.table(name).count() == 5
    publish_snapshot(spark.range(7).toDF("n"), name)
    assert opened.count() == 5 and spark.table(name).count() == 7


def test_small_jobs_land_only_their_own_table(spark, tables_small):
    runs.silver_airports(spark, tables_small).count()
    newest = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("silver_air_") and d.name.endswith("_bronze")]
    assert {t.name for d in newest for t in spark.catalog.listTables(d)} == {"airport_codes"}


def test_gold_snapshots_kept_unless_refreshed(spark, tables_small):
    layers = Layers.isolated("snaps")
    sources = runs.raw_sources(spark, tables_small)
    jobs.full_refresh(spark, sources, layers)
    before = layers.read(spark, "gold", "cities").count()
    spark.sql(f"INSERT INTO {quote(layers.table('silver', 'cities'))} VALUES (999999, 'X', 'XX', 'Made Up')")
    kept = {r[0]: r[1] for r in jobs.gold_snapshots(spark, layers, refresh=False).collect()}
    assert kept["cities"] == before
    refreshed = {r[0]: r[1] for r in jobs.gold_snapshots(spark, layers, refresh=True).collect()}
    assert refreshed["cities"] == before + 1


def _raw_arrival(cicid, filed, airline, port="P1"):
    return (
        float(cicid), 2016.0, 4.0, 101.0, 101.0, port, 20545.0, 1.0, "CA", 20550.0, 30.0, 2.0, 1.0, filed,
        None, None, "G", "O", None, "M", 1986.0, "10012016", "F", None, airline, 5.0e10 + cicid, "1", "B2",
    )


ARRIVAL_DDL = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, arrdate double, "
    "i94mode double, i94addr string, depdate double, i94bir double, i94visa double, count double, "
    "dtadfile string, visapost string, occup string, entdepa string, entdepd string, entdepu string, "
    "matflag string, biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)


def test_incremental_load_keeps_first_seen_and_reruns_do_nothing(spark, tables_small):
    labels = spark.read.parquet(f"{tables_small}/code_labels.parquet")
    layers = Layers.isolated("incr")
    b1 = spark.createDataFrame([_raw_arrival(1, "20160401", "AA"), _raw_arrival(2, "20160401", "BB")], ARRIVAL_DDL)
    b2 = spark.createDataFrame([_raw_arrival(2, "20160501", "CC"), _raw_arrival(3, "20160501", "DD")], ARRIVAL_DDL)
    incremental.load_new_batches(spark, [("b1", b1)], labels, layers, refresh_gold=False)
    out = incremental.load_new_batches(spark, [("b1", b1), ("b2", b2)], labels, layers, refresh_gold=False)
    assert sorted((r["cicid"], r["airline"]) for r in out.collect()) == [(1, "AA"), (2, "BB"), (3, "DD")]
    again = incremental.load_new_batches(spark, [("b1", b1), ("b2", b2)], labels, layers, refresh_gold=False)
    assert again.count() == 3
    assert layers.read(spark, "bronze", "arrivals").count() == 4


def test_upsert_keeps_latest_filed_in_any_order_and_is_idempotent(spark, tables_small):
    labels = spark.read.parquet(f"{tables_small}/code_labels.parquet")
    old = spark.createDataFrame([_raw_arrival(1, "20160401", "OLD"), _raw_arrival(2, None, "NOFILE")], ARRIVAL_DDL)
    new = spark.createDataFrame(
        [_raw_arrival(1, "20160601", "NEW"), _raw_arrival(2, "20160101", "DATED"), _raw_arrival(3, "x", "BAD")],
        ARRIVAL_DDL,
    )
    results = []
    for order in ([old, new], [new, old], [old, new, new, old]):
        layers = Layers.isolated("upsert")
        out = None
        for batch in order:
            out = incremental.upsert_batch(spark, batch, labels, layers)
        results.append(sorted((r["cicid"], r["airline"]) for r in out.collect()))
    assert results[0] == [(1, "NEW"), (2, "DATED"), (3, "BAD")]
    assert results[0] == results[1] == results[2]


def test_sql_steps_chain_and_write(spark, tables_small):
    layers = Layers.isolated("sql")
    layers.create(spark)
    spark.range(5).write.saveAsTable(quote(layers.table("bronze", "numbers")))
    steps = ["SELECT id, id * 2 AS twice FROM {bronze}.numbers", "SELECT sum(twice) AS total FROM {previous}"]
    out = jobs.sql_steps(spark, steps, layers, layers.table("gold", "total"))
    assert out.first()["total"] == 20
    with pytest.raises(ValueError):
        jobs.sql_steps(spark, [], layers, layers.table("gold", "none"))


def test_quarantine_partitions_the_input(spark, tables_odd):
    out = runs.quarantine_invalid_arrivals(spark, tables_odd)
    assert set(r[0] for r in out.select("rule").distinct().collect()) <= {
        "null_port",
        "bad_departure",
        "bad_age",
        "bad_file_date",
    }
    assert out.filter(F.col("rule") == "null_port").filter(F.col("value").isNotNull()).count() == 0


def test_interrupted_swap_is_restored(spark):
    from terrace.sources.catalog import restore_interrupted, write_checked

    layers = Layers.isolated("swap")
    layers.create(spark)
    name = layers.table("silver", "t")
    write_checked(spark.createDataFrame([(1,)], "n int"), name)
    # Simulate a run that died after moving the old table aside.
    spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(name + '__previous')}")
    assert not spark.catalog.tableExists(name)
    restore_interrupted(spark, name)
    assert [r[0] for r in spark.table(quote(name)).collect()] == [1]
    write_checked(spark.createDataFrame([(2,)], "n int"), name)
    assert [r[0] for r in spark.table(quote(name)).collect()] == [2]
    assert not spark.catalog.tableExists(name + "__previous")
    assert not spark.catalog.tableExists(name + "__staging")


def test_run_together_waits_for_all_and_raises_first_error():
    finished = []

    def ok(n):
        finished.append(n)
        return n

    def boom():
        raise ValueError("step failed")

    assert jobs.run_together([lambda: ok(1), lambda: ok(2)]) == [1, 2]
    with pytest.raises(ValueError):
        jobs.run_together([lambda: ok(3), boom, lambda: ok(4)])
    assert sorted(finished) == [1, 2, 3, 4]
