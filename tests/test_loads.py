"""Loads of source files and batches that survive a stop at any step.  All records are made up for the tests."""

from __future__ import annotations

import uuid

import pytest

from terrace.plans import incremental, jobs
from terrace.session import checkpoint_root
from terrace.sources import SourceFiles, parts, read_file
from terrace.sources.catalog import Layers
from tests.test_jobs import ARRIVAL_DDL, _raw_arrival

PORTS = "i94_port_code string, city string, state string"
ODD_TEXT = ["plain", " outer blanks ", 'quote " inside', '"quoted"', "a;b,c", "back\\slash\\", "", None, "Zürich 東京"]


@pytest.fixture()
def layers(spark):
    new = Layers.isolated("loads")
    jobs.port_dimension(spark, spark.createDataFrame([("P1", "Town", "CA")], PORTS), new)
    return new


@pytest.fixture()
def labels(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/code_labels.parquet")


def arrivals(spark, *ids):
    return spark.createDataFrame([_raw_arrival(i, "20160401", "AA") for i in ids], ARRIVAL_DDL)


class Stopped(Exception):
    pass


def stop_at(monkeypatch, module, name, call):
    """Make the ``call``-th call of a function fail, as if the run died there."""
    real, calls = getattr(module, name), []

    def maybe(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, maybe)


STEPS = {
    "before the rows are written": (parts, "write_table", 1),
    "between rows and record": (parts, "_commit", 1),
    "before the view shows them": (parts, "_show", 1),
    "between bronze and silver": (incremental, "add_new_admissions", 1),
    "between silver's rows and record": (parts, "_commit", 2),
    "between silver and gold": (jobs, "gold_immigration", 1),
}


@pytest.mark.parametrize("step", STEPS)
def test_a_stopped_run_repeats_and_loses_nothing(spark, layers, labels, monkeypatch, step):
    folder = f"{checkpoint_root(spark)}/in-{uuid.uuid4().hex}"
    files = {"arrivals": SourceFiles(folder, "parquet", pattern="*.parquet")}
    arrivals(spark, 1, 2, 2).write.parquet(folder)
    incremental.load_new_files(spark, files, labels, layers)
    arrivals(spark, 2, 3, 4).write.mode("append").parquet(folder)
    with monkeypatch.context() as patch:
        stop_at(patch, *STEPS[step])
        with pytest.raises(Stopped):
            incremental.load_new_files(spark, files, labels, layers)
    incremental.load_new_files(spark, files, labels, layers)
    report = {(r["layer"], r["table_name"]): (r["new_rows"], r["total_rows"]) for r in incremental.load_new_files(spark, files, labels, layers).collect()}
    assert report == {("bronze", "arrivals"): (0, 6), ("gold", "immigration"): (0, 4)}
    assert sorted(r[0] for r in layers.read(spark, "bronze", "arrivals").select("cicid").collect()) == [1, 2, 2, 2, 3, 4]
    assert sorted(r[0] for r in layers.read(spark, "gold", "immigration").select("cicid").collect()) == [1, 2, 3, 4]


def test_loads_go_on_after_a_full_build(spark, layers, labels):
    """Plain tables that are already there are kept, and rebuilding them later starts the record anew."""
    jobs.bronze_ingest(spark, {"arrivals": arrivals(spark, 1, 2)}, layers, ["arrivals"])
    jobs.silver_immigration(spark, labels, layers)
    incremental.load_new_batches(spark, [("b", arrivals(spark, 2, 3))], labels, layers, refresh_gold=False)
    assert layers.read(spark, "bronze", "arrivals").count() == 4
    assert layers.read(spark, "silver", "immigration").count() == 3
    jobs.bronze_ingest(spark, {"arrivals": arrivals(spark, 7)}, layers, ["arrivals"])
    incremental.load_new_batches(spark, [("b", arrivals(spark, 8))], labels, layers, refresh_gold=False)
    assert sorted(r[0] for r in layers.read(spark, "bronze", "arrivals").select("cicid").collect()) == [7, 8]


def test_upsert_leaves_other_id_ranges_alone(spark, labels):
    layers = Layers.isolated("ranges")
    far = 5 << incremental.RANGE_BITS
    incremental.upsert_batch(spark, arrivals(spark, 1, 2, far), labels, layers)
    name = layers.table("silver", "immigration")

    def listed(area):
        return {r["part"] for r in parts.listing(spark, name).filter(f"area = {area}").collect()}

    near_before, far_before = listed(0), listed(5)
    newer = spark.createDataFrame([_raw_arrival(2, "20160601", "NEW"), _raw_arrival(3, "20160601", "NEW")], ARRIVAL_DDL)
    out = incremental.upsert_batch(spark, newer, labels, layers)
    assert sorted((r["cicid"], r["airline"]) for r in out.collect()) == [(1, "AA"), (2, "NEW"), (3, "NEW"), (far, "AA")]
    assert listed(5) == far_before
    assert not listed(0) & near_before


def test_upsert_replaces_rows_of_a_plain_table(spark, labels):
    layers = Layers.isolated("plain")
    jobs.bronze_ingest(spark, {"arrivals": arrivals(spark, 1, 2)}, layers, ["arrivals"])
    jobs.silver_immigration(spark, labels, layers)
    newer = spark.createDataFrame([_raw_arrival(2, "20160601", "NEW")], ARRIVAL_DDL)
    for _ in range(2):
        out = incremental.upsert_batch(spark, newer, labels, layers)
        assert sorted((r["cicid"], r["airline"]) for r in out.collect()) == [(1, "AA"), (2, "NEW")]


def test_text_of_mixed_files_arrives_unchanged(spark, scratch):
    """A ``;`` file and a ``,`` file, written by hand with standard quoting."""
    folder = f"{scratch}/mixed-{uuid.uuid4().hex}"
    rows = [("" if t is None else '""' if t == "" else '"' + t.replace('"', '""') + '"') for t in ODD_TEXT]
    for delimiter in ";,":
        path = f"{folder}{ord(delimiter)}.csv"
        with open(path, "w", encoding="utf-8") as file:
            file.write(f"City{delimiter}Foreign-born\n" + "".join(f"{r}{delimiter}{i}\n" for i, r in enumerate(rows)))
        read = SourceFiles(path, "csv", delimiter).read(spark).orderBy("Foreign-born")
        # An empty field is NULL, quoted or not.
        assert [r["City"] for r in read.collect()] == [t or None for t in ODD_TEXT]


def test_source_files_to_bronze(spark):
    folder, layers = f"{checkpoint_root(spark)}/in-{uuid.uuid4().hex}", Layers.isolated("files")
    arrivals(spark, 1, 2, 2).write.parquet(f"{folder}/arrivals")
    spark.createDataFrame([("ignored",)], "line string").write.mode("append").text(f"{folder}/arrivals")
    people = spark.createDataFrame([("Zürich", "x"), (None, "1")], "City string, `Foreign-born` string")
    people.coalesce(1).write.option("header", True).option("sep", ";").csv(f"{folder}/people")
    files = {"arrivals": SourceFiles(f"{folder}/arrivals", "parquet", pattern="*.parquet"), "demographics": SourceFiles(f"{folder}/people", "csv", ";")}
    report = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in jobs.source_files_to_bronze(spark, files, layers).collect()}
    assert report["demographics", "city"] == (2, 1, 6)
    assert report["demographics", "foreign_born"] == (2, 2, 2)
    assert report["arrivals", "cicid"] == (3, 3, None)
    assert report["arrivals", "occup"] == (3, 0, 0)


def test_any_format_by_name(spark):
    folder = f"{checkpoint_root(spark)}/formats-{uuid.uuid4().hex}"
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "value string")
    for name in ("parquet", "orc", "json"):
        df.write.format(name).save(f"{folder}/{name}")
        back = [r["value"] for r in read_file(spark, f"{folder}/{name}", name.title()).collect()]
        assert sorted(back, key=str) == sorted(ODD_TEXT, key=str)
    df.filter("value is not null").write.text(f"{folder}/text")
    assert sorted(r[0] for r in read_file(spark, f"{folder}/text", "TEXT").collect()) == sorted(t for t in ODD_TEXT if t is not None)
    with pytest.raises(ValueError, match="unknown file format"):
        read_file(spark, folder, "no such format")
