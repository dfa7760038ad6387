"""Streams over arrival files: restart on the same checkpoint without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from terrace.sources.catalog import Layers, quote
from terrace.streaming import arrivals as streams
from tests.test_jobs import ARRIVAL_DDL, _raw_arrival


def _drop_file(spark, folder, name, rows):
    tmp = os.path.join(folder, f"_tmp_{name}")
    spark.createDataFrame(rows, ARRIVAL_DDL).coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def _late(cicid, port, day):
    row = list(_raw_arrival(cicid, "20161201", "AA", port))
    row[6] = float(day)
    return tuple(row)


def test_silver_stream_restart_adds_no_second_row(spark, tmp_path, tables_small):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    labels = spark.read.parquet(f"{tables_small}/code_labels.parquet")
    layers = Layers.isolated("stream")
    layers.create(spark)
    table = layers.table("silver", "immigration")
    checkpoint = str(tmp_path / "ckpt")

    def run():
        stream = streams.read_arrival_files(spark, folder, files_per_batch=1)
        result = streams.silver_stream(stream, labels)
        streams.append_to_table(result, table, checkpoint).awaitTermination()

    _drop_file(spark, folder, "f1", [_raw_arrival(1, "20160401", "AA"), _raw_arrival(2, "20160401", "BB")])
    _drop_file(spark, folder, "f2", [_raw_arrival(2, "20160501", "CC")])
    run()
    _drop_file(spark, folder, "f3", [_raw_arrival(1, "20170101", "LATE"), _raw_arrival(3, "20160401", "DD")])
    run()
    run()
    got = sorted((r["cicid"], r["airline"]) for r in spark.table(quote(table)).collect())
    assert got == [(1, "AA"), (2, "BB"), (3, "DD")]


def test_port_counts_and_daily_windows_survive_restart(spark, tmp_path):
    folder = str(tmp_path / "landing")
    os.makedirs(folder)
    layers = Layers.isolated("stream_counts")
    layers.create(spark)
    ports_table = layers.table("gold", "ports")
    daily_table = layers.table("gold", "daily")
    ck_ports, ck_daily = str(tmp_path / "ck_ports"), str(tmp_path / "ck_daily")

    def run():
        s = streams.read_arrival_files(spark, folder, files_per_batch=1)
        streams.replace_table_each_batch(streams.port_month_counts(s), ports_table, ck_ports).awaitTermination()
        s = streams.read_arrival_files(spark, folder, files_per_batch=1)
        streams.replace_table_each_batch(streams.daily_port_counts(s), daily_table, ck_daily).awaitTermination()

    _drop_file(spark, folder, "f1", [_late(1, "P1", 20545), _late(2, "P1", 20545), _late(3, "P2", 20546)])
    run()
    # A repeat, a re-sent record and a row for a day long past arrive later.
    _drop_file(spark, folder, "f2", [_late(1, "P1", 20545), _late(2, "P1", 20545), _late(4, "P1", 20400)])
    run()
    ports = sorted(tuple(r) for r in spark.table(quote(ports_table)).collect())
    assert ports == [("P1", 4, 3), ("P2", 4, 1)]
    daily = {(str(r[0]), r[1]): r[2] for r in spark.table(quote(daily_table)).collect()}
    late_day = str(dt.date(1960, 1, 1) + dt.timedelta(days=20400))
    assert daily == {("2016-04-01", "P1"): 2, ("2016-04-02", "P2"): 1, (late_day, "P1"): 1}


def test_stream_result_matches_batch_silver(spark, tables_small):
    from terrace.plans import runs

    streamed = runs.arrivals_stream_to_silver(spark, tables_small)
    batch = runs.silver_arrivals(spark, tables_small)
    assert streamed.count() == batch.count()
    assert streamed.select("cicid").exceptAll(batch.select("cicid")).count() == 0
    assert streamed.filter(F.col("cicid").isNull()).count() <= 1
