"""Results that must not depend on how the input is stored or on its size."""

from __future__ import annotations

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from terrace.operators.relational import salted_join
from terrace.plans import runs
from terrace.sources import scan_csv


@pytest.fixture(scope="module")
def in_parts(spark, tables_small, tmp_path_factory):
    """The tables with arrivals as a folder of several part files."""
    folder = tmp_path_factory.mktemp("parts")
    spark.read.parquet(f"{tables_small}/arrivals.parquet").repartition(3).write.parquet(f"{folder}/arrivals.parquet")
    shutil.copy(f"{tables_small}/code_labels.parquet", folder)
    return str(folder)


@pytest.mark.parametrize("query", ["arrivals_stream_to_silver", "arrivals_stream_port_counts", "arrivals_stream_daily_windows"])
def test_streams_read_folders_of_part_files(spark, tables_small, in_parts, query):
    run = getattr(runs, query)
    assert run(spark, in_parts).count() == run(spark, tables_small).count() > 0


def test_sample_is_independent_of_file_splits(spark, tables):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    for split in ("64k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        samples.append(Counter(r.cicid for r in runs.stratified_sample_by_port(spark, tables).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1]


def test_csv_quotes(spark, tmp_path):
    path = tmp_path / "quoted.csv"
    path.write_text('a,b\n"say ""hi""",x\n"ends in \\",y\n')
    assert [tuple(r) for r in scan_csv(spark, str(path)).collect()] == [('say "hi"', "x"), ("ends in \\", "y")]


def test_salted_join_refuses_to_repeat_unmatched_rows(spark):
    rows = spark.range(3)
    with pytest.raises(ValueError):
        salted_join(rows, rows.withColumnRenamed("id", "other"), [F.col("id")], [F.col("other")], how="right")
