"""Scans, sinks and the codebook reader, round-tripped through fresh folders and tables."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from terrace.sources import (
    Layers,
    count_rows_by_file,
    lookup_from_lines,
    materialize_view,
    port_lookup_from_codebook,
    quote,
    read_codebook_file,
    read_file,
    scan_csv,
    scan_parquet_dir,
    seed_lookup,
    sink_append,
    sink_overwrite,
    write_table,
)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def layers(spark):
    out = Layers.isolated("test")
    out.create(spark)
    return out


def test_scan_csv_keeps_text_byte_for_byte(spark, tmp_path):
    # Made-up demographic rows with blanks, non-ASCII text and an empty field.
    path = tmp_path / "demo.csv"
    path.write_text("city;state;count\nVilla Añora ;Evobri;12\n  Tafagan;;n/a\n", encoding="utf-8")
    df = scan_csv(spark, str(path), delimiter=";")
    assert df.columns == ["city", "state", "count"]
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    assert rows(df) == [("  Tafagan", None, "n/a"), ("Villa Añora ", "Evobri", "12")]
    comma = tmp_path / "a.csv"
    comma.write_text("a,b\n1,2\n", encoding="utf-8")
    assert rows(scan_csv(spark, str(comma))) == [("1", "2")]


def test_scan_parquet_dir_ignores_other_files_and_subfolders(spark, tmp_path):
    base = str(tmp_path / "dir")
    spark.range(3).coalesce(1).write.parquet(base)
    spark.range(10, 12).coalesce(1).write.parquet(base + "/nested")
    spark.range(20, 22).coalesce(1).write.parquet(base + "/nested_output.parquet")
    with open(os.path.join(base, "notes.txt"), "w") as fh:
        fh.write("not parquet")
    assert sorted(r[0] for r in scan_parquet_dir(spark, base).collect()) == [0, 1, 2]


def test_count_rows_by_file(spark, tmp_path):
    base = str(tmp_path / "files")
    spark.range(3).coalesce(1).write.parquet(base + "/a")
    spark.range(4).coalesce(1).write.parquet(base + "/b")
    for sub in ("a", "b"):
        for name in os.listdir(os.path.join(base, sub)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(base, sub, name), os.path.join(base, f"{sub}.parquet"))
    counts = {r["file_name"]: r["row_count"] for r in count_rows_by_file(scan_parquet_dir(spark, base)).collect()}
    assert counts == {"a.parquet": 3, "b.parquet": 4, None: 7}


def test_sink_append_matches_by_name(spark, layers):
    table = layers.table("bronze", "ports")
    df = spark.createDataFrame([("A", "x", "s")], "code string, city string, state string")
    write_table(df, table)
    sink_append(df.select("state", "code", "city"), table)
    out = spark.table(quote(table))
    assert out.columns == ["code", "city", "state"] and rows(out) == [("A", "x", "s")] * 2


def test_sink_overwrite_replaces_schema(spark, layers):
    table = layers.table("bronze", "lookup")
    write_table(spark.createDataFrame([(1,)], "n int"), table)
    new = spark.createDataFrame([("a", "b")], "x string, y string")
    sink_overwrite(new, table)
    sink_overwrite(new, table)
    out = spark.table(quote(table))
    assert out.columns == ["x", "y"] and rows(out) == [("a", "b")]


def test_seed_lookup_rejects_bad_tuple_and_writes_nothing(spark, layers):
    table = layers.table("bronze", "seed")
    spark.sql(f"CREATE TABLE {quote(table)} (code string, label string) USING parquet")
    with pytest.raises(ValueError):
        seed_lookup(spark, table, [("1", "Air"), ("2",)])
    assert spark.table(quote(table)).count() == 0
    seed_lookup(spark, table, [(" 1", "Air "), (" 1", "Air ")])
    assert rows(spark.table(quote(table))) == [(" 1", "Air "), (" 1", "Air ")]


def test_materialize_view_keeps_until_refresh(spark, layers):
    name = layers.table("gold", "snap")
    first = spark.createDataFrame([(1,)], "n int")
    second = spark.createDataFrame([(2,)], "n int")
    assert rows(materialize_view(first, name)) == [(1,)]
    assert rows(materialize_view(second, name)) == [(1,)]
    opened = spark.table(name)
    assert rows(materialize_view(second, name, refresh=True)) == [(2,)]
    assert rows(opened) == [(1,)]
    materialize_view(first, name, refresh=True)
    versions = [t.name for t in spark.catalog.listTables(layers.gold) if t.name.startswith("snap__v")]
    assert len(versions) == 2


def test_codebook_blocks_entries_and_comments(spark):
    # A made-up codebook covering each textual shape the parser must handle.
    text = "\n".join(
        [
            "libname library 'set me' ;",
            "/* a comment with an entry-like line:",
            "   777 =  'NOT AN ENTRY'",
            "*/",
            "  value country",
            "   104 =  'CASCAS'",
            "   565 =  'ZELJO''IR'",
            "   998 =  'DELBRINOR' ;",
            "  value $port",
            "   'R2O'\t=\t'PORT KELNOR, DQ       '",
            "   'Q1 ' \t=\t'O''BRENN BAY, ZZ '",
            "   'ZO3'\t=\t'JODA      '",
            "   'X9'\t=\t'A, B, CC'",
            ";",
            "/* VISA - in a comment only:",
            "   1 = Business travel",
            "*/",
            "value mode",
            "\t1 = 'Air'",
            "\t9 = 'Unreported' ;",
        ]
    )
    lines = spark.createDataFrame(
        [(i + 1, line) for i, line in enumerate(text.split("\n"))], "line_no bigint, line string"
    ).repartition(3)
    lookup = rows(lookup_from_lines(lines))
    assert lookup == sorted(
        [
            ("country", "104", "CASCAS"),
            ("country", "565", "ZELJO'IR"),
            ("country", "998", "DELBRINOR"),
            ("port", "R2O", "PORT KELNOR, DQ"),
            ("port", "Q1", "O'BRENN BAY, ZZ"),
            ("port", "ZO3", "JODA"),
            ("port", "X9", "A, B, CC"),
            ("mode", "1", "Air"),
            ("mode", "9", "Unreported"),
        ],
        key=repr,
    )
    ports = rows(port_lookup_from_codebook(lookup_from_lines(lines)))
    assert ports == sorted(
        [("R2O", "PORT KELNOR", "DQ"), ("Q1", "O'BRENN BAY", "ZZ"), ("ZO3", "JODA", None), ("X9", "A, B", "CC")],
        key=repr,
    )


def test_codebook_codes_cover_the_given_lookup(spark, tables):
    """Codes derived from the codebook text cover the provided label table.

    Labels may differ (the table carries qualifiers and prefixes the text
    lacks), and visa codes appear in the codebook only inside a comment.
    """
    lines = spark.read.parquet(f"{tables}/codebook_lines.parquet")
    derived = lookup_from_lines(lines).select("format", "code")
    given = spark.read.parquet(f"{tables}/code_labels.parquet").select("format", F.trim("code").alias("code"))
    given = given.filter(F.col("format") != "visa")
    missing = given.exceptAll(derived).count()
    assert missing <= given.count() * 0.02
    assert derived.filter(F.col("format") == "visa").count() == 0


def test_read_file_by_format(spark, tmp_path):
    csv = tmp_path / "x.csv"
    csv.write_text("a;b\n1;\n", encoding="utf-8")
    assert [tuple(r) for r in read_file(spark, str(csv), "CSV", ";").collect()] == [("1", None)]
    pq = str(tmp_path / "p")
    spark.range(2).write.parquet(pq)
    assert read_file(spark, pq, "parquet").count() == 2
    with pytest.raises(ValueError):
        read_file(spark, pq, "no such format")


def test_codebook_file_matches_codebook_lines(spark, tables, tmp_path):
    lines = spark.read.parquet(f"{tables}/codebook_lines.parquet")
    text = "\n".join(r["line"] for r in lines.orderBy("line_no").collect())
    path = tmp_path / "codebook.txt"
    path.write_text(text, encoding="utf-8")
    assert rows(read_codebook_file(spark, str(path))) == rows(lookup_from_lines(lines))
