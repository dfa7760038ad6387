"""Table sinks: append by name, overwrite, seeded lookups and materialized snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from terrace.sources.catalog import publish_snapshot, quote, table_exists, write_table


def sink_append(df: DataFrame, table: str) -> int:
    """Append rows to an existing table, matching columns by name.

    The frame is reordered to the table's column order before the
    positional insert, so a frame listing its columns differently still lands
    in the right columns; the table keeps its schema.  Returns rows appended.
    """
    spark = df.sparkSession
    target = spark.table(quote(table)).columns
    missing = [c for c in target if c not in df.columns]
    if missing:
        raise ValueError(f"cannot append to {table}: frame lacks columns {missing}")
    return write_table(df.select(*target), table, mode="append")


def sink_overwrite(df: DataFrame, table: str) -> int:
    """Replace a table's rows and schema with ``df``; returns rows written."""
    return write_table(df, table, mode="overwrite")


def seed_lookup(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> int:
    """Load literal rows into a declared table by column position.

    Every tuple must have one value per column; a malformed tuple rejects the
    whole load before anything is written.  Values are stored unchanged.
    """
    schema = spark.table(quote(table)).schema
    rows = [tuple(r) for r in rows]
    width = len(schema.fields)
    bad = [r for r in rows if len(r) != width]
    if bad:
        raise ValueError(f"{len(bad)} row(s) do not have {width} values, e.g. {bad[0]!r}")
    frame = spark.createDataFrame(rows, schema)
    return write_table(frame, table, mode="append")


def materialize_view(df: DataFrame, name: str, refresh: bool = False) -> DataFrame:
    """Store ``df`` as the snapshot ``name`` unless it exists; ``refresh`` replaces it.

    Returns the stored snapshot.
    """
    publish_snapshot(df, name, refresh=refresh or not table_exists(df.sparkSession, name))
    return df.sparkSession.table(quote(name))
