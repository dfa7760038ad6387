"""Tables that change part by part, where each change is seen whole or not at all.

Such a table is a view.  Its rows lie in ``<name>__parts``, partitioned by ``part``; a listing says
which parts belong to the table, which source each came from, and which area of the key it covers.
A change writes new parts and a new listing, and then points the view to that listing.  The
view's switch is one catalog update and the only moment that counts:

* a run that dies before it leaves parts that no listing names, and the next run starts afresh;
* after it, rows and the record of their sources are both there, so no source is taken twice.

A plain table that is already there stays where it is, as ``<name>__base``, and the view reads it too.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.sources.catalog import drop_table, is_view, quote, restore_interrupted, table_exists, write_table

LISTING = "part string, n_rows bigint, area bigint, source string"
# Properties of the view: its current listing, and whether it reads a plain table too.
_LISTED, _WITH_BASE = "terrace.listing", "terrace.with_base"


def _parts(name: str) -> str:
    return f"{name}__parts"


def _base(name: str) -> str:
    return f"{name}__base"


def _properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties of the view ``name``; none for anything else."""
    if not table_exists(spark, name) or not is_view(spark, name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}


def listing(spark: SparkSession, name: str) -> DataFrame:
    """The parts of ``name``: ``part, n_rows, area, source``; empty for a table that has none."""
    current = _properties(spark, name).get(_LISTED)
    return spark.table(quote(current)) if current else spark.createDataFrame([], LISTING)


def sources(spark: SparkSession, name: str) -> DataFrame:
    """One row ``source`` for each source whose rows are in ``name``."""
    return listing(spark, name).filter("source is not null").select("source").distinct()


def rows_of(spark: SparkSession, name: str, parts: DataFrame) -> DataFrame:
    """The rows of ``name`` in the given ``part`` values; only those parts are read."""
    wanted = parts.filter("n_rows > 0").select("part").distinct()
    return spark.table(quote(_parts(name))).join(wanted, "part", "left_semi").drop("part")


def adopt(spark: SparkSession, name: str) -> bool:
    """Turn a plain table into one of this kind, its rows staying where they are; true when the view reads such rows.

    Call it before reading ``name`` for a change to ``name`` itself, since a plain table's files move.
    """
    restore_interrupted(spark, name)
    if table_exists(spark, name):
        if is_view(spark, name):
            return _WITH_BASE in _properties(spark, name)
        # A full rebuild has replaced the view; what the view was made of is out of date.
        drop_table(spark, _base(name))
        drop_table(spark, _parts(name))
        spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(_base(name))}")
        _show(spark, name, None, spark.table(quote(_base(name))).columns, True)
        return True
    # A run may have died between the two statements above.
    return table_exists(spark, _base(name))


def _show(spark: SparkSession, name: str, listed: str | None, columns: Sequence[str], with_base: bool) -> None:
    """Point the view to a listing."""
    chosen = ", ".join(f"`{c}`" for c in columns)
    selects = [f"SELECT {chosen} FROM {quote(_base(name))}"] if with_base else []
    if listed:
        selects.append(
            f"SELECT {chosen} FROM {quote(_parts(name))} WHERE part IN (SELECT part FROM {quote(listed)} WHERE n_rows > 0)")
    properties = [f"'{_LISTED}' = '{listed}'"] * bool(listed) + [f"'{_WITH_BASE}' = 'true'"] * with_base
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} TBLPROPERTIES ({', '.join(properties)}) AS {' UNION ALL '.join(selects)}")


def _commit(spark: SparkSession, name: str, listed: DataFrame, columns: Sequence[str], with_base: bool) -> None:
    replaced = _properties(spark, name).get(_LISTED)
    version = f"{name}__listing_{time.time_ns()}"
    write_table(listed.select("part", "n_rows", "area", "source"), version)
    _show(spark, name, version, columns, with_base)
    # Frames opened before this change can still be read; listings before that one are dropped.
    namespace, _, table = name.rpartition(".")
    for t in spark.catalog.listTables(namespace or None):
        other = f"{namespace}.{t.name}" if namespace else t.name
        if t.name.startswith(f"{table}__listing_") and other not in (version, replaced):
            drop_table(spark, other)


def _write(df: DataFrame, name: str, area: Column | None) -> tuple[DataFrame, int]:
    """Write rows as new parts, one per area, and count them; returns the parts' listing and the number of rows."""
    spark, attempt = df.sparkSession, str(time.time_ns())
    area = F.lit(None).cast("bigint") if area is None else F.coalesce(area.cast("bigint"), F.lit(-1))
    part = F.concat_ws("_", F.lit(attempt), area.cast("string"))
    written = write_table(df.withColumn("part", part), _parts(name), "append", ["part"])
    found = (
        spark.table(quote(_parts(name))).filter(F.col("part").startswith(attempt)).groupBy("part").agg(F.count("*").alias("n_rows")).collect()
    )
    if sum(r["n_rows"] for r in found) != written:
        raise ValueError(f"{name}: wrote {written} rows, but the new parts hold another number")
    rows = [(r["part"], r["n_rows"], int(r["part"].partition("_")[2]) if "_" in r["part"] else None, None) for r in found]
    return spark.createDataFrame(rows, LISTING), written


def _aligned(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` in the order of ``columns``; one that it lacks is NULL, one too many is an error."""
    more = [c for c in df.columns if c not in columns]
    if more:
        raise ValueError(f"the table has no columns {more}")
    return df.select(*(F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns))


def add_part(df: DataFrame, name: str, from_sources: Iterable[str] = (), area: Column | None = None) -> int:
    """Add the rows of ``df`` and record ``from_sources``, both in one step; returns the number of rows.

    ``area`` cuts the rows into parts of their own, which :func:`merge_areas` can replace one by one.
    """
    spark = df.sparkSession
    with_base = adopt(spark, name)
    columns = spark.table(quote(name)).columns if table_exists(spark, name) else df.columns
    new, written = _write(_aligned(df, columns), name, area)
    record = spark.createDataFrame([("", 0, None, s) for s in from_sources], LISTING)
    _commit(spark, name, listing(spark, name).unionByName(new).unionByName(record), columns, with_base)
    return written


def merge_areas(df: DataFrame, name: str, area: Column, merge: Callable[[DataFrame], DataFrame]) -> int:
    """Replace the areas in which ``df`` has rows by ``merge`` of their old and new rows together.

    Parts of other areas stay as they are, files included.  Rows that lie in no area yet are given one in this run.
    Areas are few: a bounded number of ranges of a key.  Returns the number of rows written.
    """
    spark = df.sparkSession
    with_base = adopt(spark, name)
    area_of = F.coalesce(area.cast("bigint"), F.lit(-1))
    listed = listing(spark, name)
    if with_base or listed.filter("area is null and n_rows > 0").limit(1).count():
        old, kept = spark.table(quote(name)), listed.filter("n_rows = 0")
    elif table_exists(spark, name):
        touched = [r[0] for r in df.select(area_of).distinct().collect()]
        inside = F.col("area").isin(touched)
        old, kept = rows_of(spark, name, listed.filter(inside)), listed.filter(~F.coalesce(inside, F.lit(False)))
    else:
        old, kept = df.limit(0), listed
    new, written = _write(merge(_aligned(old, df.columns).unionByName(df)), name, area)
    _commit(spark, name, kept.unionByName(new), df.columns, False)
    return written
