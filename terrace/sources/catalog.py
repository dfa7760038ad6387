"""The three table layers as Spark catalog namespaces, and how tables are written to them.

* ``bronze`` holds the raw sources with values unchanged.
* ``silver`` holds typed, decoded and normalized tables.
* ``gold`` holds denormalized snapshots for analysts.

Tables are managed catalog tables, so dropping a layer is ``DROP DATABASE
... CASCADE`` and Spark removes the files it owns.  Silver tables are written
to a staging table, checked there, and only then renamed into place.  Gold
tables are published as versioned tables behind a view: replacing the view
is one catalog update, so a reader sees either the old or the new snapshot.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def quote(name: str) -> str:
    """Quote a possibly qualified table name part by part."""
    return ".".join(f"`{p}`" for p in name.split("."))


@dataclass(frozen=True)
class Layers:
    """Namespace names of the three layers, and optionally where their files live."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"
    location: str | None = None

    @classmethod
    def isolated(cls, prefix: str = "run") -> Layers:
        """Fresh namespaces that no other run uses (for side-by-side runs and tests)."""
        tag = uuid.uuid4().hex[:10]
        return cls(f"{prefix}_{tag}_bronze", f"{prefix}_{tag}_silver", f"{prefix}_{tag}_gold")

    def namespace(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return getattr(self, layer)

    def table(self, layer: str, name: str) -> str:
        """Qualified name of a table in a layer."""
        return f"{self.namespace(layer)}.{name}"

    def create(self, spark: SparkSession) -> None:
        """Create the three namespaces if they do not exist."""
        for layer in LAYERS:
            ns = self.namespace(layer)
            where = f" LOCATION '{self.location}/{ns}.db'" if self.location else ""
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(ns)}{where}")

    def drop(self, spark: SparkSession) -> None:
        """Drop the three namespaces and every table in them (and nothing else)."""
        for layer in LAYERS:
            spark.sql(f"DROP DATABASE IF EXISTS {quote(self.namespace(layer))} CASCADE")

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.table(quote(self.table(layer, name)))


def write_table(df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` to a catalog table and return the number of rows written.

    The count is taken with an ``Observation`` during the write itself, so the
    frame is computed once.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(quote(name))
    return int(obs.get["rows"])


def table_exists(spark: SparkSession, name: str) -> bool:
    """True when the catalog has a table or view called ``name``."""
    return spark.catalog.tableExists(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table or view ``name`` if it exists (Spark removes a managed table's files)."""
    spark.sql(f"DROP {'VIEW' if is_view(spark, name) else 'TABLE'} IF EXISTS {quote(name)}")


def restore_interrupted(spark: SparkSession, name: str) -> None:
    """Finish or undo a swap that a failed run left half done.

    :func:`write_checked` moves the old table aside as ``<name>__previous``
    before renaming the new one into place.  If a run died between the two
    renames, the target is missing and the previous table is put back, so
    the last complete table is what readers and the next run see.
    """
    previous = f"{name}__previous"
    if not table_exists(spark, name) and table_exists(spark, previous):
        spark.sql(f"ALTER TABLE {quote(previous)} RENAME TO {quote(name)}")
    elif table_exists(spark, previous):
        drop_table(spark, previous)


def write_checked(
    df: DataFrame,
    name: str,
    checks: Sequence[Callable[[DataFrame, int], None]] = (),
    partition_by: Sequence[str] = (),
) -> int:
    """Write to ``name`` only after ``checks`` pass on the written rows.

    The frame is written once to a staging table; each check gets the staged
    table and the observed row count and raises to reject it.  On success
    the old table is renamed aside, the staging table renamed into place and
    the old one dropped; every step is a catalog rename, and a run that dies
    between them is repaired by :func:`restore_interrupted`.  On failure the
    staging table is dropped and the target is left as it was.
    """
    spark = df.sparkSession
    restore_interrupted(spark, name)
    # A run that was killed may have left files under its own staging name.
    staging = f"{name}__staging_{uuid.uuid4().hex[:12]}"
    previous = f"{name}__previous"
    written = write_table(df, staging, "overwrite", partition_by)
    staged = spark.table(quote(staging))
    try:
        for check in checks:
            check(staged, written)
    except Exception:
        drop_table(spark, staging)
        raise
    if table_exists(spark, name):
        if is_view(spark, name):
            drop_table(spark, name)
        else:
            spark.sql(f"ALTER TABLE {quote(name)} RENAME TO {quote(previous)}")
    spark.sql(f"ALTER TABLE {quote(staging)} RENAME TO {quote(name)}")
    drop_table(spark, previous)
    return written


def publish_snapshot(
    df: DataFrame,
    name: str,
    refresh: bool = True,
    partition_by: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    checks: Sequence[Callable[[DataFrame, int], None]] = (),
) -> int | None:
    """Publish ``df`` as the snapshot ``name``: a versioned table behind a view.

    If the snapshot exists and ``refresh`` is false it is left as it is and
    None is returned.  Otherwise the rows go to a new version table, the table's row count and
    ``checks`` (as in :func:`write_checked`) have to pass on it, and the view
    is switched to it in one catalog update.  The version that readers saw until then stays
    until the next publish, so that frames opened before this one can still be read; older ones are dropped.
    ``columns`` fixes the column order readers see (partition columns are
    stored last).  Returns the number of rows published.
    """
    spark = df.sparkSession
    if not refresh and table_exists(spark, name):
        return None
    namespace, _, table = name.rpartition(".")
    version = f"{name}__v{time.time_ns()}"
    written = write_table(df, version, "overwrite", partition_by)
    stored = spark.table(quote(version))
    try:
        if stored.count() != written:
            raise ValueError(f"{name}: wrote {written} rows, but the table holds another number")
        for check in checks:
            check(stored, written)
    except Exception:
        drop_table(spark, version)
        raise
    replaced = ""
    if table_exists(spark, name):
        if is_view(spark, name):
            replaced = _view_text(spark, name)
        else:
            drop_table(spark, name)
    select = ", ".join(f"`{c}`" for c in columns) if columns else "*"
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS SELECT {select} FROM {quote(version)}")
    prefix = f"{table}__v"
    for t in spark.catalog.listTables(namespace or None):
        if t.name.startswith(prefix) and f"{namespace}.{t.name}" != version and t.name not in replaced:
            drop_table(spark, f"{namespace}.{t.name}")
    return written


def _view_text(spark: SparkSession, name: str) -> str:
    """The query behind the view ``name``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}")
    return described.filter("col_name = 'View Text'").first()["data_type"]


def is_view(spark: SparkSession, name: str) -> bool:
    """True when ``name`` is a view, false for a table or nothing."""
    namespace, _, table = name.rpartition(".")
    for t in spark.catalog.listTables(namespace or None):
        if t.name == table:
            return t.tableType == "VIEW"
    return False
