"""Dataset jobs: land raw sources in bronze, build silver, publish gold.

Every job reads the previous layer from the catalog, writes its tables with
the row count observed during the write, and checks the written table:

* counts are compared with what was written (a mismatch fails the job);
* silver tables are staged, key- and null-checked, then renamed into place;
* gold tables are published as snapshots behind views, last.

``full_refresh`` drops and rebuilds all three layers in dependency order;
running it twice on the same inputs leaves identical tables, because every
transform is deterministic (dedup keeps a defined row, ids follow key order).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.columns import snake_case_columns
from terrace.operators.quality import CheckFailed, check_count_matches, column_fill, null_counts, primary_key_violations
from terrace.operators.relational import union_batches
from terrace.plans import gold, silver
from terrace.sources.catalog import Layers, publish_snapshot, quote, write_checked
from terrace.sources.files import SourceFiles

log = logging.getLogger(__name__)

REPORT = "table_name string, row_count bigint"
LAYER_REPORT = "layer string, table_name string, row_count bigint"

BRONZE_SOURCES = {
    "arrivals": "arrivals",
    "airport_codes": "airport_codes",
    "demographics": "city_demographics",
    "global_temperatures": "land_temperatures",
}
SILVER_TABLES = ("immigration", "cities", "racial_demographics", "demographics", "airport_codes", "global_temperatures")
GOLD_TABLES = ("immigration", "demographics", "cities", "airport_codes", "global_temperatures")


def count_check(name: str):
    """A staged-table check: the table holds exactly the rows written."""

    def check(staged: DataFrame, written: int) -> None:
        check_count_matches(staged, None, raise_error=True, expected_count=written)

    check.__name__ = f"count_check_{name}"
    return check


def key_check(keys: Sequence[str]):
    """A staged-table check: ``keys`` are never NULL and never repeat."""

    def check(staged: DataFrame, written: int) -> None:
        if primary_key_violations(staged, keys).limit(1).count():
            raise CheckFailed(f"key {list(keys)} is NULL or repeated")

    return check


def key_and_count_check(keys: Sequence[str], name: str):
    """One aggregation that checks the row count and that ``keys`` are unique and filled."""

    def check(staged: DataFrame, written: int) -> None:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        row = staged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(any_null).alias("null_keys"),
            F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"),
        ).first()
        if row["rows"] != written:
            raise CheckFailed(f"{name}: wrote {written} rows, table holds {row['rows']}")
        if row["null_keys"] or row["distinct_keys"] != row["rows"]:
            raise CheckFailed(f"{name}: key {list(keys)} is NULL or repeated")

    return check


def not_null_check(columns: Sequence[str]):
    """A staged-table check: the listed columns hold no NULL."""

    def check(staged: DataFrame, written: int) -> None:
        bad = null_counts(staged, columns).filter(~F.col("passed")).limit(1).count()
        if bad:
            raise CheckFailed(f"NULLs in required columns {list(columns)}")

    return check


def _write_counted(df: DataFrame, name: str) -> int:
    """Replace ``name`` by ``df`` once the new table is known to hold what was written."""
    written = write_checked(df, name, [count_check(name)])
    log.info("wrote %s rows to %s", written, name)
    return written


def run_together(steps: Sequence[Callable[[], object]]) -> list:
    """Run independent jobs at the same time and wait for all of them.

    Spark schedules jobs from several threads side by side, so small tables
    do not leave the cluster idle while they run one after another.  If any
    step fails, the first error is raised once every step has finished.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]


# ---- bronze --------------------------------------------------------------------


def with_bronze_names(source: DataFrame, table: str) -> DataFrame:
    """A source's rows under the column names of its bronze table."""
    if table == "global_temperatures":
        return silver.bronze_temperature_names(source)
    return snake_case_columns(source) if table == "demographics" else source


def bronze_ingest(
    spark: SparkSession, sources: Mapping[str, DataFrame], layers: Layers, tables: Sequence[str] = tuple(BRONZE_SOURCES)
) -> DataFrame:
    """Land arrivals, airports, demographics and temperatures in bronze, values unchanged.

    ``sources`` maps raw table names (arrivals, airport_codes,
    city_demographics, land_temperatures) to frames; only those of ``tables`` are read.  Temperature headers are
    lower-cased and demographic headers put in snake case (``Median Age`` ->
    ``median_age``; already snake-case names are kept).  Returns ``(table_name, row_count)``; a table whose count
    differs from what was written fails the job.
    """
    layers.create(spark)

    def land(table: str, source: str):
        return table, _write_counted(with_bronze_names(sources[source], table), layers.table("bronze", table))

    rows = run_together([lambda t=t: land(t, BRONZE_SOURCES[t]) for t in tables])
    return spark.createDataFrame(rows, REPORT)


def source_files_to_bronze(spark: SparkSession, files: Mapping[str, SourceFiles], layers: Layers) -> DataFrame:
    """Land source files of mixed formats in bronze in one run, and report how full each column is.

    ``files`` maps each bronze table of :data:`BRONZE_SOURCES` to its files.  Values arrive as the files
    have them; a table whose row count differs from what was read fails the run.  Returns
    ``table_name, column_name, row_count, filled, characters`` (see :func:`terrace.operators.quality.column_fill`).
    """
    bronze_ingest(spark, {BRONZE_SOURCES[t]: f.read(spark) for t, f in files.items()}, layers, list(files))
    return union_batches([column_fill(layers.read(spark, "bronze", t), t) for t in files])


def port_dimension(spark: SparkSession, port_codes: DataFrame, layers: Layers) -> DataFrame:
    """Land the port lookup in bronze with blank states as NULL; check its count."""
    layers.create(spark)
    name = layers.table("bronze", "i94_port_codes")
    _write_counted(gold.port_dimension(port_codes), name)
    return spark.table(quote(name))


# ---- silver ----------------------------------------------------------------------


def silver_immigration(spark: SparkSession, labels: DataFrame, layers: Layers) -> DataFrame:
    """Build silver immigration from bronze arrivals; key-checked before it is visible."""
    arrivals = layers.read(spark, "bronze", "arrivals")
    frame = silver.immigration(arrivals, labels)
    name = layers.table("silver", "immigration")
    written = write_checked(frame, name, [key_and_count_check(["cicid"], name)])
    log.info("wrote %s rows to %s", written, name)
    return spark.table(quote(name))


def silver_demographics(spark: SparkSession, layers: Layers) -> DataFrame:
    """Build the city dimension, race counts and measures from bronze demographics."""
    parts = silver.demographics(layers.read(spark, "bronze", "demographics"))
    for table in ("cities", "racial_demographics", "demographics"):
        name = layers.table("silver", table)
        if table == "cities":
            checks = [key_and_count_check(["city_id"], name)]
        else:
            checks = [not_null_check(["city_id"]), count_check(name)]
        write_checked(parts[table], name, checks)
    return layers.read(spark, "silver", "cities")


def silver_airports(spark: SparkSession, layers: Layers) -> DataFrame:
    """Build silver airports; a NULL or repeated ident fails the job and writes nothing."""
    frame = silver.airports(layers.read(spark, "bronze", "airport_codes"))
    name = layers.table("silver", "airport_codes")
    write_checked(frame, name, [key_and_count_check(["ident"], name)])
    return spark.table(quote(name))


def silver_temperatures(spark: SparkSession, layers: Layers) -> tuple[DataFrame, int]:
    """Build silver temperatures; returns the table and the number of rows dropped."""
    bronze = layers.read(spark, "bronze", "global_temperatures")
    name = layers.table("silver", "global_temperatures")
    written = write_checked(silver.temperatures(bronze), name, [count_check(name)])
    dropped = bronze.count() - written
    log.info("wrote %s rows to %s; dropped %s incomplete readings", written, name, dropped)
    return spark.table(quote(name)), dropped


# ---- gold --------------------------------------------------------------------------


def gold_immigration(spark: SparkSession, layers: Layers, refresh: bool = True) -> DataFrame:
    """Publish silver arrivals with port city and state; the count must equal silver's."""
    s = layers.read(spark, "silver", "immigration")
    ports = layers.read(spark, "bronze", "i94_port_codes")
    name = layers.table("gold", "immigration")

    def same_as_silver(_published: DataFrame, written: int) -> None:
        check_count_matches(s, None, raise_error=True, expected_count=written)

    publish_snapshot(
        gold.immigration(s, ports),
        name,
        refresh=refresh,
        partition_by=("year", "month"),
        columns=gold.GOLD_IMMIGRATION,
        checks=[same_as_silver],
    )
    return spark.table(quote(name))


def gold_demographics(spark: SparkSession, layers: Layers, refresh: bool = True) -> DataFrame:
    """Publish city measures beside race counts."""
    frame = gold.demographics(
        layers.read(spark, "silver", "cities"),
        layers.read(spark, "silver", "racial_demographics"),
        layers.read(spark, "silver", "demographics"),
    )
    name = layers.table("gold", "demographics")
    publish_snapshot(frame, name, refresh=refresh)
    return spark.table(quote(name))


def gold_snapshots(spark: SparkSession, layers: Layers, refresh: bool = False) -> DataFrame:
    """Publish silver cities, airports and temperatures unchanged as gold snapshots.

    Existing snapshots are kept unless ``refresh``.  Returns
    ``(table_name, row_count)`` of the gold tables.
    """
    rows = []
    for table in ("cities", "airport_codes", "global_temperatures"):
        name = layers.table("gold", table)
        publish_snapshot(layers.read(spark, "silver", table), name, refresh=refresh)
        rows.append((table, spark.table(quote(name)).count()))
    return spark.createDataFrame(rows, REPORT)


# ---- whole runs ------------------------------------------------------------------


def full_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], layers: Layers) -> DataFrame:
    """Drop the three layers, recreate them and rebuild all 16 tables.

    ``sources`` maps the raw table names to frames.  Bronze first, then
    silver (each checked before it is visible), gold last; the independent
    jobs of one layer run side by side, and a layer starts only when the one
    before it finished without error.  Returns one
    ``(layer, table_name, row_count)`` row per table written.
    """
    layers.drop(spark)
    layers.create(spark)
    run_together(
        [
            lambda: bronze_ingest(spark, sources, layers),
            lambda: port_dimension(spark, sources["port_codes"], layers),
        ]
    )
    run_together(
        [
            lambda: silver_immigration(spark, sources["code_labels"], layers),
            lambda: silver_demographics(spark, layers),
            lambda: silver_airports(spark, layers),
            lambda: silver_temperatures(spark, layers),
        ]
    )
    run_together(
        [
            lambda: gold_immigration(spark, layers),
            lambda: gold_demographics(spark, layers),
            lambda: gold_snapshots(spark, layers, refresh=True),
        ]
    )
    return layer_counts(spark, layers)


def layer_counts(spark: SparkSession, layers: Layers) -> DataFrame:
    """``(layer, table_name, row_count)`` for every table of the three layers."""
    names = [("bronze", t) for t in (*BRONZE_SOURCES, "i94_port_codes")]
    names += [("silver", t) for t in SILVER_TABLES] + [("gold", t) for t in GOLD_TABLES]
    counts = run_together([lambda layer=layer, t=t: layers.read(spark, layer, t).count() for layer, t in names])
    rows = [(layer, t, n) for (layer, t), n in zip(names, counts)]
    return spark.createDataFrame(rows, LAYER_REPORT)


def refresh_gold_after_load(spark: SparkSession, layers: Layers) -> DataFrame:
    """Replace every gold snapshot from current silver; readers never see a mix."""
    run_together(
        [
            lambda: gold_immigration(spark, layers, refresh=True),
            lambda: gold_demographics(spark, layers, refresh=True),
            lambda: gold_snapshots(spark, layers, refresh=True),
        ]
    )
    rows = [(t, layers.read(spark, "gold", t).count()) for t in GOLD_TABLES]
    return spark.createDataFrame(rows, REPORT)


def sql_steps(spark: SparkSession, steps: Sequence[str], layers: Layers, target: str) -> DataFrame:
    """Run SQL statements in order and write the last result to ``target``.

    Each statement may name layer tables as ``{bronze}.x``, ``{silver}.x`` or
    ``{gold}.x`` and the previous step's result as ``{previous}``; the steps
    chain through temporary views, so Catalyst plans them as one query.
    Errors propagate.  Returns the written table.
    """
    if not steps:
        raise ValueError("sql_steps needs at least one statement")
    names = {"bronze": layers.bronze, "silver": layers.silver, "gold": layers.gold}
    previous = None
    result = None
    for i, step in enumerate(steps):
        result = spark.sql(step.format(previous=previous or "", **names))
        previous = f"sql_step_{id(steps)}_{i}"
        result.createOrReplaceTempView(previous)
    _write_counted(result, target)
    return spark.table(quote(target))
