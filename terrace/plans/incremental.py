"""Incremental arrival loads: take new files or batches once, or merge re-sent records by ``cicid``.

* :func:`load_new_files` finds the source files that no earlier run has loaded, and :func:`load_new_batches` takes
  batches that are at hand.  Both append to bronze, and add to silver only admissions
  whose ``cicid`` is not there yet (first seen wins).
* :func:`upsert_batch` merges a batch into silver so that, per ``cicid``,
  the record filed last wins; applying the same rows again changes nothing.

Bronze and silver change part by part (:mod:`terrace.sources.parts`): rows and the record of where they came from
appear in one step, so a run that dies at any point repeats and loses nothing.  Silver records which
parts of bronze it holds, and catches up when a run died in between.

New keys are checked against silver with a semi/anti join that reads only
silver's ``cicid`` column; the batch side is broadcast when proven small,
so silver is never shuffled for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators.relational import dedup_by_key, small_or_none
from terrace.plans import jobs, silver
from terrace.session import materialize
from terrace.sources import parts
from terrace.sources.catalog import Layers, quote, table_exists
from terrace.sources.files import SourceFiles

# Silver arrivals lie in ranges of about a million ids, 2,048 of them at most.
RANGE_BITS = 20
LOAD_REPORT = "layer string, table_name string, new_rows bigint, total_rows bigint"


def _id_range() -> F.Column:
    return F.shiftright("cicid", RANGE_BITS)


def _new_keys_only(batch_silver: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``batch_silver`` whose ``cicid`` is not in ``existing``."""
    keys = batch_silver.select("cicid")
    small = small_or_none(keys)
    if small is not None:
        # Find which batch keys already exist by scanning only silver's key
        # column; they are a subset of the proven-small batch keys.
        seen = existing.select("cicid").join(small, "cicid", "left_semi")
        return batch_silver.join(F.broadcast(seen), "cicid", "left_anti")
    return batch_silver.join(existing.select("cicid"), "cicid", "left_anti")


def add_new_admissions(spark: SparkSession, labels: DataFrame, layers: Layers) -> int:
    """Add admissions of bronze to silver that silver doesn't have; returns how many.

    Only parts of bronze are read that silver hasn't taken before.
    """
    bronze_name, silver_name = layers.table("bronze", "arrivals"), layers.table("silver", "immigration")
    parts.adopt(spark, silver_name)
    landed = parts.listing(spark, bronze_name).filter("n_rows > 0")
    if table_exists(spark, silver_name):
        taken = parts.sources(spark, silver_name)
        landed = landed.join(taken, landed["part"] == taken["source"], "left_anti")
        new = [r["part"] for r in landed.select("part").distinct().collect()]
        if not new:
            return 0
        arrivals = parts.rows_of(spark, bronze_name, landed)
        fresh = _new_keys_only(silver.immigration(arrivals, labels), spark.table(quote(silver_name)))
    else:
        new = [r["part"] for r in landed.select("part").distinct().collect()]
        fresh = silver.immigration(spark.table(quote(bronze_name)), labels)
    return parts.add_part(fresh, silver_name, new, _id_range())


def load_new_batches(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame]],
    labels: DataFrame,
    layers: Layers,
    refresh_gold: bool = True,
) -> DataFrame:
    """Append unprocessed raw arrival batches, ``(batch_id, frame)`` in arrival order.

    Bronze arrivals gains every row unchanged, together with the batch's id; silver immigration gains one
    transformed row per ``cicid`` it does not hold yet.  Gold arrivals is republished at the end.  Returns silver.
    """
    layers.create(spark)
    bronze_name, silver_name = layers.table("bronze", "arrivals"), layers.table("silver", "immigration")
    done = {r["source"] for r in parts.sources(spark, bronze_name).collect()}
    for batch_id, frame in batches:
        if batch_id not in done:
            parts.add_part(frame, bronze_name, [batch_id])
            done.add(batch_id)
        add_new_admissions(spark, labels, layers)
    if refresh_gold and table_exists(spark, layers.table("bronze", "i94_port_codes")):
        jobs.gold_immigration(spark, layers, refresh=True)
    return spark.table(quote(silver_name))


def _rows(spark: SparkSession, name: str) -> int:
    return spark.table(quote(name)).count() if table_exists(spark, name) else 0


def load_new_files(spark: SparkSession, files: Mapping[str, SourceFiles], labels: DataFrame, layers: Layers) -> DataFrame:
    """Load the source files that arrived since the last run, and bring silver and gold arrivals up to date.

    ``files`` says for each bronze table where its files arrive.  Files are found by listing the folder, and a
    file is known by its path: once loaded, it is never read again.  Gold needs the port lookup in bronze
    (:func:`terrace.plans.jobs.port_dimension`).  Returns ``layer, table_name, new_rows, total_rows`` for the bronze tables and gold arrivals.
    """
    layers.create(spark)

    def land(table: str) -> tuple[str, str, int, int]:
        name = layers.table("bronze", table)
        found, known = files[table].found(spark), parts.sources(spark, name)
        new = [r["path"] for r in found.join(known, found["path"] == known["source"], "left_anti").collect()]
        added = parts.add_part(jobs.with_bronze_names(files[table].read(spark, new), table), name, new) if new else 0
        return "bronze", table, added, _rows(spark, name)

    report = jobs.run_together([lambda t=t: land(t) for t in files])
    gold_name = layers.table("gold", "immigration")
    before = _rows(spark, gold_name)
    if table_exists(spark, layers.table("bronze", "arrivals")):
        add_new_admissions(spark, labels, layers)
        # Loads only add rows, so equal numbers mean that gold is current, also after a run that died before this step.
        if not table_exists(spark, gold_name) or _rows(spark, layers.table("silver", "immigration")) != before:
            jobs.gold_immigration(spark, layers, refresh=True)
    after = _rows(spark, gold_name)
    return spark.createDataFrame([*report, ("gold", "immigration", after - before, after)], LOAD_REPORT)


def upsert_batch(spark: SparkSession, batch: DataFrame, labels: DataFrame, layers: Layers) -> DataFrame:
    """Merge raw arrival records into silver immigration by ``cicid``.

    For every ``cicid`` the stored row is the transform of the record with
    the latest file date (NULL or unparsable is oldest); new ids are
    inserted, existing ones replaced, none deleted.  Silver lies in ranges of ids; only ranges in
    which the batch has ids are read and written anew, the files of the others stay as they are.
    """
    layers.create(spark)
    name = layers.table("silver", "immigration")
    incoming = materialize(silver.immigration(batch, labels))
    parts.merge_areas(
        incoming, name, _id_range(), lambda rows: dedup_by_key(rows, ["cicid"], latest_by=F.col("date_added_to_files")))
    return spark.table(quote(name))
