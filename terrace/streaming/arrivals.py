"""Structured Streaming versions of the arrival loads.

Raw arrival files are read as a stream of appended rows.  Progress and
operator state live in a checkpoint folder, so a query stopped at any point
and started again with the same checkpoint continues where it left off
without losing or repeating rows:

* :func:`silver_stream` keeps silver arrivals current; a state store of the
  ``cicid`` values already seen makes a repeated id, however late, add no
  second row.
* :func:`port_month_counts` and :func:`daily_port_counts` keep running
  counts of distinct admissions; rows are deduplicated on their key in state
  and then counted, so exact repeats and re-sent records count once and a
  late row still counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from terrace.functions.dates import sas_date
from terrace.plans import silver
from terrace.sources.catalog import publish_snapshot
from terrace.session import checkpoint_root

ARRIVAL_SCHEMA = (
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)


def read_arrival_files(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the Parquet arrival files in ``folder`` whose names match ``name_glob``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A new checkpoint folder for a stream, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"


def silver_stream(stream: DataFrame, labels: DataFrame) -> DataFrame:
    """Silver arrivals from a raw stream: the first row seen for each ``cicid`` wins."""
    raw_cols = silver.raw_columns_for(None)
    keyed = silver.keyed_arrivals(stream, raw_cols)
    first = keyed.dropDuplicates(["cicid"])
    return silver.typed_arrivals(first, labels, raw_cols)


def port_month_counts(stream: DataFrame) -> DataFrame:
    """Running number of distinct non-NULL ``cicid`` per (i94port, month)."""
    keyed = stream.select(
        "i94port",
        F.col("i94mon").try_cast("int").alias("month"),
        F.col("cicid"),
    ).filter(F.col("cicid").isNotNull())
    distinct = keyed.dropDuplicates(["i94port", "month", "cicid"])
    return distinct.groupBy("i94port", "month").agg(F.count(F.lit(1)).alias("admissions"))


def daily_port_counts(stream: DataFrame) -> DataFrame:
    """Running number of distinct ``cicid`` per (arrival day, i94port); every row counts however late it comes."""
    events = stream.select(
        sas_date("arrdate").alias("arrival_date"), "i94port", "cicid"
    ).filter(F.col("arrival_date").isNotNull() & F.col("i94port").isNotNull())
    distinct = events.dropDuplicates(["arrival_date", "i94port", "cicid"])
    return distinct.groupBy("arrival_date", "i94port").agg(F.count(F.lit(1)).alias("admissions"))


def append_to_table(result: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream's rows to a catalog table, exactly once per checkpoint."""
    writer = result.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(table)


def replace_table_each_batch(
    result: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table`` equal to an aggregate's full current result.

    The aggregate runs in complete mode; each micro-batch publishes the whole
    result as a new snapshot behind the view ``table``, so readers switch
    from one complete result to the next and rewriting a batch after a
    restart is harmless.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_snapshot(batch, table, refresh=True)

    writer = result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
