"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from terrace.session import checkpoint_root


# Spark's setting to delete the shuffle files of a finished write at once, not when the driver frees memory.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders that this process has written, by the frame that reads them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the written table.

    Cuts the lineage as a checkpoint does; the files are compressed, later
    steps read only the columns they use, and the shuffle files of the step are gone when it ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/table-{uuid.uuid4().hex}"
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`stored` returned in this process.  Nothing may read them afterwards."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
