"""Every version of an admission record, with the period in which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.functions.dates import compact_date
from terrace.operators.relational import by_repetition


def admission_versions(arrivals: DataFrame) -> DataFrame:
    """The distinct raw records with ``valid_from``, ``valid_to`` and ``is_current``.

    A version is valid from the date it was filed (NULL, unknown or no date: since ever) until the next later date on which
    the same ``cicid`` was filed again.  Versions of one date share their period, so several can be current.

    An id with one record has one version, which needs no look at other rows.  For the rest, periods are worked out on the dates of each id alone and joined to the records, so an id with very many records
    is not gathered in one place.
    """
    single, repeated = by_repetition(arrivals, ["cicid"])
    filed = compact_date("dtadfile").alias("valid_from")
    versions = repeated.distinct().select("*", filed)
    dates = versions.select(F.col("cicid").alias("__cicid"), F.col("valid_from").alias("__from")).distinct()
    later = F.lead("__from").over(Window.partitionBy("__cicid").orderBy(F.col("__from").asc_nulls_first()))
    # Most records are filed once and have no row here.
    replaced = dates.withColumn("valid_to", later).filter("valid_to is not null")
    same = F.col("cicid").eqNullSafe(F.col("__cicid")) & F.col("valid_from").eqNullSafe(F.col("__from"))
    versions = versions.join(replaced, same, "left").select(*arrivals.columns, "valid_from", "valid_to")
    # Minus zero becomes zero, as it does where equal records are looked for.
    zeros = {name: F.col(name) + F.lit(0.0) for name, kind in arrivals.dtypes if kind == "double"}
    single = single.withColumns(zeros).select(*arrivals.columns, filed, F.lit(None).cast("date").alias("valid_to"))
    return single.unionByName(versions).withColumn("is_current", F.col("valid_to").isNull())
