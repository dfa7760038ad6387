"""Approximate and sampled summaries that stay bounded however large a group gets.

Each is a grouped aggregation whose per-group state is a fixed-size sketch
(HyperLogLog++, a quantile summary) or a plain counter, merged map-side
before the shuffle, so a port holding a third of the rows costs the same
memory as a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(
    df: DataFrame, keys: Sequence[str], column: str, name: str, relative_error: float = 0.01
) -> DataFrame:
    """Exact row count and approximate distinct non-NULL ``column`` values per group.

    HyperLogLog++ with the given relative standard deviation; small counts
    are exact-or-close because the sketch starts sparse.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(column, rsd=relative_error).alias(name),
    )


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Exact count ``n`` and approximate quantiles of ``column`` per group.

    Spark's quantile summary returns values present in the group, with a
    rank error of at most ``n / accuracy``.
    """
    q = F.percentile_approx(column, list(quantiles), accuracy)
    base = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return base.select(
        *keys, "n", *[F.col("__q")[i].alias(f"p{round(p * 100)}") for i, p in enumerate(quantiles)]
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str = "approx_rows") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The counts come from one grouped aggregation with map-side combining,
    whose state is one counter per key value in each task (exact, so well
    within any approximate error bound); the total is summed over the
    aggregated rows only.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = F.sum(name).over(Window.partitionBy())
    return counts.withColumn("__total", total).filter(F.col(name) >= F.col("__total") * min_share).drop("__total")


def sample_file_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row of a file scan kept with probability ``fraction``; same seed and files, same sample.

    A hash of the row's file and place decides, so the sample doesn't depend on how
    files are split into tasks.  Every stratum (for example every port) gets
    about ``fraction`` of its rows, and repeated rows are drawn separately.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.filter(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))
