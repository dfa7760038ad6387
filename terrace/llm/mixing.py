"""Mix sources to target numbers of words by taking documents zero, one or two times.

Method: entropy balancing.  Of all ways to weight the documents so that every source
reaches its target, the one closest to taking each document once
weights a document by ``exp(l * size)``, up to the limit.  ``l``
solves the dual problem of its source; Newton's method finds it for all sources at
once, each step being one sum over the counts of document sizes.  Weights are then rounded to
whole copies: a document's hash decides, and the threshold is the one that
brings the source nearest to its target.

Everything is DataFrame expressions; texts are neither shuffled nor gathered.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Most copies of a document, and so the most that a source can give.
MOST = 2
STEPS = 60
# Relative distance from the target at which a source's solution is accepted.
CLOSE = 1e-7
_BINS = 4096
# Solutions of so many sources are sent to all tasks, of more they are joined.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int], percent: int) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``.

    The sources, by name with NULL last, have the given weights in turn and share ``percent`` % of all sizes.
    No target is above ``MOST`` times the source's size; what a source can't give is shared by the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")))
    rows = rows.withColumns({"most": MOST * F.col("source_size"), "level": MOST * F.col("source_size") / F.col("weight")})
    # Sources fill up in the order of their level; the share per weight follows from those that don't.
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * percent / 100
    rest = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    rows = rows.withColumn("share", (total - F.coalesce(F.sum("most").over(before), F.lit(0))) / rest)
    share = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(everything)["share"]
    filled = F.least(F.col("most").cast("double"), F.coalesce(share * F.col("weight"), F.col("most").cast("double")))
    return rows.withColumn("target", filled).select("source", "source_size", "target")


def _rate(size: str = "size") -> F.Column:
    """Weight of a document: tilted by its size in units of the source's mean size."""
    return F.when(F.col("full"), F.lit(float(MOST))).otherwise(
        F.exp(F.least(F.lit(math.log(MOST)), F.col("tilt") * F.col(size) / F.col("unit"))))


def _tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """Solve the dual of every source: add ``tilt``, ``unit`` and ``full`` to the targets."""
    units = counts.filter("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("unit"))
    state = materialize(
        targets.join(units.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        .withColumns({
            "unit": F.coalesce("unit", F.lit(1.0)), "tilt": F.lit(0.0), "low": F.lit(None).cast("double"), "high": F.lit(None).cast("double"),
            "full": F.col("target") >= MOST * F.col("source_size") * (1 - 1e-12), "off": F.lit(1.0),
        })
    )
    for _ in range(STEPS):
        side = state.filter("not full").select(F.col("source").alias("of"), "tilt", "unit", "full")
        joined = counts.join(side, F.col("source").eqNullSafe(F.col("of")))
        mass = F.col("size") * F.col("n") * _rate()
        free = F.col("tilt") * F.col("size") / F.col("unit") < math.log(MOST)
        sums = joined.groupBy("of").agg(
            F.sum(mass).alias("taken"), F.sum(F.when(free, mass * F.col("size") / F.col("unit"))).alias("slope"))
        new = state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
        # Newton's step on the logarithm, kept between the bounds known so far.
        above = F.col("taken") > F.col("target")
        new = new.withColumns({
            "high": F.when(above, F.col("tilt")).otherwise(F.col("high")), "low": F.when(above, F.col("low")).otherwise(F.col("tilt")),
            "off": F.coalesce(F.abs(F.col("taken") / F.col("target") - 1), F.lit(0.0)),
            "next": F.col("tilt") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope"),
        })
        outside = F.col("next").isNull() | F.isnan("next") | (F.col("next") <= F.col("low")) | (F.col("next") >= F.col("high"))
        halved = F.coalesce((F.col("low") + F.col("high")) / 2, 2 * F.col("tilt") + F.when(above, F.lit(-1.0)).otherwise(1.0))
        tilt = F.when(F.col("off") <= CLOSE, F.col("tilt")).when(F.coalesce(outside, F.lit(False)), halved).otherwise(F.col("next"))
        state = materialize(new.select("source", "source_size", "target", "unit", tilt.alias("tilt"), "low", "high", "full", "off"))
        if (state.filter("not full").agg(F.max("off")).first()[0] or 0) <= CLOSE:
            break
    # Sums of floating-point numbers depend on their order; the last digits must not decide about a copy.
    return state.select("source", "source_size", "target", F.round("unit", 6).alias("unit"), F.round("tilt", 9).alias("tilt"), "full")


def mix_sources(
    df: DataFrame, id_column: str, text: str, source: str, weights: Sequence[int] = (3, 1, 2), percent: int = 150, seed: int = 0
) -> DataFrame:
    """``row`` (a struct of all columns of ``df``), ``size``, ``source_size``, ``target`` and ``copies`` per row.

    ``size`` is the number of words of the text (NULL: 0), and ``copies`` says how often the
    mix takes the document, at most twice.  Sources without a word have the target 0.  The same rows and ``seed`` give
    the same mix.  Rows may repeat and are then taken equally often.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), F.xxhash64(text)), F.lit(1 << 40)) / float(1 << 40)
    rows = df.select(F.struct("*").alias("row"), F.col(source).alias("source"), size.alias("size"), chance.alias("chance"))
    small = materialize(rows.select("source", "size", "chance"))
    counts = materialize(small.groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = source_targets(
        counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, percent)
    solved = _tilts(counts, targets)

    def weighted(table: DataFrame, sources: DataFrame) -> DataFrame:
        side = sources.withColumnRenamed("source", "of")
        joined = table.join(side, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("rate", _rate())
        whole = F.floor("rate")
        bin_of = F.when(whole < MOST, F.floor(_BINS * (F.col("rate") - whole - F.col("chance"))))
        return joined.withColumns({"whole": whole, "bin": bin_of})

    # Copies beyond the whole part go to the documents of the highest bins, down to the one nearest to the target.
    bins = weighted(small, solved).groupBy("source", "bin").agg(
        F.sum(F.col("size") * F.col("whole")).alias("sure"), F.sum("size").alias("more"), F.first("target").alias("target"))
    group = Window.partitionBy("source")
    taken = F.sum("sure").over(group) + F.sum(F.when(F.col("bin").isNotNull(), F.col("more")).otherwise(0)).over(
        group.orderBy(F.col("bin").desc_nulls_first()))
    best = bins.withColumn("off", F.abs(taken - F.col("target"))).withColumn("none", F.abs(F.sum("sure").over(group) - F.col("target")))
    cut = best.groupBy("source").agg(F.min(F.struct("off", -F.coalesce("bin", F.lit(_BINS + 1))))["col2"].alias("cut"), F.min("off").alias("off"), F.min("none").alias("none"))
    limits = materialize(solved.join(cut.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        *solved.columns, F.when(F.col("none") <= F.col("off"), F.lit(_BINS + 1)).otherwise(-F.col("cut")).alias("limit")))
    copies = F.col("whole") + F.coalesce((F.col("bin") >= F.col("limit")).cast("int"), F.lit(0))
    return weighted(rows, F.broadcast(limits) if limits.count() <= BROADCAST_SOURCES else limits).select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies"))
