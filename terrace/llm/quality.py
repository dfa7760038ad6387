"""Keep or reject documents by fixed rules and by how unusual their statistics are.

Method: robust multivariate outliers.  Counts of words, symbols and
repetitions are turned into five measures per text.  For each language and source, the
centre and covariance of the three quarters of texts that lie closest together are
estimated (minimum covariance determinant), so outliers don't distort
them.  Texts far from the centre by Mahalanobis distance are rejected.  Small sources are
judged by the estimate of their language, and small languages by that of all texts.

Everything is DataFrame expressions.  Only measures are shuffled, and
each round of the estimate adds up sums per group in the tasks first, so a source
with most of the texts costs no task more than others.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrace.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MEASURES = ("length", "word_length", "symbols", "line_repeats", "word_repeats")
# Share of a group's texts that its centre and covariance are taken from, and rounds to find them.
CORE = 0.75
ROUNDS = 4
# Texts of smaller groups are judged by the estimate of the next wider group, in the end by that of all texts.
LEAST_GROUP = 50
# Least variance of each measure: differences below it are no reason to reject a text.
LEAST_VARIANCE = 0.25
# Squared distance beyond which a text is rejected; normal data exceed it once in a million.
LARGEST_DISTANCE = 37.0
_BINS_PER_UNIT = 50
# The core of a normal distribution in five dimensions varies less than the whole, by this factor.
SPREAD_OF_CORE = 1.41
# Estimates of so many groups are sent to all tasks, of more they are joined.
BROADCAST_GROUPS = 50_000


def text_statistics(df: DataFrame, id_column: str, text: str, *keep: str) -> DataFrame:
    """``id``, the columns ``keep``, and counts of words, characters, symbols, lines and repetitions per row.

    ``n_repeat_words`` counts the words in runs of three that stand in the text more than once.
    """
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(WORD))
    rows = df.select(
        F.col(id_column).alias("id"), *keep, words.alias("words"), lines.alias("lines"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    rows = rows.select(
        "id", *keep, "n_symbols", F.size("words").cast("long").alias("n_words"), F.size("lines").cast("long").alias("n_lines"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    threes = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get("hashes", i + 1), F.get("hashes", i + 2)).alias("h"), i.alias("i")),
    )
    rows = rows.withColumn("threes", F.sort_array(threes))
    repeated = F.filter(
        "threes", lambda t, i: (F.get("threes", i - 1)["h"] == t["h"]) | (F.get("threes", i + 1)["h"] == t["h"])
    )
    rows = rows.withColumn("places", F.sort_array(F.transform(repeated, lambda t: t["i"])))
    covered = F.transform("places", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("places", i + 1) - p, F.lit(3))))
    return rows.withColumn(
        "n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)
    ).drop("hashes", "threes", "places", "words", "lines")


def _measures() -> list[Column]:
    """Statistics on scales on which good texts differ by about one.

    One symbol in forty characters and a quarter of repeated lines or words are one unit each.
    """
    def share(part: str, whole: str, unit: float) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1)) / unit

    return [
        F.log1p("n_words"),
        4 * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / F.greatest(F.col("n_words"), F.lit(1))),
        share("n_symbols", "word_chars", 0.025), share("n_dup_lines", "n_lines", 0.25), share("n_repeat_words", "n_words", 0.25),
    ]


def _distance() -> Column:
    """Squared Mahalanobis distance of the measures, by forward substitution in the covariance's Cholesky factor."""
    z: list[Column] = []
    for i in range(len(MEASURES)):
        rest = reduce(lambda total, j: total - F.col("factor")[i][j] * z[j], range(i), F.col(MEASURES[i]) - F.col("mean")[i])
        z.append(rest / F.col("factor")[i][i])
    return reduce(add, [x * x for x in z])


def _with_estimate(rows: DataFrame, estimate: DataFrame, groups: list[str]) -> DataFrame:
    """Add a group's estimate to its rows; NULL is a group like others."""
    side = estimate.withColumnsRenamed({g: f"of_{g}" for g in groups})
    if side.count() <= BROADCAST_GROUPS:
        side = F.broadcast(side)
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups], F.lit(True))
    return rows.join(side, same, "left").drop(*(f"of_{g}" for g in groups))


def _moments(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Mean and factored covariance of the measures per group, with the least variance added."""
    size = range(len(MEASURES))
    sums = rows.groupBy(*groups).agg(
        *(F.avg(m).alias(f"m{i}") for i, m in enumerate(MEASURES)),
        *(F.covar_pop(MEASURES[i], MEASURES[j]).alias(f"c{i}{j}") for i in size for j in range(i + 1)),
    )
    covariance = [[SPREAD_OF_CORE * F.col(f"c{i}{j}") + (LEAST_VARIANCE if i == j else 0.0) for j in range(i + 1)] for i in size]
    # The factor refers to earlier entries many times, so it is built a row at a time.
    for i in size:
        for j in range(i + 1):
            rest = reduce(lambda total, k: total - F.col(f"l{i}{k}") * F.col(f"l{j}{k}"), range(j), covariance[i][j])
            sums = sums.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    factor = F.array(*(F.array(*(F.col(f"l{i}{j}") if j <= i else F.lit(0.0) for j in size)) for i in size))
    return materialize(sums.select(*groups, F.array(*(f"m{i}" for i in size)).alias("mean"), factor.alias("factor")))


def _estimates(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Robust mean and factored covariance per group of ``LEAST_GROUP`` rows or more; without ``groups``, of all rows."""
    size = range(len(MEASURES))
    quartiles = rows.groupBy(*groups).agg(
        F.count("*").alias("n"), *(F.percentile_approx(m, [0.25, 0.5, 0.75], 10_000).alias(m) for m in MEASURES)
    ).filter(F.col("n") >= (LEAST_GROUP if groups else 1))
    # A normal distribution's quartiles are 1.35 standard deviations apart.
    spread = [F.sqrt(((F.col(m)[2] - F.col(m)[0]) / 1.349) ** 2 + LEAST_VARIANCE) for m in MEASURES]
    estimate = materialize(quartiles.select(
        *groups, F.array(*(F.col(m)[1] for m in MEASURES)).alias("mean"),
        F.array(*(F.array(*(spread[i] if i == j else F.lit(0.0) for j in size)) for i in size)).alias("factor"),
    ))
    for _ in range(ROUNDS):
        # The core's limit is found in steps of 1/50 of the distance's logarithm: few counts per group, however large it is.
        judged = _with_estimate(rows, estimate, groups).filter("mean is not null").withColumn(
            "step", F.floor(_BINS_PER_UNIT * F.log1p(_distance()))).drop("mean", "factor")
        steps = judged.groupBy(*groups, "step").agg(F.count("*").alias("n"))
        group = Window.partitionBy(*groups)
        limits = steps.withColumn("up_to", F.sum("n").over(group.orderBy("step"))).withColumn("all", F.sum("n").over(group)) \
            .filter(F.col("up_to") >= CORE * F.col("all")).groupBy(*groups).agg(F.min("step").alias("limit"))
        estimate = _moments(_with_estimate(judged, limits, groups).filter("step <= limit"), groups)
    return estimate


def outlier_distances(rows: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with ``distance``, the squared robust distance from the centre of the row's group.

    ``rows`` has a column per measure.  ``groups`` go from wide to narrow: in groups of fewer than ``LEAST_GROUP``
    rows, the last column is left out until the group is large enough or holds all rows.
    """
    judged = rows.withColumn("distance", F.lit(None).cast("double"))
    for level in range(len(groups), -1, -1):
        own = groups[:level]
        judged = _with_estimate(judged, _estimates(rows, own), own).withColumn("distance", F.coalesce("distance", _distance())).drop("mean", "factor")
        if own and rows.groupBy(*own).count().filter(F.col("count") < LEAST_GROUP).isEmpty():
            break
    return judged


def judge_quality(
    df: DataFrame, id_column: str, text: str, groups: tuple[str, ...] = ("lang", "source"), least_words: int = 50, repeated: int = 50
) -> DataFrame:
    """``id, text_key``, the statistics of :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept`` per row.

    ``base_failed`` is true for fewer than ``least_words`` words or more than
    ``repeated`` % of them in repeated runs.  Other texts are kept unless they are outliers in their
    group, or in a wider one where it is small.  NULL and empty texts fail; rows may repeat; NULL is a group of its own.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    source = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"),
                       *(F.col(g).alias(n) for g, n in zip(groups, names, strict=True)))
    rows = text_statistics(source, "id", "text", "text_key", *names)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeated * F.col("n_words"))
    rows = materialize(rows.select("*", failed.alias("base_failed"), *(m.alias(n) for m, n in zip(_measures(), MEASURES, strict=True))))
    judged = outlier_distances(rows.filter("not base_failed"), names)
    rejected = rows.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LARGEST_DISTANCE)
    return judged.unionByName(rejected).withColumn("kept", kept).drop(*names, *MEASURES)
