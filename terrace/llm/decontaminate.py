"""Find benchmark passages inside documents (test-set decontamination).

Method: a prefix-filtered set join.  Every item is cut into windows of
consecutive words.  A document contains a window only if it contains all of
its words, so one of them is enough to look for: the *rarest* in the whole
corpus, which few documents have.  Spark joins the documents' words with
these, the word's place in the window fixes where the window would start in
the text, windows that would begin before the text or end after it are out,
and the rest are compared word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm import tokens
from terrace.session import materialize

# Benchmark windows are sent to all tasks in blocks of at most so many (about 25 MB each).
BLOCK_WINDOWS = 100_000


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item, window`` (word hashes): each distinct run of ``window`` words, or the whole of a shorter item."""
    words = tokens.add_hashes(
        items.select(F.col(item_id).alias("item"), F.col(text).alias("text")), "text", "words", tokens.ALPHANUMERIC
    ).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.slice("words", F.col("start"), window).alias("window")
    ).distinct()


def _blocks(table: DataFrame, column: str, rows: int) -> list[DataFrame]:
    """``table`` in parts of about ``BLOCK_WINDOWS`` rows, each marked for broadcast."""
    parts = -(-rows // BLOCK_WINDOWS)
    return [F.broadcast(table.filter(F.pmod(F.xxhash64(column), F.lit(parts)) == k)) for k in range(parts)]


def benchmark_hits(
    documents: DataFrame, id_column: str, text: str, items: DataFrame, item_id: str, item_text: str, window: int = 13
) -> DataFrame:
    """``id, text_key, n_words, n_hit, items`` for every row of ``documents``.

    ``n_hit`` counts the document's words inside any occurrence of a
    ``window``-word run of an item (of the whole item, if it is shorter);
    ``items`` lists the ids of the items with such a run, sorted as strings.
    Words are runs of letters and digits, lower-cased ``A``-``Z``.  Texts that
    are NULL or have no word have and match nothing; items without a word are
    ignored; rows and items may repeat, and an item with a NULL id counts as hit but
    is not listed.  ``text_key`` is ``xxhash64`` of the text.
    """
    docs = tokens.keyed(documents, id_column, text)
    windows = materialize(item_windows(items, item_id, item_text, window))
    found = tokens.word_counts(docs, tokens.ALPHANUMERIC)
    n = windows.count()
    words = tokens.add_hashes(docs, "text", "words", tokens.ALPHANUMERIC)
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct())
    common = reduce(DataFrame.unionByName, [
        words.select(F.explode("words").alias("word")).join(part, "word").groupBy("word").agg(F.count("*").alias("n"))
        for part in _blocks(vocabulary, "word", max(1, vocabulary.count()))
    ])
    # The window's rarest word; words that no document has come first, and their windows find nothing.
    rank = Window.partitionBy("key").orderBy(F.coalesce("n", F.lit(0)), "word", "place")
    keyed = windows.withColumn("key", F.xxhash64("item", "window"))
    rarest = materialize(
        keyed.select("key", "item", "window", F.posexplode("window").alias("place", "word"))
        .join(common, "word", "left").withColumn("rank", F.row_number().over(rank)).filter("rank = 1 and n is not null")
        .select("word", "place", "item", "window")
    )
    hits = reduce(DataFrame.unionByName, [
        words.select("id", "text_key", "words", F.posexplode("words").alias("at", "word"))
        .join(part, "word")
        .withColumn("start", F.col("at") - F.col("place") + 1)
        .filter((F.col("start") >= 1) & (F.col("start") + F.size("window") <= F.size("words") + 1))
        .filter(F.slice("words", F.col("start"), F.size("window")) == F.col("window"))
        .select("id", "text_key", "start", F.size("window").alias("length"), "item")
        for part in _blocks(rarest, "window", max(1, n))
    ])
    spans = F.collect_set(F.struct("start", F.col("length").alias("length")))
    per_document = hits.groupBy("id", "text_key").agg(
        spans.alias("spans"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")
    )
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))))
    per_document = per_document.select(
        F.col("id").alias("hit_id"), F.col("text_key").alias("hit_key"), covered.cast("long").alias("n_hit"), "items"
    )
    return found.join(
        per_document, found["id"].eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left"
    ).select(
        "id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated(percent: int = 5) -> F.Column:
    """True for rows of :func:`benchmark_hits` with at least ``percent`` % of their words in benchmark passages."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
