"""Remove lines that repeat across the corpus, exactly or with small differences.

Method: shared runs of three words.

1. Lines are normalised: case, digits and ASCII punctuation don't count.  Equal
   lines are one node from here on.
2. Lines that agree in 80 % of their words by edit distance have a run of three words in common at least (five
   words: of two).  Each line is listed under the runs with the smallest hashes, at most ``KEYS`` of them.  Lines of up to ten words are
   listed under all their runs, so none is missed; of longer ones with a fifth of their words
   changed, about one pair in thirty has no listed run in common.
3. Lines under a common run are compared by edit distance, as few of them as it takes to connect them.
   Each edited word changes two bits at most of a bitmap of the words' parities, which rules out most other pairs
   before their words are read.
4. Of each connected group of linked lines only the first occurrence stays.

Everything is DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.groups import linked_groups, meeting
from terrace.llm.store import discard, stored

# Runs of words under which a line is listed.
KEYS = 8
# Longer lines are compared in pieces of so many words first, as the work for an edit distance grows with the square.
PIECE = 1000
# The bitmap of two numbers is full in long lines, where it no longer rules out pairs; lines of more than LONG words have one of WIDE numbers too.
LONG, WIDE = 48, 4


def _lines(docs: DataFrame) -> DataFrame:
    """``id, text_key, at, line, words``: key and words, as hashes, of every normalised line; both are NULL for lines without a word."""
    # One pass over the whole text is faster than one per line; line breaks stay.
    text = F.regexp_replace(F.lower("text"), r"[^\na-z\x{80}-\x{10FFFF}]+", " ")
    lines = docs.select("id", "text_key", F.posexplode(F.split(text, "\n")).alias("at", "text"))
    lines = lines.withColumn("text", F.nullif(F.trim("text"), F.lit("")))
    return lines.select("id", "text_key", "at", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("line"),
                        F.transform(F.split("text", " "), lambda word: F.hash(word)).alias("words"))


def _keys(words: Column) -> Column:
    """The smallest hashes of a line's runs of three words, and in lines of up to five words of two."""
    n = F.size(words)
    threes = F.transform(F.slice(words, F.lit(1), F.greatest(n - 2, F.lit(0))), lambda x, i: F.hash(x, F.get(words, i + 1), F.get(words, i + 2)))
    twos = F.transform(F.slice(words, F.lit(1), F.greatest(n - 1, F.lit(0))), lambda x, i: F.hash(x, F.get(words, i + 1)))
    runs = F.when(n > 5, threes).otherwise(F.concat(threes, twos))
    return F.slice(F.sort_array(F.array_distinct(runs)), F.lit(1), F.lit(KEYS))


def _possible(a: Column, b: Column, percent: int) -> Column:
    """False where the numbers of words or the bitmaps rule out that two lines are similar."""
    apart = F.bit_count(a["p0"].bitwiseXOR(b["p0"])) + F.bit_count(a["p1"].bitwiseXOR(b["p1"]))
    # NULL where one line is too short to have the wide bitmap.
    wide = reduce(add, [F.bit_count(F.get(a["wide"], F.lit(i)).bitwiseXOR(F.get(b["wide"], F.lit(i)))) for i in range(WIDE)])
    edits = (100 - percent) * F.greatest(a["n_words"], b["n_words"])
    near = (100 * F.abs(a["n_words"] - b["n_words"]) <= edits) & (100 * apart <= 2 * edits)
    return near & F.coalesce(100 * wide <= 2 * edits, F.lit(True))


def _coded(nodes: DataFrame) -> DataFrame:
    """``node, words, sign``: one character per word, so that the edit distance of two codes counts words; number of words and bitmap."""
    letters = F.transform("codes", lambda code: F.lpad(F.hex(code + 1), 4, "0"))

    def parities(part: int, parts: int) -> Column:
        """Of the words whose code belongs to this part, a bit for each of 64 remainders that occurs an odd number of times."""
        return F.expr(f"aggregate(codes, 0L, (x, w) -> if((w & {64 * (parts - 1)}) = {64 * part}, x ^ shiftleft(1L, w & 63), x))")

    coded = nodes.withColumn("wide", F.when(F.col("n_words") > LONG, F.array(*(parities(part, WIDE) for part in range(WIDE)))))
    # The short bitmap is the wide one folded.
    folded = [reduce(Column.bitwiseXOR, [F.get("wide", F.lit(i)) for i in range(part, WIDE, 2)]) for part in range(2)]
    bits = [F.when(F.col("wide").isNull(), parities(part, 2)).otherwise(folded[part]).alias(f"p{part}") for part in range(2)]
    return stored(coded.select(
        F.col("line").alias("node"), F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE").alias("words"),
        F.struct("n_words", *bits, "wide").alias("sign")))


def _edits(a: Column, b: Column, allowed: Column) -> Column:
    """The edit distance of two lines' words if it is ``allowed``, else -1.

    Lines of more than ``PIECE`` words are compared piece by piece first.  That never finds too few edits, so lines with few enough are
    similar.  It finds too many where words were added or left out, so the other lines are compared whole, unless more
    runs of three words are missing in the other line than the allowed edits can break, three each.
    """
    pieces = F.sequence(F.lit(0), F.floor((F.greatest(F.length(a), F.length(b)) - 1) / PIECE))

    def piece(line: Column, i: Column) -> Column:
        return F.substr(line, (i * PIECE + 1).cast("int"), F.lit(PIECE))

    def runs(line: Column) -> Column:
        words = F.split(line, "")
        second, third = (F.slice(words, F.lit(i), F.length(line)) for i in (2, 3))
        return F.zip_with(F.zip_with(words, second, lambda x, y: F.concat(x, y)), third, lambda x, y: F.concat(x, y))

    def missing(line: Column, other: Column) -> Column:
        return F.size(F.array_except(runs(line), runs(other)))

    whole = F.call_function("levenshtein", a, b, allowed)
    total = F.aggregate(pieces, F.lit(0), lambda edits, i: edits + F.levenshtein(piece(a, i), piece(b, i)))
    return (
        F.when(F.greatest(F.length(a), F.length(b)) <= PIECE, whole)
        .when(total <= allowed, total)
        .when(F.greatest(missing(a, b), missing(b, a)) > 3 * allowed, -1)
        .otherwise(whole)
    )


def _similar(coded: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs of lines with enough edit similarity."""
    one, two = (coded.select(F.col("node").alias(k), F.col("sign").alias(f"sign_{k}")) for k in "ab")
    near = stored(pairs.join(one, "a").join(two, "b").filter(_possible(F.col("sign_a"), F.col("sign_b"), percent)).select("a", "b"))
    one, two = (coded.select(F.col("node").alias(k), F.col("words").alias(f"words_{k}")) for k in "ab")
    longer = F.greatest(F.length("words_a"), F.length("words_b"))
    allowed = F.floor(longer * (100 - percent) / 100).cast("int")
    return near.join(one, "a").join(two, "b").filter(_edits(F.col("words_a"), F.col("words_b"), allowed) >= 0).select("a", "b")


def repeated_lines(df: DataFrame, id_column: str, text: str, percent: int = 80) -> DataFrame:
    """``id, text_key, gone``: for rows with a line to remove, an array with true for each such line.

    Of linked lines, the one in the row with the smallest id (then text key, then place) stays.
    """
    docs = df.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    # A word's code is one of 53,000, the number of characters that UTF-16 has in one piece.
    codes = F.transform("words", lambda word: F.pmod(word, F.lit(53_000)))
    lines = stored(_lines(docs).select("id", "text_key", "at", "line", F.size("words").alias("n_words"), _keys(F.col("words")).alias("keys"), codes.alias("codes")))
    place = F.struct("id", "text_key", "at")
    nodes = stored(lines.filter("line is not null").groupBy("line").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), *(F.any_value(c).alias(c) for c in ("n_words", "keys"))))
    # Lines that agree in enough words have numbers of words in the same band or in neighbouring ones.
    band = F.floor(F.log(F.col("n_words").cast("double")) / (max(math.log(100 / percent), 0.01) + 1e-9)).cast("int")
    # In shorter lines, no word may be edited.
    longer = -(-100 // max(1, 100 - percent))
    shared = meeting(nodes.filter(100 * F.col("n_words") >= longer * percent).select(
        F.col("line").alias("node"), band.alias("band"), F.explode("keys").alias("tile")))
    met = lines.join(shared.select(F.col("node").alias("line")), "line", "left_semi")
    coded = _coded(met.groupBy("line").agg(*(F.any_value(c).alias(c) for c in ("n_words", "codes"))))
    # The rest needs the lines' places only.
    places = stored(lines.select("id", "text_key", "at", "line"))
    discard(lines)
    groups = linked_groups(
        shared, coded.select("node", "sign"), lambda found: _similar(coded, found, percent), lambda a, b: _possible(a, b, percent))
    grouped = nodes.select("line", "first", "n").join(groups.withColumnRenamed("node", "line"), "line", "left")
    grouped = stored(grouped.withColumn("group", F.coalesce("group", "line")))
    discard(nodes, shared, coded)
    stays = grouped.groupBy("group").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).filter("all > 1")
    stays = grouped.select("line", "group").join(stays, "group").select("line", "stays")
    marked = places.join(stays, "line", "left").withColumn(
        "gone", F.coalesce(~place.eqNullSafe(F.col("stays")), F.lit(False)) & F.col("stays").isNotNull())
    return marked.groupBy("id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "gone")))["gone"].alias("gone"), F.bool_or("gone").alias("any")
    ).filter("any").drop("any")


def remove_repeated_lines(df: DataFrame, id_column: str, text: str, percent: int = 80) -> DataFrame:
    """``row`` (a struct of all columns of ``df``), ``n_lines``, ``n_removed`` and ``kept_text`` per row.

    Two lines are linked when their normalised forms are equal, or agree in ``percent`` % of
    their words by edit distance.
    One line of each connected group stays in the whole corpus.  Lines without a letter always stay.
    A NULL text has no lines and stays NULL.  Rows that are equal in id and text count as one and keep the same lines.
    """
    gone = repeated_lines(df, id_column, text, percent).withColumnsRenamed({"id": "of_id", "text_key": "of_key"})
    rows = df.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    rows = rows.join(gone, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_key") == F.col("of_key")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.get("gone", i)), "\n")
    return rows.select(
        "row", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
        F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size(F.filter("gone", lambda g: g))).alias("n_removed"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("kept_text"),
    )
