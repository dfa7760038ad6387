"""Join of documents whose word n-gram sets overlap (Jaccard similarity).

Method: size-banded tiles with bitmap signatures.

1. Every text becomes a set of hashed n-grams, of which a row keeps only the size, a
   fingerprint, a 2,048-bit bitmap and the *prefix*: its first elements in a fixed order.
   Two sets that are similar enough share a prefix element.  N-grams
   that many documents contain come last in that order, so that shared
   passages do not bring unrelated documents together.
2. Equal sets are one node from here on, however many documents have them.
3. A tile holds the nodes of one band of sizes that have a prefix element in common.
   Only nodes of one tile are compared, and in a tile of near copies only as many
   pairs as it takes to connect them (:func:`terrace.llm.groups.linked_groups`).
4. For each pair, differing bits of the bitmaps bound the overlap from above; only the
   pairs within that bound have their full sets intersected.

The order of n-grams changes the work, not the result.  Nodes are 64-bit fingerprints
of the whole set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm import tokens
from terrace.llm.groups import linked_groups, meeting
from terrace.llm.store import discard, stored

BITMAP_WORDS = 32
# Sets of more elements than LARGE_SET fill that bitmap; they have one of LARGE_WORDS parts as well.
LARGE_SET, LARGE_WORDS = 2000, 512
# Parts of the shorter bitmap, and the largest sets for which it rules out pairs well enough.
SIGN_WORDS, SMALL_SET = 8, 400
# An n-gram is common when it stands in more than one in so many documents.  At most
# COMMON_SHARE times the mean set size can be, which bounds what tasks are sent.
COMMON_SHARE = 1000
# Ids of documents to compare in full are sent to all tasks up to this number, joined beyond.
BROADCAST_IDS = 1_000_000
_COUNTED = 4_000_000


def _sets(column: pa.Array, gram: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text; a shorter text is one n-gram, an empty one none."""
    for hashes, offsets in tokens.hashed_words(column, tokens.SPACED):
        values, bounds = tokens.grams(hashes, offsets, gram)
        for a, b, start, end in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:], strict=True):
            if b > a:
                own = np.sort(values[a:b])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif end > start:
                yield tokens.grams(hashes[start:end], np.array([0, end - start]), end - start)[0]
            else:
                yield hashes[:0]


def _common_grams(df: DataFrame, text: str, gram: int) -> np.ndarray:
    """Hashes of the n-grams in more than one of ``COMMON_SHARE`` documents, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(parts: list[np.ndarray], docs: int) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate([*parts, np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= max(3, docs // (2 * COMMON_SHARE))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(values[often].view(np.int64), 0)), pa.array(np.append(n[often], 0)),
                 pa.array(np.append(np.zeros(often.sum(), np.int64), docs))], names=["gram", "n", "docs"])

        parts, held, docs = [], 0, 0
        for batch in batches:
            for hashes, offsets in tokens.hashed_words(batch.column(0), tokens.SPACED):
                parts.append(tokens.grams(hashes, offsets, gram)[0])
                held, docs = held + len(parts[-1]), docs + len(offsets) - 1
                if held > _COUNTED:
                    yield counted(parts, docs)
                    parts, held, docs = [], 0, 0
        yield counted(parts, docs)

    counts = (
        df.select(text).mapInArrow(count, "gram long, n long, docs long")
        .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    counts = stored(counts)
    docs = counts.agg(F.sum("docs")).first()[0] or 0
    often = counts.filter((F.col("n") > max(2, docs / COMMON_SHARE))).select("gram").toPandas()["gram"]
    return np.sort(often.to_numpy(np.int64).view(np.uint64))


def _parities(own: np.ndarray, words: int) -> np.ndarray:
    """A bitmap in which a bit is set for an odd number of elements, so that it takes more of them to fill it."""
    places = (own & np.uint64(64 * words - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=64 * words) & 1).astype(np.uint8)).view(np.int64)


def _signatures(df: DataFrame, id_column: str, text: str, gram: int, percent: int, common: np.ndarray) -> DataFrame:
    """``id, text_key, n, node, bits, prefix`` per row."""
    sent = df.sparkSession.sparkContext.broadcast(common)
    rows = df.select(F.col(id_column).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = sent.value
        for batch in batches:
            sizes, nodes, bits, large, prefixes = [], [], [], [], []
            for own in _sets(batch.column(1), gram):
                n = len(own)
                sizes.append(n)
                nodes.append(int(tokens.mix(tokens.mix(own).sum(keepdims=True) + np.uint64(n))[0].view(np.int64)) if n else None)
                bits.append(_parities(own, BITMAP_WORDS))
                large.append(_parities(own, LARGE_WORDS) if n > LARGE_SET else None)
                length = n - -(-percent * n // 100) + 1 if n else 0
                if len(often) and n:
                    at = np.minimum(np.searchsorted(often, own), len(often) - 1)
                    late = often[at] == own
                    own = np.concatenate([own[~late][:length], own[late][:length]])
                prefixes.append(own[:length])
            lengths = np.array([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 tokens.as_lists(np.concatenate([*bits, np.zeros(0, np.int64)]), np.arange(len(bits) + 1) * BITMAP_WORDS),
                 pa.array(large, pa.list_(pa.int64())),
                 tokens.as_lists(np.concatenate([*prefixes, np.zeros(0, np.uint64)]), np.cumsum(lengths))],
                names=["id", "text_key", "n", "node", "bits", "large", "prefix"])

    return rows.mapInArrow(
        run, f"id {kind}, text_key long, n long, node long, bits array<long>, large array<long>, prefix array<long>"
    )


def _apart(a: Column, b: Column, parts: int) -> Column:
    """Bits in which two bitmaps, arrays of ``parts`` numbers, differ."""
    return reduce(add, [F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(parts)])


def _most_apart(a: Column, b: Column, percent: int) -> Column:
    """How many elements two similar sets differ in at most.  Half of the others are common ones."""
    both = a["n"] + b["n"]
    return both - F.floor(2 * percent * both / (100 + percent))


def _sizes_near(a: Column, b: Column, percent: int) -> Column:
    """False where the sizes of two sets rule out that they are similar."""
    return (100 * a["n"] >= percent * b["n"]) & (100 * b["n"] >= percent * a["n"])


def _near_enough(a: Column, b: Column, percent: int) -> Column:
    """False where the sizes or bitmaps of two sets rule out that they are similar."""
    most = _most_apart(a, b, percent)
    full = F.coalesce(_apart(a["bits"], b["bits"], BITMAP_WORDS) <= most, F.lit(True))
    return _sizes_near(a, b, percent) & (_apart(a["folded"], b["folded"], SIGN_WORDS) <= most) & full


def _sign() -> Column:
    """Size and bitmaps of a node.  One of fewer parts, with the parity of several bits in each, does for sets of up to ``SMALL_SET`` elements."""
    folded = [reduce(Column.bitwiseXOR, [F.get("bits", F.lit(j)) for j in range(i, BITMAP_WORDS, SIGN_WORDS)]) for i in range(SIGN_WORDS)]
    return F.struct("n", F.array(*folded).alias("folded"), F.when(F.col("n") > SMALL_SET, F.col("bits")).alias("bits"))


def _similar(df: DataFrame, text: str, gram: int, percent: int, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose sets are similar: first by bitmap, then by full intersection."""
    one, two = (nodes.select(F.col("node").alias(k), F.struct("n", "bits").alias(f"sign_{k}"), F.col("text_key").alias(f"text_{k}")) for k in "ab")
    a, b = F.col("sign_a"), F.col("sign_b")
    within = _sizes_near(a, b, percent) & (_apart(a["bits"], b["bits"], BITMAP_WORDS) <= _most_apart(a, b, percent))
    near = stored(pairs.join(one, "a").join(two, "b").filter(within).select(
        "a", "b", "text_a", "text_b", F.when(F.least(a["n"], b["n"]) > LARGE_SET, _most_apart(a, b, percent)).alias("most")))
    # Large bitmaps are read for the pairs that are left.  Where one set has none, the other is hardly larger than such a set.
    one, two = (nodes.filter("large is not null").select(F.col("node").alias(k), F.col("large").alias(f"large_{k}")) for k in "ab")
    differing = F.zip_with("large_a", "large_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    large = near.filter("most is not null").join(one, "a").join(two, "b").filter(
        F.aggregate(differing, F.lit(0), lambda total, n: total + n) <= F.col("most"))
    before, near = near, stored(near.filter("most is null").drop("most").unionByName(large.select("a", "b", "text_a", "text_b")))
    discard(before)
    wanted = near.select(F.col("text_a").alias("text_key")).unionByName(near.select(F.col("text_b").alias("text_key"))).distinct()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = df.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key")).join(wanted, "text_key", "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = list(_sets(batch.column(0), gram))
            lengths = np.cumsum([0, *map(len, own)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), tokens.as_lists(np.concatenate([*own, np.zeros(0, np.uint64)]), lengths)],
                names=["text_key", "grams"])

    # Rows of equal text give equal sets: one of them is enough.
    sets = texts.groupBy("text_key").agg(F.first("text").alias("text")).select("text", "text_key").mapInArrow(
        full, "text_key long, grams array<long>"
    )
    shared = F.size(F.array_intersect("grams_a", "grams_b"))
    total = F.size("grams_a") + F.size("grams_b") - shared
    return (
        near.join(sets.select(F.col("text_key").alias("text_a"), F.col("grams").alias("grams_a")), "text_a")
        .join(sets.select(F.col("text_key").alias("text_b"), F.col("grams").alias("grams_b")), "text_b")
        .filter(100 * shared >= percent * total)
        .select("a", "b")
    )


def near_copy_groups(df: DataFrame, id_column: str, text: str, gram: int = 5, percent: int = 80) -> DataFrame:
    """``id, text_key, root, n_shingles, group`` for every row of ``df``.

    Two texts are linked when ``100 * |intersection| >= percent * |union|``
    of their sets of ``gram`` consecutive words (lower-cased ``A``-``Z``, cut at white
    space); a text of fewer words is a single n-gram.  ``group`` is the
    smallest id that can be reached by links, own id included.  Texts that are NULL or hold no word
    are linked with nothing.  Rows may repeat, and ids may be NULL or repeat: each row is a
    document, and a group whose ids are all NULL has the group NULL.
    ``text_key`` is ``xxhash64`` of the text, to tell apart rows with the same id, and ``root``
    numbers the groups even where ids repeat.
    """
    signed = stored(_signatures(df, id_column, text, gram, percent, _common_grams(df, text, gram)))
    nodes = stored(
        signed.filter("n > 0").groupBy("node").agg(F.min(F.struct("text_key", "n", "bits", "large", "prefix")).alias("s")).select("node", "s.*")
    )
    # The rest needs the documents' nodes only.
    places = stored(signed.select("id", "text_key", F.col("n").alias("n_shingles"), "node"))
    discard(signed)
    prefixes = nodes.select("node", "n", F.explode("prefix").alias("gram")).repartition("gram")  # once, for both the counts and the join
    # Similar sets differ in size by less than one band, so they meet in the larger one's band or the next.
    width = max(math.log(100 / percent), 0.01) + 1e-9

    def band(n: str) -> Column:
        return F.floor(F.log(F.col(n).cast("double")) / width).cast("int")

    shared = prefixes.groupBy("gram").agg(
        F.min("node").alias("first"), F.max("node").alias("last"), F.min("n").alias("least"), F.max("n").alias("most")
    ).filter("first <> last").select("gram", (band("most") - band("least") < 2).alias("close"))
    # Sets in neighbouring bands need no tiles of their own.
    bands = F.when(F.col("close"), F.array(F.lit(-1))).otherwise(F.array(band("n"), band("n") + 1))
    tiles = prefixes.join(shared, "gram").select("node", F.explode(bands).alias("band"), "gram").select(
        "node", F.lit(0).alias("band"), F.xxhash64("gram", "band").alias("tile"))
    found = linked_groups(
        meeting(tiles), nodes.select("node", _sign().alias("sign")), lambda pairs: _similar(df, text, gram, percent, pairs, nodes),
        lambda a, b: _near_enough(a, b, percent))
    placed = places.join(found.withColumnRenamed("group", "root"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = placed.filter("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(
        "id", "text_key", "root", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("least")).alias("group")
    )


def one_per_group(df: DataFrame, id_column: str, text: str, gram: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` without near copies: of each group, the row with the smallest id stays.

    Texts without a word stay.  Of rows that are equal in id and text, one stays.
    """
    groups = stored(near_copy_groups(df, id_column, text, gram, percent).filter("n_shingles > 0"))
    rows = groups.groupBy("root", "id", "text_key").agg(F.count("*").alias("n"))
    first = rows.groupBy("root").agg(F.min(F.struct("id", "text_key")).alias("first"), F.count("*").alias("rows"))
    others = rows.join(first.filter("rows > 1"), "root").filter(~F.struct("id", "text_key").eqNullSafe(F.col("first")))
    kept = tokens.without_rows(df, id_column, text, others.select("id", "text_key"))
    repeated = stored(rows.filter("n > 1").select("id", "text_key"))
    if repeated.isEmpty():
        return kept
    single = tokens.without_rows(kept, id_column, text, repeated)
    return single.unionByName(tokens.only_rows(kept, id_column, text, repeated).dropDuplicates([id_column, text]))
