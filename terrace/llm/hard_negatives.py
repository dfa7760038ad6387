"""Find hard negatives: rows of another label that lie almost as near to an anchor as its positives.

Method: blocks along a Hilbert curve, with the smallest and largest value of each component per block.

1. Rows are written in the order of a Hilbert curve through the components that vary most, so that
   the rows of a block are alike.
2. The extremes of a block bound the inner product of any of its rows with an anchor, from below and
   above.  A block is read only if that range meets a window in which an anchor looks for rows.
3. Every eighth block is read first.  What it gives narrows the windows before the others are read.
4. Anchors are taken in groups of bounded size, neighbours on the curve together.

Results are exact: the bounds change the work only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.llm.store import stored
from terrace.session import checkpoint_root

# Components that the curve runs through, and bits of each.
AXES, BITS = 6, 10
# Rows of a block as a power of two; anchors of a group; products that a task holds at once.
BLOCK_BITS, GROUP, CELLS = 10, 16_384, 1 << 20
# Spark's row numbers have the partition above this bit.
_PART = 33
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def hilbert_place(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of points whose coordinates are ``bits``-bit numbers; one row per point."""
    x = cells.astype(np.int64).T.copy()
    # From the largest cube to the smallest, turn each cube's curve so that it joins its neighbours'.
    for bit in reversed(range(1, bits)):
        below = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for bit in range(1, bits):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` whole numbers per list; missing components are 0."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b``, in floating point as long as that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return a.astype(np.float64) @ b.T.astype(np.float64) if largest < 2**53 else a @ b.T


@dataclass(frozen=True)
class _Search:
    """Anchors, each with some windows of scores in which it looks for the best ``most`` rows, of its own label or of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int

    def meets(self, smallest: np.ndarray, largest: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Whether a row between two extremes can lie in a window of an anchor: an array of anchors by blocks."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most = _products(up, largest) + _products(down, smallest)
        least = _products(up, smallest) + _products(down, largest)
        return (most >= low.min(1)[:, None]) & (least <= self.high.max(1)[:, None])

    def best(self, found: list[np.ndarray]) -> np.ndarray:
        """Of rows ``(window, score, id)``, the first ``most`` of each window."""
        rows = np.concatenate(found, 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rows = rows[:, np.append(True, (np.diff(rows) != 0).any(0))[: rows.shape[1]]]
        first = np.flatnonzero(np.append(True, np.diff(rows[0]) != 0)[: rows.shape[1]])
        place = np.arange(rows.shape[1]) - np.repeat(first, np.diff(np.append(first, rows.shape[1])))
        return rows[:, place < self.most]

    def narrowed(self, low: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The windows' lower ends, raised to the last of ``most`` rows that are known."""
        windows, first, n = np.unique(rows[0], return_index=True, return_counts=True)
        full = n == self.most
        low = low.copy()
        low.flat[windows[full]] = np.maximum(low.flat[windows[full]], rows[1, (first + n - 1)[full]])
        return low

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``window, score, id`` of the best rows in a part of the blocks."""
        low, width, n_windows = self.low, self.vectors.shape[1], self.low.shape[1]
        best, new, waiting = np.zeros((3, 0), np.int64), [], 0
        for batch in batches:
            vectors, ids, labels = _matrix(batch.column("vector"), width), batch.column("id").to_numpy(), batch.column("label").to_numpy()
            for at in range(0, len(ids), 1 << BLOCK_BITS):
                block = slice(at, at + (1 << BLOCK_BITS))
                rows = vectors[block]
                asking = np.flatnonzero(self.meets(rows.min(0, keepdims=True), rows.max(0, keepdims=True), low))
                step = max(1, CELLS // len(rows))
                for some in (asking[i : i + step] for i in range(0, len(asking), step)):
                    scores = _products(self.vectors[some], rows)
                    fits = (scores >= low[some].min(1)[:, None]) & (scores <= self.high[some].max(1)[:, None])
                    fits &= ((self.labels[some, None] == labels[block]) == self.same) & (self.ids[some, None] != ids[block])
                    who, which = np.nonzero(fits)
                    score, who, which = scores[who, which].astype(np.int64), some[who], ids[block][which]
                    for i in range(n_windows):
                        inside = (score >= low[who, i]) & (score <= self.high[who, i])
                        new.append(np.stack([who[inside] * n_windows + i, score[inside], which[inside]]))
                        waiting += new[-1].shape[1]
                    if waiting > max(CELLS, best.shape[1]):
                        best, new, waiting = self.best([best, *new]), [], 0
                        low = self.narrowed(low, best)
        best = self.best([best, *new])
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best)), names=["window", "score", "id"])


def _blocks(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` in the order of the curve with their ``block``, and the extremes of every block."""
    spread = (
        rows.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
        .agg(F.variance("x").alias("v"), F.min("x").alias("least"), F.max("x").alias("most"))
        .orderBy(F.desc("v"), "axis").limit(AXES).collect())
    axes = [r["axis"] for r in spread]
    least, size = (np.array(x, np.float64) for x in ([r["least"] for r in spread], [r["most"] - r["least"] + 1 for r in spread]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_matrix(batch.column("vector"), width)[:, axes] - least) / size * (1 << BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_place(cells.clip(0, (1 << BITS) - 1), BITS))], names=[*batch.schema.names, "place"])

    schema = T.StructType([*rows.schema.fields, T.StructField("place", T.LongType())])
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.mapInArrow(place, schema).repartitionByRange(parts, "place", "id").sortWithinPartitions("place", "id")
    number = F.monotonically_increasing_id()
    path = f"{checkpoint_root(rows.sparkSession)}/blocks-{uuid.uuid4().hex}"
    numbered = ordered.withColumn("number", number).withColumn("part", F.shiftright("number", _PART).cast("int"))
    # One folder per stretch of the curve: stretches without a wanted block are not read at all.
    numbered.withColumn("block", F.shiftright("number", BLOCK_BITS)).write.partitionBy("part").parquet(path)
    blocks = rows.sparkSession.read.schema(T.StructType([
        *schema.fields, T.StructField("number", T.LongType()), T.StructField("block", T.LongType()), T.StructField("part", T.IntegerType())])).parquet(path)

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, block = _matrix(batch.column("vector"), width), batch.column("block").to_numpy()
            first = np.flatnonzero(np.append(True, np.diff(block) != 0))[: len(block)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part").take(pa.array(first)), pa.array(block[first]), *(pa.array(list(f.reduceat(vectors, first))) for f in (np.minimum, np.maximum))],
                names=["part", "block", "smallest", "largest"])

    kind = "part int, block long, smallest array<long>, largest array<long>"
    return blocks, stored(blocks.select("part", "block", "vector").mapInArrow(extremes, kind))


def _first_rows(found: DataFrame, most: int) -> DataFrame:
    """The first ``most`` rows of each window, numbered by ``rank``."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def _search(blocks: DataFrame, zones: DataFrame, search: _Search) -> DataFrame:
    """``window, score, id, rank`` of the best rows in every window of ``search``."""
    spark, width = blocks.sparkSession, search.vectors.shape[1]

    def scanned(wanted: Column, what: _Search) -> DataFrame:
        sent = spark.sparkContext.broadcast(what)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ends = (_matrix(batch.column(c), width) for c in ("smallest", "largest"))
                chosen = sent.value.meets(*ends, sent.value.low).any(0)
                yield batch.select(["part", "block"]).filter(pa.array(chosen))

        chosen = stored(zones.filter(wanted).mapInArrow(choose, "part int, block long").distinct())
        parts = [r["part"] for r in chosen.select("part").distinct().collect()]
        rows = blocks.filter(F.col("part").isin(parts)).join(chosen.select("block"), "block", "left_semi")
        return rows.select("id", "label", "vector").mapInArrow(lambda b: sent.value.scan(b), "window long, score long, id long")

    early = F.col("block") % 8 == 0
    first = stored(_first_rows(scanned(early, search), search.most))
    known = first.filter(F.col("rank") == search.most).select("window", "score").toPandas()
    low = search.low.copy()
    low.flat[known["window"].to_numpy(np.int64)] = known["score"].to_numpy(np.int64)
    return _first_rows(first.drop("rank").unionByName(scanned(~early, replace(search, low=low))), search.most)


def _groups(anchors: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Ids, labels and vectors of the anchors, some ten thousand neighbours on the curve at a time."""
    number = F.shiftright("number", GROUP.bit_length() - 1)
    sizes = sorted((r["piece"], r["count"]) for r in anchors.groupBy(number.alias("piece")).count().collect())
    while sizes:
        held, taken = 0, 0
        while taken < len(sizes) and held + sizes[taken][1] <= GROUP:
            held, taken = held + sizes[taken][1], taken + 1
        some, sizes = sizes[:taken], sizes[taken:]
        table = anchors.filter(number.between(some[0][0], some[-1][0])).select("id", "label", "vector").distinct().orderBy("id").toArrow()
        yield table["id"].to_numpy(), table["label"].to_numpy(), table["vector"].combine_chunks()


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_negatives(
    df: DataFrame, id_column: str, label: str, vector: str, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """The first ``negatives`` rows of another label for every anchor and each of its first ``positives`` other rows of the same label.

    ``vector`` is an array of whole numbers whose inner products fit in 62 bits.  A row's score is its inner product with the anchor; rows come in order of
    falling score, then rising id.  A negative's score is ``least_percent`` % of the positive's at least, and no higher than it.
    ``is_anchor`` is a condition on the columns of ``df``; anchors are compared with all rows.

    Rows with a NULL id, label, vector or component take no part.  Where vectors differ in length, missing
    components count as 0.  Equal rows count once.  An empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(
        F.col(id_column).cast("long").alias("id"), F.when(F.col(label).isNotNull(), F.xxhash64(label)).alias("label"),
        F.col(vector).cast("array<long>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).filter("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = stored(rows)
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return spark.createDataFrame([], RESULT)
    blocks, zones = _blocks(rows, width)
    path = f"{checkpoint_root(spark)}/negatives-{uuid.uuid4().hex}"
    for ids, labels, vectors in _groups(blocks.filter("anchor")):
        ends = np.full((len(ids), 1), _LOWEST), np.full((len(ids), 1), _HIGHEST)
        search = _Search(ids, labels, _matrix(vectors, width), *ends, same=True, most=positives)
        near = _search(blocks, zones, search).toPandas()
        low, high = np.full((len(ids), positives), _HIGHEST), np.full((len(ids), positives), _LOWEST)
        place = near["window"].to_numpy(np.int64), near["rank"].to_numpy(np.int64) - 1
        score = near["score"].to_numpy(np.int64)
        low[place], high[place] = -(-least_percent * score // 100), score
        found = _search(blocks, zones, replace(search, low=low, high=high, same=False, most=negatives))
        near = near.assign(anchor_id=ids[place[0]], window=place[0] * positives + place[1])
        windows = spark.createDataFrame(near[["window", "anchor_id", "id", "score"]].rename(columns={"id": "positive_id", "score": "positive_score"})) if len(near) else None
        if windows is not None:
            found.withColumnsRenamed({"id": "negative_id", "score": "negative_score"}).join(F.broadcast(windows), "window").select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score",
            ).write.mode("append").parquet(path)
    spark.createDataFrame([], RESULT).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)
