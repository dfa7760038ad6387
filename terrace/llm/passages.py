"""Remove passages that repeat anywhere in the corpus, byte for byte.

Method: bucket-pointer refinement, the way suffix arrays are sorted, on as few
offsets as exact results allow.

A string of ``length`` bytes is looked at through its parts of a quarter of that length (q-grams).
The q-gram with the smallest hash among those in it is its *anchor*, so equal
strings have equal anchors at equal places, and neighbouring
strings mostly share one.

1. All anchors are put into buckets by their q-gram.  A bucket with a single
   anchor holds no repeated string and is done.
2. The strings around an anchor form a run of starting offsets.  Buckets
   are refined by the identifiers of the text at the later offsets of these runs: runs
   that agree as a whole are repeats, however many there are.
3. The other runs are cut into shorter ones, down to single strings.  The bytes that
   all strings of a shorter run have in common are its new, finer bucket, so a run next to
   a difference is soon alone and done.  Of runs that agree, one goes on to represent
   them all, so that what is known is reused and no bucket is compared pair by pair.

Identifiers are 64-bit hashes of the bytes, so every task can compute them
without a lookup.  Only the rows of unfinished buckets are read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm import tokens
from terrace.llm.store import stored

# Runs are cut into runs of so many strings, then into single ones.
RUN_LENGTHS = (10, 1)
# Keys of documents to read again are sent to all tasks up to this number, joined beyond.
BROADCAST_IDS = 1_000_000
_LOW = np.uint64(0xFFFFFFFF)


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Per run: text, first and last starting offset, anchor, the anchor's bucket, identifier.  Offsets are into ``data``."""
    q, n = max(1, length // 4), len(data)
    strings = n - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    sums = tokens.prefix_sums(data)
    at = np.arange(n - q + 1)
    buckets = tokens.part_hashes(sums, at, at + q)
    # Smallest (hash, offset) of the q-grams in each string, by doubling the range looked at.
    least, seen, wanted = (buckets & ~_LOW) | at.astype(np.uint64), 1, length - q + 1
    while seen < wanted:
        step = min(seen, wanted - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    anchors = (least & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:strings]
    start = np.flatnonzero(np.arange(strings) + length <= bounds[text + 1])
    if not len(start):
        return _runs(data[:0], bounds, length)
    anchors = anchors[start]
    cut = np.flatnonzero((anchors[1:] != anchors[:-1]) | (np.diff(start) != 1) | (np.diff(text[start]) != 0)) + 1
    first, last = start[np.concatenate([[0], cut])], start[np.concatenate([cut - 1, [len(start) - 1]])]
    anchor = anchors[np.concatenate([[0], cut])]
    return text[first], first, last, anchor, buckets[anchor], tokens.part_hashes(sums, first, last + length)


def _text_runs(docs: DataFrame, length: int) -> DataFrame:
    """``id, text_key, s, e, p, bucket, same, known`` for every run of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, bounds in tokens.text_runs(batch.column(2)):
                text, first, last, anchor, bucket, same = _runs(data, bounds, length)
                begin, rows = bounds[text], batch.slice(at, len(bounds) - 1)
                at += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text)), rows.column(1).take(pa.array(text)),
                     *(pa.array((x - begin).astype(np.int32)) for x in (first, last, anchor)),
                     pa.array(bucket.view(np.int64)), pa.array(same.view(np.int64)), pa.array(np.zeros(len(text), bool))],
                    names=["id", "text_key", "s", "e", "p", "bucket", "same", "known"])

    return docs.mapInArrow(run, _run_schema(docs))


def _run_schema(docs: DataFrame) -> str:
    kind = docs.schema["id"].dataType.simpleString()
    return f"id {kind}, text_key bigint, s int, e int, p int, bucket bigint, same bigint, known boolean"


def _shorter_runs(docs: DataFrame, runs: DataFrame, strings: int, length: int) -> DataFrame:
    """The same runs cut into runs of ``strings`` starting offsets, counted from the anchor, with their new buckets."""
    per_text = runs.groupBy("id", "text_key").agg(F.collect_set(F.struct("s", "e", "p", "known")).alias("runs"))
    per_text = stored(per_text)
    keys = per_text.select("text_key").distinct()
    if keys.count() <= BROADCAST_IDS:
        keys = F.broadcast(keys)
    wanted = docs.join(keys, "text_key", "left_semi")
    joined = _with_lists(wanted, per_text, "runs").filter("runs is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets, at = lists.offsets.to_numpy() - lists.offsets[0].as_py(), 0
            fields = [x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten()]
            for data, bounds in tokens.text_runs(batch.column(2)):
                sums, count = tokens.prefix_sums(data), len(bounds) - 1
                part = slice(offsets[at], offsets[at + count])
                s, e, p, known = (f[part] for f in fields)
                text = np.repeat(np.arange(at, at + count), np.diff(offsets[at : at + count + 1]))
                low, high = (s.astype(np.int64) - p) // strings, (e.astype(np.int64) - p) // strings
                n = high - low + 1
                own = np.repeat(np.arange(len(s)), n)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[own]
                low, high = p[own] + piece * strings, p[own] + (piece + 1) * strings - 1
                first, last = np.maximum(s[own], low), np.minimum(e[own], high)
                begin = bounds[text[own] - at]
                # Also where the run is cut short, the bucket is what all strings between low and high contain.
                bucket = tokens.part_hashes(sums, begin + high, begin + low + length)
                same = tokens.part_hashes(sums, begin + first, begin + last + length)
                rows = pa.array(text[own])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(first.astype(np.int32)),
                     pa.array(last.astype(np.int32)), pa.array(p[own]), pa.array(bucket.view(np.int64)),
                     pa.array(same.view(np.int64)), pa.array(known[own])],
                    names=["id", "text_key", "s", "e", "p", "bucket", "same", "known"])
                at += count

    return joined.select("id", "text_key", "text", "runs").mapInArrow(run, _run_schema(docs))


def _with_lists(docs: DataFrame, per_text: DataFrame, column: str) -> DataFrame:
    """``docs`` with the list that ``per_text`` has for a row, else NULL."""
    side = per_text.select(F.col("id").alias("list_id"), F.col("text_key").alias("list_key"), column)
    on = F.col("id").eqNullSafe(F.col("list_id")) & (F.col("text_key") == F.col("list_key"))
    return docs.join(side, on, "left").drop("list_id", "list_key")


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``id, text_key, s, e``: starting offsets ``s`` to ``e`` of strings of ``length`` bytes that also start elsewhere.

    ``docs`` has the columns ``id, text_key, text``.
    """
    runs = _text_runs(docs, length)
    shared = runs.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    runs = stored(runs.join(shared, "bucket"))
    found = []
    for strings in (*RUN_LENGTHS, 0):
        one = F.min(F.struct("id", "text_key", "s", "e", "p", "known")).alias("one")
        different = stored(runs.groupBy("bucket", "same").agg(F.count("*").alias("n"), one))
        repeated = different.filter("n > 1").select("bucket", "same")
        found.append(runs.filter("not known").join(repeated, ["bucket", "same"], "left_semi").select("id", "text_key", "s", "e"))
        if not strings:
            break
        known = (F.col("n") > 1) | F.col("one.known")
        unfinished = different.groupBy("bucket").agg(F.count("*").alias("runs"), F.bool_and(known).alias("known")).filter("runs > 1 and not known")
        rest = different.join(unfinished.select("bucket"), "bucket", "left_semi").select(
            "one.id", "one.text_key", "one.s", "one.e", "one.p", known.alias("known"))
        runs = stored(_shorter_runs(docs, rest, min(strings, length), length))
    return reduce(DataFrame.unionByName, found)


def remove_repeats(df: DataFrame, id_column: str, text: str, length: int = 200) -> DataFrame:
    """``id, text_key, n_bytes, n_removed, n_spans, kept`` for every row of ``df``.

    ``kept`` (binary) is the UTF-8 text without the bytes covered by any string
    of ``length`` bytes that starts more than once in the corpus, in the same
    text or another; ``n_spans`` counts the removed stretches.  All
    occurrences go.  NULL is an empty text, and texts shorter than
    ``length`` stay as they are.  Rows may repeat (the repeats are then removed
    from each other), and ids may be NULL.  ``text_key`` is ``xxhash64`` of the text.
    """
    docs = tokens.keyed(df, id_column, text)
    spans = repeated_spans(docs, length).groupBy("id", "text_key").agg(
        F.collect_set(F.struct("s", "e")).alias("spans")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(2), batch.column(3), strict=True):
                data = (text.as_buffer() or b"") if text.is_valid else b""
                data = np.frombuffer(data, np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    first, last = (x.to_numpy() for x in ranges.values.flatten())
                    np.add.at(edges, first, 1)
                    np.add.at(edges, last + length, -1)
                gone = np.cumsum(edges)[:-1] > 0
                starts = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            sizes, removed, starts, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return _with_lists(docs, spans, "spans").select("id", "text_key", "text", "spans").mapInArrow(
        cut, f"id {kind}, text_key bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
