"""Words of whole texts as 64-bit hashes, computed a batch of rows at a time.

Word operators need the same first step: lower-case ``A``-``Z``, cut the text
into words and give every word a number.  :func:`word_hashes` does it with
array arithmetic over the UTF-8 bytes of an Arrow batch, several times
faster than a regular expression per text, and adds the numbers to the frame as an
``array<bigint>``; Spark joins, groups and shuffles them from there.

A word's hash is a polynomial over its bytes in 64-bit arithmetic with a
final mix, so equal words have equal hashes in every task and run.  Bytes
of non-ASCII letters are always word bytes, so cutting bytes gives the same
words as cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrace.session import materialize

# Two ways to cut a text: words of letters and digits, or anything between white space.
ALPHANUMERIC, SPACED = "alphanumeric", "spaced"

_SPACES = [0x20, *range(0x09, 0x0E)]
_LETTERS = np.zeros(256, bool)
_LETTERS[0x30:0x3A] = _LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = _LETTERS[0x80:] = True
_UNSPACED = np.ones(256, bool)
_UNSPACED[_SPACES] = False
_IN_WORD = {ALPHANUMERIC: _LETTERS, SPACED: _UNSPACED}

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[0x41:0x5B] = _BYTE[0x61:0x7B]

# Keys of rows are sent to all tasks up to this number, joined beyond.
BROADCAST_KEYS = 1_000_000
# Texts are worked on in runs of about so many bytes, which fit in a core's cache and bound the memory of a task.
RUN_BYTES = 1 << 17


class _Powers:
    """Powers of the base and of its inverse, extended when a longer text comes."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up), RUN_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bytes, bounds)`` of consecutive texts; text i is ``bytes[bounds[i]:bounds[i + 1]]``.  NULL is empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    for chunk in chunks:
        texts = pc.fill_null(chunk.cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN_BYTES, "right")) - 1)
            last = min(last, len(texts))
            yield data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
            first = last


def prefix_sums(data: np.ndarray, codes: np.ndarray = _BYTE) -> np.ndarray:
    """Running polynomial sums over ``data``; differences of them are hashes of its parts."""
    up, _ = _Powers.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * up[: len(data)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of ``data[start:end]``; equal bytes have equal hashes wherever they stand."""
    _, down = _Powers.get(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def cut_words(data: np.ndarray, bounds: np.ndarray, words: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and the words' offsets per text."""
    inside = _IN_WORD[words][data]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cuts] = inside[cuts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds)


def hashed_words(column: pa.Array, words: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(hashes, offsets)`` for runs of consecutive texts of ``column``, lower-casing ``A``-``Z``."""
    for data, bounds in text_runs(column):
        starts, ends, offsets = cut_words(data, bounds, words)
        yield part_hashes(prefix_sums(data, _BYTE_FOLDED), starts, ends), offsets


def grams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and their offsets per text."""
    total = max(0, len(hashes) - n + 1)
    out = np.zeros(total, np.uint64)
    for j in range(n):
        out = out * np.uint64(_BASE) + hashes[j : j + total]
    lengths = np.maximum(np.diff(offsets) - n + 1, 0)
    new_offsets = np.concatenate([[0], np.cumsum(lengths)])
    keep = np.repeat(offsets[:-1] - new_offsets[:-1], lengths) + np.arange(new_offsets[-1])
    return mix(out[keep]), new_offsets


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow list per text."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def add_hashes(df: DataFrame, text: str, column: str, words: str, gram: int = 1, drop_text: bool = True) -> DataFrame:
    """Add ``column``: the hash of every word (or of every ``gram`` consecutive words) of ``text``.

    The order is that of the text.  A NULL or empty text, or one of fewer
    than ``gram`` words, gets an empty list.
    """
    fields = [f for f in df.schema.fields if f.name not in ({text, column} if drop_text else {column})]
    schema = T.StructType([*fields, T.StructField(column, T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, offsets in hashed_words(batch.column(text), words):
                values, bounds = grams(hashes, offsets, gram) if gram > 1 else (hashes, offsets)
                rows = batch.slice(at, len(bounds) - 1)
                at += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in fields), as_lists(values, bounds)],
                    names=[*(f.name for f in fields), column],
                )

    return df.mapInArrow(run, schema)


def word_hash_array(texts: list[str], words: str) -> list[list[int]]:
    """The same word hashes for a few texts at hand, as signed 64-bit numbers."""
    out: list[list[int]] = []
    for hashes, offsets in hashed_words(pa.array(texts, pa.string()), words):
        out += [hashes[a:b].view(np.int64).tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    return out


def keyed(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id, text_key, text``: ``text_key``, the text's ``xxhash64``, tells rows apart whose ids repeat or are NULL."""
    return df.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))


def word_counts(docs: DataFrame, words: str) -> DataFrame:
    """``id, text_key, n_words`` of every row of a :func:`keyed` frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(cut_words(data, bounds, words)[2]) for data, bounds in text_runs(batch.column(2))]
            n = np.concatenate([*counts, np.zeros(0, np.int64)]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(n)], names=["id", "text_key", "n_words"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text_key", "text").mapInArrow(run, f"id {kind}, text_key long, n_words long")


def same_row(left: str = "id", left_key: str = "text_key", right: str = "other_id", right_key: str = "other_key") -> Column:
    """Join condition for two frames of :func:`keyed` rows; NULL ids match each other."""
    return F.col(left).eqNullSafe(F.col(right)) & (F.col(left_key) == F.col(right_key))


def _picked(df: DataFrame, id_column: str, text: str, keys: DataFrame, how: str) -> DataFrame:
    rows = df.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"))
    keys = materialize(keys.select(F.col("id").alias("other_id"), F.col("text_key").alias("other_key")).distinct())
    if keys.count() <= BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return rows.join(keys, same_row(), how).select("row.*")


def without_rows(df: DataFrame, id_column: str, text: str, keys: DataFrame) -> DataFrame:
    """``df`` without the rows whose id and text key are in ``keys`` ``(id, text_key)``; texts are shuffled only for many keys."""
    return _picked(df, id_column, text, keys, "left_anti")


def only_rows(df: DataFrame, id_column: str, text: str, keys: DataFrame) -> DataFrame:
    """The rows of ``df`` whose id and text key are in ``keys``."""
    return _picked(df, id_column, text, keys, "left_semi")
