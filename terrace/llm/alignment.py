"""Align the tokens of two tokenizers on the same texts, and count which tokens go together.

Method: exact-text deduplication.

1. Documents are shuffled by their full text, so that each different text is tokenised and aligned
   once; the number of its copies is its weight.
2. Both tokenizers spell the same bytes.  Where a token of each ends at the same byte, the text is cut
   into groups; every token of one side is linked to every token of the other within its group.
3. The different id pairs of each text, weighted by its copies, add up to the number of documents that hold a pair.
4. Those counts go back to the texts, and the texts' measures to the documents.

Pairs in many documents are few, and are sent to all tasks; the others are joined by a shuffle that has no hot key.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrace.llm.pieces import ByteTable, PieceModel, row_runs, spread
from terrace.llm.store import stored

# How the byte-level tokenizer cuts a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text that are aligned at once, and links that are listed at once.
RUN, LINKS = 1 << 20, 1 << 22
# Id pairs that are sent to all tasks at most.
BROADCAST_PAIRS = 1_000_000


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it is printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteModel:
    """A byte-level BPE tokenizer from its JSON file, without special tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.json = file.read()
        content = json.loads(self.json)
        special = {token["content"] for token in content["added_tokens"]}
        letters = _byte_letters()
        vocabulary = {piece: i for piece, i in content["model"]["vocab"].items() if piece not in special}
        self.ids = {bytes(letters[c] for c in piece): i for piece, i in vocabulary.items()}
        spellings = [b""] * (max(self.ids.values()) + 1)
        for spelling, i in self.ids.items():
            spellings[i] = spelling
        self.spelling = ByteTable(spellings)
        self._fast: tiktoken.Encoding | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_fast": None}

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; the strings of special tokens are ordinary text."""
        if self._fast is None:
            self._fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=self.ids, special_tokens={})
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # its pattern can't cope with millions of blanks in a row
            slow = tokenizers.Tokenizer.from_str(self.json)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)


class Aligner:
    """Aligns runs of texts."""

    def __init__(self, one: ByteModel, two: PieceModel) -> None:
        self.one, self.two = one, two
        size = max(len(one.spelling.lengths), two.size)
        self.digits = ByteTable([f"{i},".encode() for i in range(size)])

    def _same_bytes(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both sides' ids and numbers of ids per text, for the texts that both spell rightly, and which texts those are."""
        ids_a = [self.one.encode(" " + text) for text in texts]
        ids_b, bounds = self.two.encode(texts)
        ids_b = [ids_b[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        right = np.array([
            self.one.spelling.spell(a).tobytes() == (wanted := b" " + text.encode()) and self.two.spelling.spell(b).tobytes() == wanted
            for text, a, b in zip(texts, ids_a, ids_b, strict=True)], bool)
        flat = []
        for ids in (ids_a, ids_b):
            own = [x for x, ok in zip(ids, right, strict=True) if ok]
            flat += [np.concatenate([np.zeros(0, np.int64), *own]), np.array(list(map(len, own)), np.int64)]
        return *flat, right

    def _pairs(self, a: np.ndarray, b: np.ndarray, group: np.ndarray, first: np.ndarray, size: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, id pair and number of links of every different pair of a text."""
        n_links = size[group]
        done = np.cumsum(n_links)
        width = np.int64(self.two.size)
        most = np.int64(len(self.one.spelling.lengths)) * width
        keys, counts, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while at < len(a):
            end = max(at + 1, int(np.searchsorted(done, done[at] - n_links[at] + LINKS, "right")))
            n = n_links[at:end]
            key = np.repeat(text[at:end] * most + a[at:end] * width, n) + b[spread(first[group[at:end]], n)]
            for values, found in zip((keys, counts), np.unique(key, return_counts=True), strict=True):
                values.append(found)
            at = end
        key, count = np.concatenate(keys), np.concatenate(counts)
        if len(keys) > 2:  # a text's links may lie in two parts
            key, same = np.unique(key, return_inverse=True)
            total = np.zeros(len(key), np.int64)
            np.add.at(total, same, count)
            count = total
        return key // most, key % most, count

    def align(self, texts: list[str]) -> dict[str, np.ndarray | list]:
        """Measures and id pairs per text; a text whose bytes one side changes has none."""
        a, len_a, b, len_b, right = self._same_bytes(texts)
        n, where = len(texts), np.flatnonzero(right)
        end_a, end_b = (np.cumsum(m.spelling.lengths[ids]) for m, ids in ((self.one, a), (self.two, b)))
        ends = np.zeros((2, (int(end_a[-1]) if len(a) else 0) + 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        cut_a, cut_b = ends[1, end_a], ends[0, end_b]
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)
        first_b = np.cumsum(size_b) - size_b
        text_a = np.repeat(np.arange(len(where)), len_a)

        # The ids of each group as text, those of one tokenizer before those of the other.
        ids, marks = np.zeros(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.uint8)
        place_a, place_b = np.arange(len(a)) + first_b[group_a], np.arange(len(b)) + np.cumsum(size_a)[group_b]
        ids[place_a], ids[place_b] = a, b
        marks[place_a], marks[place_b] = np.where(cut_a, ord("|"), ord(",")), np.where(cut_b, ord(";"), ord(","))
        spelled = self.digits.spell(ids)
        last = np.cumsum(self.digits.lengths[ids])
        spelled[last - 1] = marks
        bounds = np.append(0, last)[np.append(0, np.cumsum(len_a + len_b))].tolist()
        data, digests = spelled.tobytes(), [""] * n
        for i, start, end in zip(where.tolist(), bounds[:-1], bounds[1:], strict=True):
            digests[i] = hashlib.sha256(data[start : end - 1]).hexdigest()

        text, pair, links = self._pairs(a, b, group_a, first_b, size_b, text_a)
        out = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links", "n_pairs")}
        out["n_a"][where], out["n_b"][where] = len_a, len_b
        out["n_groups"][where] = np.bincount(text_a, cut_a, len(where))
        starts = np.cumsum(len_a) - len_a
        out["n_links"][where] = np.add.reduceat(size_b[group_a], starts) if len(a) else 0
        out["n_pairs"][where] = np.bincount(text, minlength=len(where))
        return out | {"groups_sha256": digests, "pairs": pair, "links": links}


MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def aligned_texts(df: DataFrame, text: str, one: ByteModel, two: PieceModel) -> DataFrame:
    """Every different text of ``df`` once: ``text_sha`` (its SHA-256), ``copies``, the measures, ``pairs`` and ``links`` per pair.

    A pair is the id of ``one`` times the number of pieces of ``two``, plus the id of ``two``.
    """
    sent = df.sparkSession.sparkContext.broadcast(Aligner(one, two))
    distinct = df.select(F.col(text).alias("text")).filter("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_runs(pc.binary_length(batch.column("text")).to_numpy(), RUN):
                rows = batch.slice(*part)
                found = sent.value.align(rows.column("text").to_pylist())
                offsets = pa.array(np.append(0, np.cumsum(found["n_pairs"])).astype(np.int32))
                measures = {name.split()[0]: pa.array(found[name.split()[0]]) for name in MEASURES.split(", ")}
                lists = {name: pa.ListArray.from_arrays(offsets, pa.array(found[name])) for name in ("pairs", "links")}
                yield pa.RecordBatch.from_pydict(
                    {"text_sha": rows.column("text_sha"), "copies": rows.column("copies"), **measures, **lists})

    return distinct.withColumn("text_sha", _sha("text")).mapInArrow(
        run, f"text_sha string, copies long, {MEASURES}, pairs array<long>, links array<long>")


def _sha(text: str) -> Column:
    return F.sha2(F.col(text), 256)


def _with_counts(links: DataFrame, counts: DataFrame) -> DataFrame:
    """``links`` with ``n``, the number of documents that hold the row's pair."""
    # A pair that isn't listed stands in one document.
    level = F.floor(F.log2(F.col("n").cast("double"))).cast("int")
    levels = {r["level"]: r["count"] for r in counts.filter("n > 1").groupBy(level.alias("level")).count().collect()}
    lowest, held = 1 + max(levels, default=0), 0
    while lowest > 1 and held + levels.get(lowest - 1, 0) <= BROADCAST_PAIRS:
        lowest -= 1
        held += levels.get(lowest, 0)
    known = links.join(F.broadcast(counts.filter(level >= lowest)), "pair", "left")
    if lowest > 1:
        others = known.filter("n is null").drop("n").join(counts.filter((F.col("n") > 1) & (level < lowest)), "pair", "left")
        known = known.filter("n is not null").unionByName(others)
    return known.withColumn("n", F.coalesce("n", F.lit(1)))


def align_tokenizers(df: DataFrame, id_column: str, text: str, one: ByteModel, two: PieceModel) -> DataFrame:
    """How the tokens of two tokenizers meet in each row of ``df``.

    Columns: ``id``; ``n_a`` and ``n_b``, the tokens of each; ``n_groups``, the shortest pieces of text at whose ends
    tokens of both end; ``groups_sha256``, a digest of the groups' ids, written ``a1,a2|b1;a3|b2``;
    ``n_links``, pairs of tokens in a common group; ``count_sum``, the number of documents that hold the
    link's id pair, added up over the links; ``n_best``, links whose pair is in no fewer documents than any other of its ``one`` id.

    ``one`` gets the text behind a blank, which ``two`` adds by itself.  Texts that are NULL, empty, or that a tokenizer doesn't
    give back byte for byte have no tokens: zeros and an empty digest.  Rows may repeat, and ids may be NULL.
    """
    texts = stored(aligned_texts(df, text, one, two).withColumn("text_id", F.monotonically_increasing_id()))
    width = two.size
    counts = stored(
        texts.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n")))
    # At most one row per id of the vocabulary.
    most = counts.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("n").alias("most"))
    links = texts.select("text_id", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select(
        "text_id", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links"))
    counted = _with_counts(links, counts).withColumn("a", F.expr(f"pair div {width}")).join(F.broadcast(most), "a")
    sums = counted.groupBy("text_id").agg(
        F.sum(F.when(F.col("n") == F.col("most"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("links")).alias("count_sum"))
    measures = texts.drop("pairs", "links", "copies").join(sums, "text_id", "left").drop("text_id")
    rows = df.select(F.col(id_column).alias("id"), _sha(text).alias("text_sha"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return rows.join(measures, "text_sha", "left").select(
        "id", *(F.coalesce(c, F.lit(0)).alias(c) for c in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
