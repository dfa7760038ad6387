"""Allow or block URLs by rules on hosts, paths and host words.

Method: a sorted digest array.  The rules' strings are hashed with 64-bit
xxHash and sorted; Spark ships the array to the executors as a file, and each
task maps it into memory, so that a list of any length costs a worker only the pages it
touches.  For every URL the strings that a rule could have (each parent
domain with each possible path prefix, and each word of the host) are hashed and looked
up with one binary search per batch.  A hit counts only if the stored
string is the same, so colliding hashes do no harm.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

# Words in a host name that mark advertising and fraud when no rule decides.
BLOCKED_WORDS = ("betting", "casino", "lottery", "malware", "phishing", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class RuleIndex:
    """Names of the shipped files, and the path lengths that rules have."""

    digests: str
    strings: str
    path_lengths: tuple[int, ...]


def build_index(spark: SparkSession, rules: Iterable[Rule], blocked_words: Iterable[str] = BLOCKED_WORDS) -> RuleIndex:
    """Write the sorted digests and their strings, and ship both files to the executors.

    Of rules for the same host and path, the last one counts.
    """
    entries = {f"{r.host.lower()}{r.path}": r.verdict for r in rules}
    lengths = tuple(sorted({len(r.path) for r in rules}))
    entries |= {f" {word.lower()}": "block" for word in blocked_words}  # no host or path starts with a blank
    keys = sorted(entries, key=lambda k: (xxhash.xxh64_intdigest(k), k))
    lines = [f"{entries[k]} {k}".encode() for k in keys]
    table = np.zeros(len(keys), [("digest", np.uint64), ("start", np.int64), ("end", np.int64)])
    table["digest"] = [xxhash.xxh64_intdigest(k) for k in keys]
    table["end"] = np.cumsum([len(x) for x in lines], dtype=np.int64)
    table["start"][1:] = table["end"][:-1]
    folder, name = tempfile.mkdtemp(prefix="url-rules-"), uuid.uuid4().hex
    index = RuleIndex(f"{name}.digests.npy", f"{name}.strings", lengths)
    np.save(os.path.join(folder, index.digests), table)
    with open(os.path.join(folder, index.strings), "wb") as file:
        file.write(b"".join(lines) or b" ")
    for part in (index.digests, index.strings):
        spark.sparkContext.addFile(os.path.join(folder, part))
    return index


def split_url(url: str | None) -> tuple[str, str]:
    """Host (lower-cased ``A``-``Z``) and path; both empty for NULL and for text without ``://``."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def _candidates(host: str, path: str, lengths: tuple[int, ...]) -> Iterator[tuple[str, str]]:
    """Strings of rules that would fit, longest first, then the host's words."""
    parts = host.split(".")
    parents = [".".join(parts[i:]) for i in range(len(parts))] if host else []
    fitting = {parent + path[:n]: parent + path[:n] for parent in parents for n in lengths if n <= len(path)}
    yield from ((key, "rule") for key in sorted(fitting, key=lambda k: (-len(k), k)))
    yield from ((f" {word}", "word") for word in re.split(r"[.\-_]", host) if word)


def judge_urls(df: DataFrame, id_column: str, url: str, index: RuleIndex) -> DataFrame:
    """``id, host, path, rule, verdict`` for every row of ``df``.

    The longest rule (host and path together) that fits decides, and ``rule``
    names it.  Without one, ``rule`` is NULL, and the verdict is ``block`` when the host has a
    blocked word, else ``allow``.  NULL and malformed URLs are allowed; rows may repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.load(SparkFiles.get(index.digests), mmap_mode="r")
        strings = np.memmap(SparkFiles.get(index.strings), np.uint8, "r")
        digests = table["digest"]
        for batch in batches:
            split = [split_url(x) for x in batch.column(1).to_pylist()]
            keys = [(row, key, kind) for row, (host, path) in enumerate(split) for key, kind in _candidates(host, path, index.path_lengths)]
            wanted = np.fromiter((xxhash.xxh64_intdigest(key) for _, key, _ in keys), np.uint64, len(keys))
            first, last = np.searchsorted(digests, wanted, "left"), np.searchsorted(digests, wanted, "right")
            rules: list[str | None] = [None] * len(split)
            verdicts: list[str | None] = [None] * len(split)
            for k in np.flatnonzero(last > first):
                row, key, kind = keys[k]
                for entry in table[first[k] : last[k]]:
                    verdict, _, stored = strings[entry["start"] : entry["end"]].tobytes().decode().partition(" ")
                    if stored == key and verdicts[row] is None:
                        verdicts[row], rules[row] = verdict, key if kind == "rule" else None
            hosts, paths = zip(*split, strict=True) if split else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.string()) for x in (hosts, paths, rules, [v or "allow" for v in verdicts]))],
                names=["id", "host", "path", "rule", "verdict"])

    kind = df.schema[id_column].dataType.simpleString()
    return df.select(id_column, url).mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string")
