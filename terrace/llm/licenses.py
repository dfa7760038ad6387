"""Find license notices in documents, word for word or slightly changed.

Method: diagonal voting.  Spark joins the hashes of all word pairs of the
documents with their positions in the notices (the *templates*).  Each match votes for a
diagonal, the place where the template would begin in the text.  A diagonal with
enough votes is a candidate; inserted or missing words shift the rest of a notice to a
neighbouring diagonal, so neighbours are merged.  The words of each candidate are
then compared with the template's.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrace.llm import tokens
from terrace.session import materialize

GRAM = 2


@dataclass(frozen=True)
class Template:
    """Words of a notice and the label they stand for.  An ``exact`` one has to occur word for word."""

    label: str
    words: str
    exact: bool = False


# License names: a text that contains one mentions the license.
NAMES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
# Names with versions or conditions, and sentences of common notices.
NOTICES = (
    Template("apache-2.0", "apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy "
                           "of the license at"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license "
                    "as published by the free software foundation"),
)


def _similarity(words: np.ndarray, template: np.ndarray) -> tuple[float, int, int]:
    """Share of the template found in ``words`` by its best alignment, and where that begins and ends."""
    n = len(words)
    cost, origin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    for i, word in enumerate(template, 1):
        new, begun = np.empty(n + 1, np.int64), np.empty(n + 1, np.int64)
        new[0], begun[0] = i, 0
        for j in range(1, n + 1):
            new[j], begun[j] = min(
                (cost[j - 1] + (words[j - 1] != word), origin[j - 1]), (cost[j] + 1, origin[j]), (new[j - 1] + 1, begun[j - 1])
            )
        cost, origin = new, begun
    end = int(np.argmin(cost))
    return 1 - cost[end] / len(template), int(origin[end]), end


def license_spans(
    df: DataFrame, id_column: str, text: str, templates: Iterable[Template] = (*NAMES, *NOTICES), similarity: float = 0.9
) -> DataFrame:
    """``id, text_key, label, exact, start, stop, similarity``: every place of ``df`` where a template stands.

    ``start`` and ``stop`` count the words of the text from 0.  Templates
    that aren't ``exact`` may differ in a share of ``1 - similarity`` of their
    words.  Words are runs of letters and digits, lower-cased ``A``-``Z``; a NULL
    or empty text has none.  Rows may repeat and ids may be NULL; identical
    rows count as one.
    """
    templates = list(templates)
    hashed = [np.array(x, np.int64) for x in tokens.word_hash_array([t.words for t in templates], tokens.ALPHANUMERIC)]
    if any(len(x) < GRAM for x in hashed):
        raise ValueError(f"a template needs at least {GRAM} words")
    places = []
    for number, (template, words) in enumerate(zip(templates, hashed, strict=True)):
        n = len(words)
        # With at most so many changed words, one unchanged stretch has at least so many pairs.
        changed = 0 if template.exact else int((1 - similarity) * n + 1e-9)
        least = max(1, (n - 1 - 2 * changed) // (changed + 1))
        grams, _ = tokens.grams(words.view(np.uint64), np.array([0, n]), GRAM)
        places += [(int(g), number, at, n, changed, least) for at, g in enumerate(grams.view(np.int64))]
    table = df.sparkSession.createDataFrame(places, "gram long, template int, place int, n int, slack int, least int")

    docs = tokens.keyed(df, id_column, text)
    votes = (
        tokens.add_hashes(docs, "text", "grams", tokens.ALPHANUMERIC, GRAM)
        .select("id", "text_key", F.posexplode("grams").alias("at", "gram"))
        .join(F.broadcast(table), "gram")
        .groupBy("id", "text_key", "template", "n", "slack", "least", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.count_distinct("place").alias("votes"))
        .filter("votes >= least")
    )
    order = Window.partitionBy("id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.col("slack"), F.lit(True))
    candidates = materialize(
        votes.withColumn("run", F.sum(apart.cast("int")).over(order))
        .groupBy("id", "text_key", "template", "n", "slack", "run")
        .agg(F.min("diagonal").alias("low"), F.max("diagonal").alias("high"))
        .groupBy("id", "text_key").agg(F.collect_list(F.struct(
            "template", (F.col("low") - F.col("slack")).alias("low"), (F.col("high") + F.col("n") + F.col("slack")).alias("high")
        )).alias("candidates"))
    )
    found = candidates.select(F.col("id").alias("other_id"), F.col("text_key").alias("other_key"), "candidates")
    texts = docs.join(found, tokens.same_row()).dropDuplicates(["id", "text_key"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], 0
            for words, offsets in tokens.hashed_words(batch.column(2), tokens.ALPHANUMERIC):
                for begin, end in zip(offsets[:-1], offsets[1:], strict=True):
                    own = words[begin:end].view(np.int64)
                    for c in batch.column(3)[at].as_py():
                        low = max(0, c["low"])
                        share, first, last = _similarity(own[low : c["high"]], hashed[c["template"]])
                        template = templates[c["template"]]
                        if share >= (1 if template.exact else similarity - 1e-9):
                            rows.append((at, template.label, template.exact, low + first, low + last, float(share)))
                    at += 1
            place, labels, exact, first, last, share = zip(*rows, strict=True) if rows else ((),) * 6
            place = pa.array(place, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(place), batch.column(1).take(place), pa.array(labels, pa.string()), pa.array(exact, pa.bool_()),
                 pa.array(first, pa.int64()), pa.array(last, pa.int64()), pa.array(share, pa.float64())],
                names=["id", "text_key", "label", "exact", "start", "stop", "similarity"])

    kind = docs.schema["id"].dataType.simpleString()
    return texts.select("id", "text_key", "text", "candidates").mapInArrow(
        verify, f"id {kind}, text_key long, label string, exact boolean, start long, stop long, similarity double"
    )


def license_report(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """``id, text_key, n_words``, the places of license names, and all labels, for every row of ``df``.

    ``n_names`` counts the places, ``first_word`` and ``last_word`` are the smallest and largest start;
    ``names`` and ``labels`` are comma-joined and sorted; ``score`` is the best similarity, 0 without a match.
    """
    spans = license_spans(df, id_column, text).groupBy("id", "text_key").agg(
        F.count_if("exact").alias("n_names"),
        F.min(F.when(F.col("exact"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("exact"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("names"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("similarity").alias("score"),
    ).withColumnsRenamed({"id": "other_id", "text_key": "other_key"})
    docs = tokens.word_counts(tokens.keyed(df, id_column, text), tokens.ALPHANUMERIC)
    return docs.join(spans, tokens.same_row(), "left").drop("other_id", "other_key").fillna(
        {"n_names": 0, "names": "", "labels": "", "score": 0.0}
    )
