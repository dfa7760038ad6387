"""Turn raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before it kept, and returns
documents with the same columns; the last one repeats documents as often as the mix takes them.
:func:`run` writes every stage's result under ``spark.checkpoint.dir`` and reads it
again, so a lost executor costs at most the work of one stage.

Rows may repeat, and any column may be NULL or missing but for ``doc_id``,
``text``, ``lang`` and ``source``; further columns are passed on.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import decontaminate, fuzzy_lines, mixing, near_copies, quality, tokens
from terrace.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive, or unusual for their language and source."""
    judged = quality.judge_quality(docs, "doc_id", "text")
    return tokens.without_rows(docs, "doc_id", "text", judged.filter("not kept").select("id", "text_key"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of lines that repeat across documents, and drop documents of which nothing but white space is left."""
    lines = fuzzy_lines.remove_repeated_lines(docs, "doc_id", "text")
    emptied = (F.col("n_removed") > 0) & ~F.col("kept_text").rlike(r"\S")
    changed = {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("row.n_chars"))
        changed["n_chars"] = n_chars.cast(docs.schema["n_chars"].dataType)
    return lines.filter(~F.coalesce(emptied, F.lit(False))).select(
        *(changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns))


def near_copy_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80 % of common five-word shingles."""
    return near_copies.one_per_group(docs, "doc_id", "text", gram=5, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5 % or more."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hits = decontaminate.benchmark_hits(docs, "doc_id", "text", items, "item_id", "text")
    return tokens.without_rows(docs, "doc_id", "text", hits.filter(decontaminate.contaminated()).select("id", "text_key"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights.

    ``copy`` numbers a document's copies; where the documents have a column of that name, it is ``copy_``, and so on.
    """
    name, taken = "copy", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    mixed = mixing.mix_sources(docs, "doc_id", "text", "source")
    return mixed.filter("copies > 0").select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(name))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_copy_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
