"""Each operator of this package applied to the whole of its table in a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.llm import (
    alignment,
    decontaminate,
    fuzzy_lines,
    hard_negatives,
    licenses,
    mixing,
    near_copies,
    passages,
    pieces,
    quality,
    token_counts,
    url_rules,
    warc,
)
from terrace.session import checkpoint_root

URL_RULES = (
    url_rules.Rule("net", "/", "block"),
    url_rules.Rule("example.net", "/en/", "allow"),
    url_rules.Rule("example.com", "/de/", "block"),
    url_rules.Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in every document, with a score for the best match."""
    report = licenses.license_report(_table(spark, folder, "documents"), "doc_id", "text")
    return report.select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_names").alias("n_base"), "first_word", "last_word",
        F.col("names").alias("base_labels"), "labels", "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 200 bytes that stand more than once in the documents: how much of each text they are, and a digest of the rest."""
    cut = passages.remove_repeats(_table(spark, folder, "documents"), "doc_id", "text", length=200)
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _tokenizer(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Characters and tokens of every document; ``model`` is a SentencePiece file, by default the one in ``TOKENIZER_DIR``."""
    path = model or _tokenizer("piece_bpe_32k.model")
    counts = token_counts.token_counts(_table(spark, folder, "documents"), "doc_id", "text", token_counts.Vocabulary.load(path))
    return counts.withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives that hold equal payloads once, read them back and resolve the revisits."""
    pages = _table(spark, folder, "pages")
    archives = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    warc.write_archives(pages, "page_id", "url", "html", archives)
    records = warc.resolve_revisits(warc.read_archives(spark, archives))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it passes the fixed rules and is no outlier in its language and source."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), "doc_id", "text")
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % of common four-word shingles."""
    groups = near_copies.near_copy_groups(_table(spark, folder, "documents"), "doc_id", "text", gram=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents' words inside 13-word passages of benchmark items, and the items concerned."""
    hits = decontaminate.benchmark_hits(
        _table(spark, folder, "documents"), "doc_id", "text", _table(spark, folder, "benchmark"), "item_id", "text", window=13)
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontaminate.contaminated(5).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 3, 1, 2 and share 150 % of all words."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), "doc_id", "text", "source", weights=(3, 1, 2), percent=150)
    return mixed.select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), F.col("row.source").alias("source"), "copies")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that stand, exactly or nearly, in an earlier one."""
    lines = fuzzy_lines.remove_repeated_lines(_table(spark, folder, "documents"), "doc_id", "text")
    return lines.select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    index = url_rules.build_index(spark, URL_RULES)
    return url_rules.judge_urls(_table(spark, folder, "pages"), "page_id", "url", index).withColumnRenamed("id", "page_id")


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to the ids of a SentencePiece model and decoded again: number of ids, digests of ids and text."""
    model = pieces.PieceModel(_tokenizer("piece_bpe_32k.model", tokenizers))
    encoded = pieces.encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), "text", "ids", model).drop("text")
    decoded = pieces.decode_ids(encoded, "ids", "text", model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, in whole numbers of 1/256; one label in seven is moved on to test the search."""
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = _table(spark, folder, "embeddings").filter(sound).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"), whole.alias("vector"))
    return hard_negatives.mine_negatives(rows, "vec_id", "label", "vector", F.col("vec_id") % 100 == 0)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document."""
    one = alignment.ByteModel(_tokenizer("byte_bpe_50k.json", tokenizers))
    two = pieces.PieceModel(_tokenizer("piece_bpe_32k.model", tokenizers))
    return alignment.align_tokenizers(_table(spark, folder, "documents"), "doc_id", "text", one, two).withColumnRenamed("id", "doc_id")
