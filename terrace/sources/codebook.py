"""Code lookups derived from the publisher's codebook text.

The codebook is a format-definition document: ``value <name>`` starts a
block of ``<code> = '<label>'`` entries that ends at the next ``;``, and
``/* ... */`` comments may hold entry-like lines that are not entries.
Reading the labels from it by rule replaces hand-copied dictionaries.

A codebook given as lines stays in lines: counting the marks before each line tells
whether it begins inside a comment, and to which block it belongs.  Only the
lines of one block are put together, to find its entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.text import blank_to_null, split_place_label
from terrace.operators.relational import count_before

# `/* ... */` comments, across lines.
COMMENT = r"(?s)/\*.*?\*/"
# `value [$]name` and what follows it.
BLOCK = r"(?s)\bvalue\s+\$?([A-Za-z_][A-Za-z0-9_]*)(.*)"
# A quoted text where two single quotes stand for one.
_QUOTED = r"'((?:[^']|'')*)'"
# `code = 'label'` with the code bare or quoted.
ENTRY = r"(?:" + _QUOTED + r"|([^\s=']+))\s*=\s*" + _QUOTED
BLANKS = " \t"


def _unquote(c):
    return F.trim(F.regexp_replace(c, "''", "'"), F.lit(BLANKS))


def _entries(blocks: DataFrame) -> DataFrame:
    """``(format, code, label)`` of every entry in ``block``, the text between two semicolons."""
    named = blocks.select(
        F.regexp_extract("block", BLOCK, 1).alias("format"), F.regexp_extract("block", BLOCK, 2).alias("__body")).filter("format <> ''")
    entries = named.select("format", F.explode(F.regexp_extract_all("__body", F.lit(ENTRY), F.lit(0))).alias("__entry"))
    quoted_code = F.regexp_extract("__entry", ENTRY, 1)
    bare_code = F.regexp_extract("__entry", ENTRY, 2)
    # A match starts at its code: a quote there means the code is quoted.
    raw_code = F.when(F.col("__entry").startswith("'"), quoted_code).otherwise(bare_code)
    return entries.select(
        "format",
        _unquote(raw_code).alias("code"),
        _unquote(F.regexp_extract("__entry", ENTRY, 3)).alias("label"),
    )


def codebook_to_lookup(text: DataFrame, column: str = "text") -> DataFrame:
    """``(format, code, label)`` for every entry of every value block of codebooks given as whole texts.

    ``$`` before a format name is dropped; codes and labels are unquoted
    (``''`` -> ``'``) and trimmed of blanks and tabs.  One row per entry
    occurrence; entries inside comments are ignored, and so is a block without its semicolon.
    """
    pieces = F.split(F.regexp_replace(F.col(column), COMMENT, ""), ";")
    return _entries(text.select(F.explode(F.slice(pieces, F.lit(1), F.size(pieces) - 1)).alias("block")))


def read_codebook_file(spark: SparkSession, path: str) -> DataFrame:
    """The lookup of codebook text files, one document per file."""
    return codebook_to_lookup(spark.read.text(path, wholetext=True), column="value")


# The marks that open and close a comment.
_MARKS = r"/\*|\*/"


def _without_comments(lines: DataFrame) -> DataFrame:
    """``n, line`` without what lies in comments, also in those that began lines before."""
    marks = F.regexp_extract_all("line", F.lit(_MARKS), F.lit(0))
    # A line leaves a comment open or not by its last mark; lines without a mark change nothing.  Each marked
    # line is numbered, so that any line finds the last one before it.
    marked = F.when(F.size(marks) > 0, 1).otherwise(0)
    numbered = count_before(lines, "n", marked, "mark").withColumn("marks", marks)
    opened = numbered.filter("size(marks) > 0").select(
        (F.col("mark") + 1).alias("mark"), (F.element_at("marks", -1) == "/*").alias("inside"))
    inside = F.coalesce("inside", F.lit(False))
    rest = F.when(inside, F.when(F.instr("line", "*/") > 0, F.regexp_replace("line", r"^.*?\*/", "")).otherwise("")).otherwise(F.col("line"))
    clean = F.regexp_replace(F.regexp_replace(rest, COMMENT, ""), r"/\*.*$", "")
    return numbered.join(opened, "mark", "left").select("n", clean.alias("line"))


def lookup_from_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """The lookup of a codebook given as numbered lines, as :func:`codebook_to_lookup` reads it from a whole text."""
    clean = _without_comments(lines.select(F.col(line_no).alias("n"), F.coalesce(line, F.lit("")).alias("line")))
    pieces = F.split("line", ";")
    counted = count_before(clean, "n", F.size(pieces) - 1, "block_no")
    parts = counted.select("n", "block_no", F.posexplode(pieces).alias("at", "piece"), (F.size(pieces) - 1).alias("last"))
    # The semicolon that ends a block is on the line of its last piece.
    parts = parts.withColumns({"block_no": F.col("block_no") + F.col("at"), "ended": F.col("at") < F.col("last")})
    ordered = F.array_sort(F.collect_list(F.struct("n", "piece")))
    blocks = parts.groupBy("block_no").agg(
        F.array_join(F.transform(ordered, lambda x: x["piece"]), "\n").alias("block"), F.bool_or("ended").alias("ended"))
    return _entries(blocks.filter("ended"))


def split_port_labels(lookup: DataFrame, port_format: str = "port") -> DataFrame:
    """``(code, label, city, state)`` for the port entries; no comma gives state ``''``."""
    ports = lookup.filter(F.col("format") == port_format)
    city, state = split_place_label("label", blank_state="")
    return ports.select("code", "label", city.alias("city"), state.alias("state"))


def port_lookup_from_codebook(lookup: DataFrame, port_format: str = "port") -> DataFrame:
    """The port dimension ``(i94_port_code, city, state)`` from the codebook's port block.

    A label without a comma, or with nothing after it, has state NULL.
    """
    split = split_port_labels(lookup, port_format)
    return split.select(
        F.trim(F.col("code"), F.lit(BLANKS)).alias("i94_port_code"),
        "city",
        blank_to_null("state").alias("state"),
    )


def lookup_differences(entries: DataFrame, labels: DataFrame, ports: DataFrame) -> DataFrame:
    """Codes and labels that only the codebook or only the lookup tables have.

    ``entries`` are those of the codebook; ``labels`` has ``format, code, label`` and ``ports`` is the port lookup, whose label
    is the city, a comma and the state.  ``code_known`` tells whether the other side has the code under another label.
    """
    def trimmed(column: str) -> Column:
        return F.trim(F.col(column), F.lit(BLANKS))

    def of_ports(rows: DataFrame) -> DataFrame:
        state = F.nullif(trimmed("state"), F.lit(""))
        return rows.select(F.lit("port").alias("format"), trimmed("i94_port_code").alias("code"), F.concat_ws(", ", trimmed("city"), state).alias("label"))

    def others(rows: DataFrame) -> DataFrame:
        return rows.select("format", trimmed("code").alias("code"), trimmed("label").alias("label"))

    book = others(entries.filter("format <> 'port'")).unionByName(of_ports(port_lookup_from_codebook(entries))).distinct()
    tables = others(labels).unionByName(of_ports(ports)).distinct()

    def only_in(one: DataFrame, two: DataFrame, name: str) -> DataFrame:
        codes = two.select("format", "code", F.lit(True).alias("known")).distinct()
        return one.join(two, ["format", "code", "label"], "left_anti").join(codes, ["format", "code"], "left").select(
            "format", "code", "label", F.lit(name).alias("found_in"), F.coalesce("known", F.lit(False)).alias("code_known"))

    return only_in(book, tables, "codebook").unionByName(only_in(tables, book, "lookup"))
