"""WARC archives in which equal payloads are stored once.

Method: revisit resolution.  Only the records' headers (id, payload digest, size)
are shuffled, by digest, to find the record with the smallest id for each payload.
That one is written as a ``response``; the others become ``revisit`` records that refer to
it and carry no payload.  :func:`read_archives` parses the files, and
:func:`resolve_revisits` joins revisits to the responses they refer to.

Archives are gzip files of WARC 1.1 records under a folder that the cluster
shares.  Spark's text source writes and reads them, with the blank line that ends
a record as separator; the reader puts records back together by their declared length,
so a payload may hold blank lines or whole records.
"""

from __future__ import annotations

import re
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Repeated digests are sent to all tasks up to this number, joined beyond.
BROADCAST_DIGESTS = 500_000
# Parsed records are handed on when they hold so many bytes.
_HELD_BYTES = 8 << 20

_FIELDS = "id string, record_type string, uri string, refers_to string, digest string, payload binary"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base 32, as payload digests are written."""
    digest = F.sha1(data)
    # 40 bits are 10 hexadecimal or 8 base-32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _record_uri(value: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(value.cast("string")), F.lit(">"))


def write_archives(pages: DataFrame, id_column: str, url: str, payload: str, folder: str, min_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` under ``folder``, equal payloads of ``min_bytes`` or more once.

    NULL is an empty payload.  Rows without an id are always responses, as are rows that
    repeat the smallest id.  Line breaks in URLs are left out.
    """
    body = F.coalesce(F.col(payload).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"), body.alias("body"))
    rows = rows.withColumns({"digest": base32_sha1(F.col("body").cast("binary")), "n": F.octet_length("body")})
    originals = (
        rows.filter((F.col("n") >= min_bytes) & F.col("id").isNotNull()).groupBy("digest", "n")
        .agg(F.min("id").alias("original"), F.count("*").alias("records")).filter("records > 1")
        .select("digest", "n", "original")
    )
    if originals.count() <= BROADCAST_DIGESTS:
        originals = F.broadcast(originals)
    rows = rows.join(originals, ["digest", "n"], "left")
    again = F.coalesce(F.col("id") != F.col("original"), F.lit(False))
    block = F.concat(F.lit(HTTP_HEAD), F.when(again, F.lit("")).otherwise(F.col("body")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _record_uri(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(again, _record_uri(F.col("original")))),
        _header("WARC-Profile", F.when(again, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("Content-Type", F.lit("application/http;msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"),
        F.lit(END), block,
    )
    rows.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def _parse(head: bytes, block: bytes) -> tuple:
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    def named(field: str) -> str | None:
        found = re.fullmatch("<urn:record:(.*)>", fields.get(field, ""))
        return urllib.parse.unquote_plus(found[1]) if found and found[1] else None

    return (
        named("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), named("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"), block.partition(END.encode())[2],
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``id, record_type, uri, refers_to, digest, payload`` of every record under ``folder``.

    A gzip file is always read by one task from its beginning, so the parts
    of a record arrive one after the other.
    """
    end = END.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, parts, length, missing, done, held = b"", [], 0, 0, [], 0

        def batch_of(records: list[tuple]) -> pa.RecordBatch:
            columns = zip(*records, strict=True) if records else [()] * 6
            kinds = [pa.string()] * 5 + [pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["id", "record_type", "uri", "refers_to", "digest", "payload"])

        for batch in batches:
            for value in batch.column(0):
                part = value.as_py()
                if not head:
                    # A payload that ends in line breaks is cut early, and leaves the separator's rest here.
                    head, parts = part.lstrip(b"\r\n"), []
                    if head:
                        length = missing = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1])
                    continue
                parts.append(part)
                missing -= len(part) + len(end)
                # The separator after a part belongs to the block as far as the block's length reaches.
                if missing > 0:
                    continue
                done.append(_parse(head, end.join([*parts, b""])[:length]))
                held += len(done[-1][-1])
                head = b""
                if held > _HELD_BYTES:
                    yield batch_of(done)
                    done, held = [], 0
        if head:
            raise ValueError("an archive ends within a record")
        yield batch_of(done)

    lines = spark.read.option("lineSep", END).text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, _FIELDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``id, payload_bytes, payload_digest, record_type, refers_to`` of every record.

    Size and digest of a response are those of the payload as read; a revisit
    has those of the response that it refers to.
    """
    heads = records.select(
        "id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("n"), base32_sha1(F.col("payload")).alias("found")
    )
    originals = heads.join(
        heads.filter("refers_to is not null").select(F.col("refers_to").alias("id")).distinct(), "id", "left_semi"
    ).filter("record_type = 'response'").select(F.col("id").alias("original"), F.col("n").alias("full_n"), F.col("found").alias("full"))
    return heads.join(originals.dropDuplicates(["original"]), F.col("refers_to") == F.col("original"), "left").select(
        "id", F.coalesce("full_n", "n").alias("payload_bytes"), F.coalesce("full", "found").alias("payload_digest"),
        "record_type", "refers_to",
    )
