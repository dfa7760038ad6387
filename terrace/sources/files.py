"""File sources: raw table folders, delimited text, Parquet directories."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw inputs of the layered data set, as they are landed next to each other.
RAW_TABLES = (
    "arrivals",
    "port_codes",
    "code_labels",
    "codebook_lines",
    "city_demographics",
    "airport_codes",
    "land_temperatures",
)


def raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table ``name`` landed as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_csv(
    spark: SparkSession, path: str | Sequence[str], delimiter: str = ",", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read delimited text with a header into all-string columns.

    No type inference; an empty field is NULL; values keep their blanks and
    bytes (no trimming, no quote games beyond standard CSV quoting).
    """
    return (
        spark.read.format("csv")
        .option("header", True)
        .option("sep", delimiter)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("multiLine", False)
        .options(**(options or {}))
        .load(path)
    )


def read_file(
    spark: SparkSession, path: str | Sequence[str], file_format: str, delimiter: str = ",", options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a file, a folder or several of them in the format that the caller names.

    ``csv`` reads a header and all-string columns (see :func:`scan_csv`).  Every other name goes to the
    engine, which knows parquet, orc, json, text and more, whatever the case; ``options`` are passed on.
    An unknown format is a ``ValueError``.
    """
    paths = path if isinstance(path, str) else list(path)
    if file_format.lower() == "csv":
        return scan_csv(spark, paths, delimiter, options)
    try:
        return spark.read.format(file_format).options(**(options or {})).load(paths)
    except (PySparkException, Py4JJavaError) as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise ValueError(f"unknown file format {file_format!r}") from error
        raise


@dataclass(frozen=True)
class SourceFiles:
    """Files of one kind that lie directly in a folder, or a single file."""

    path: str
    file_format: str
    delimiter: str = ","
    pattern: str = "*"

    def found(self, spark: SparkSession) -> DataFrame:
        """One row ``path`` per file.  Files are listed by Spark and not opened."""
        return spark.read.format("binaryFile").option("pathGlobFilter", self.pattern).load(self.path).select("path")

    def read(self, spark: SparkSession, paths: Sequence[str] | None = None) -> DataFrame:
        """The rows of all files, or only of those in ``paths``."""
        chosen = self.path if paths is None else [re.sub(r"([\\\[\]{}*?])", r"\\\1", p) for p in paths]
        return read_file(spark, chosen, self.file_format, self.delimiter, {"pathGlobFilter": self.pattern})


def scan_parquet_dir(spark: SparkSession, directory: str) -> DataFrame:
    """Rows of the Parquet files directly inside ``directory``.

    Other files and subdirectories contribute nothing, even a subdirectory
    whose own name ends in ``.parquet``: the directory itself is listed, the
    file-name filter keeps ``*.parquet`` files and recursive lookup stays off.
    """
    return (
        spark.read.option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", False)
        .parquet(directory.rstrip("/"))
    )


def count_rows_by_file(df: DataFrame) -> DataFrame:
    """Rows per input file (``file_name``) plus a total row with ``file_name`` NULL.

    Uses the hidden ``_metadata`` column of file sources; one grouped
    aggregation with a rollup gives both levels in a single pass.
    """
    return (
        df.select(F.col("_metadata.file_name").alias("file_name"))
        .rollup("file_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
