"""Sources and sinks: raw files, delimited text, JDBC, the layer catalog, the codebook."""

from terrace.sources.catalog import (
    Layers,
    publish_snapshot,
    quote,
    restore_interrupted,
    table_exists,
    write_checked,
    write_table,
)
from terrace.sources.codebook import (
    codebook_to_lookup,
    lookup_from_lines,
    port_lookup_from_codebook,
    read_codebook_file,
    split_port_labels,
)
from terrace.sources.files import RAW_TABLES, SourceFiles, count_rows_by_file, raw_table, read_file, scan_csv, scan_parquet_dir
from terrace.sources.sinks import materialize_view, seed_lookup, sink_append, sink_overwrite

__all__ = [
    "Layers",
    "RAW_TABLES",
    "SourceFiles",
    "codebook_to_lookup",
    "count_rows_by_file",
    "lookup_from_lines",
    "materialize_view",
    "port_lookup_from_codebook",
    "publish_snapshot",
    "quote",
    "raw_table",
    "read_codebook_file",
    "read_file",
    "restore_interrupted",
    "scan_csv",
    "scan_parquet_dir",
    "seed_lookup",
    "sink_append",
    "sink_overwrite",
    "split_port_labels",
    "table_exists",
    "write_checked",
    "write_table",
]
