"""Reusable DataFrame operators; each takes column names, not dataset knowledge."""

from terrace.operators.columns import (
    add_default_column,
    blank_to_null_columns,
    cast_columns,
    conform_to_schema,
    drop_columns,
    drop_null_rows,
    filter_in_ignore_case,
    rename_columns,
    safe_cast,
    snake_case_columns,
    split_table,
)
from terrace.operators.decode import decode_labels, label_lookup
from terrace.operators.quality import (
    CheckFailed,
    check_count_expected,
    check_count_matches,
    check_not_null,
    check_primary_key,
    column_fill,
    column_null_profile,
    null_counts,
    primary_key_violations,
)
from terrace.operators.relational import (
    dedup_by_key,
    distinct_rows,
    enrich_lookup,
    fits,
    group_count,
    order_columns,
    resolve_foreign_key,
    salted_join,
    sort_limit,
    surrogate_key,
    top_k,
    union_batches,
    unique_lookup,
)

__all__ = [
    "CheckFailed",
    "add_default_column",
    "blank_to_null_columns",
    "cast_columns",
    "check_count_expected",
    "check_count_matches",
    "check_not_null",
    "check_primary_key",
    "column_fill",
    "column_null_profile",
    "conform_to_schema",
    "decode_labels",
    "dedup_by_key",
    "distinct_rows",
    "drop_columns",
    "drop_null_rows",
    "enrich_lookup",
    "filter_in_ignore_case",
    "fits",
    "group_count",
    "label_lookup",
    "null_counts",
    "order_columns",
    "primary_key_violations",
    "rename_columns",
    "resolve_foreign_key",
    "safe_cast",
    "salted_join",
    "snake_case_columns",
    "sort_limit",
    "split_table",
    "surrogate_key",
    "top_k",
    "union_batches",
    "unique_lookup",
]
