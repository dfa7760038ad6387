"""Column functions: pure expressions that stay inside whole-stage codegen."""

from terrace.functions.dates import compact_date, month_of, sas_date
from terrace.functions.numbers import code_to_key, to_decimal, to_double, to_int, to_long
from terrace.functions.text import blank_to_null, split_place_label, split_to_numbers, upper_key

__all__ = [
    "blank_to_null",
    "code_to_key",
    "compact_date",
    "month_of",
    "sas_date",
    "split_place_label",
    "split_to_numbers",
    "to_decimal",
    "to_double",
    "to_int",
    "to_long",
    "upper_key",
]
