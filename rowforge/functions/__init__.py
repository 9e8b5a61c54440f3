"""Column expressions: cleaning, masking, date parsing and ratios."""

from rowforge.functions.dates import DATE_FORMATS, TIMESTAMP_FORMATS, parse_date, parse_timestamp
from rowforge.functions.masking import mask_columns, mask_email, mask_middle
from rowforge.functions.ratios import rounded_ratio
from rowforge.functions.text import (
    CLEANING_NULL_MARKERS,
    ORDER_EXTRA_MARKERS,
    STANDARD_MISSING_MARKERS,
    TYPING_NULL_MARKERS,
    clean_cell,
    clean_table_name,
    collapse_whitespace,
    is_decimal_text,
    is_integer_text,
    normalize_header,
    null_if_in,
    remove_commas,
    strip_trailing_comma,
    strip_unicode,
)

__all__ = [
    "CLEANING_NULL_MARKERS", "DATE_FORMATS", "ORDER_EXTRA_MARKERS", "STANDARD_MISSING_MARKERS",
    "TIMESTAMP_FORMATS", "TYPING_NULL_MARKERS", "clean_cell", "clean_table_name", "collapse_whitespace",
    "is_decimal_text", "is_integer_text", "mask_columns", "mask_email", "mask_middle", "normalize_header",
    "null_if_in", "parse_date", "parse_timestamp", "remove_commas", "rounded_ratio", "strip_trailing_comma",
    "strip_unicode",
]
