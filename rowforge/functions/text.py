"""Text-cell cleaning expressions.

All are ``Column -> Column`` and compile to JVM expressions, so they stay inside whole-stage code
generation and never ship values to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers the cleaning step turns into NULL: whole-cell, case-sensitive.
CLEANING_NULL_MARKERS = ("", "nan", "None", "NULL")

# The standard missing-value markers of delimited-file readers (whole cell, case-sensitive).
STANDARD_MISSING_MARKERS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#NA", "#N/A",
    "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Extra markers used by the order-pricing loader on top of the standard list.
ORDER_EXTRA_MARKERS = ("Not Available", "unknown")

# Markers recognised when inferring column types of landing files.
TYPING_NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "Not Available", "unknown")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Each run of ASCII whitespace becomes one space; the ends are not trimmed.

    Java's ``\\s`` without the Unicode flag is exactly space, tab, newline, carriage return, form feed and
    vertical tab, so non-ASCII spaces and accents pass through unchanged.
    """
    return F.regexp_replace(_col(c), r"\s+", " ")


def strip_unicode(c) -> Column:
    """Remove Unicode whitespace at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def tidy_text(c) -> Column:
    """Unicode whitespace removed at both ends, each inner run of it one space, and NULL if nothing is left."""
    value = F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " "))
    return F.when(value != "", value)


def strip_trailing_comma(c) -> Column:
    """Remove one final comma."""
    return F.regexp_replace(_col(c), r",\z", "")


def remove_commas(c) -> Column:
    """Remove every comma (thousands separators and stray ones alike)."""
    return F.translate(_col(c), ",", "")


def null_if_in(c, tokens: Iterable[str]) -> Column:
    """Whole-cell, case-sensitive markers become NULL."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def clean_cell(c, null_tokens: Iterable[str] = CLEANING_NULL_MARKERS, drop_commas: bool = True) -> Column:
    """Trim, drop one final comma, drop the remaining commas, then null the markers -- in that order.

    There is no second trim, so ``'x ,'`` becomes ``'x '``.
    """
    value = strip_trailing_comma(strip_unicode(c))
    if drop_commas:
        value = remove_commas(value)
    return null_if_in(value, null_tokens)


def normalize_header(c, strip: bool = True) -> Column:
    """Header clean-up: trim Unicode whitespace (optional), lower-case, each space to ``_``."""
    value = strip_unicode(c) if strip else _col(c)
    return F.translate(F.lower(value), " ", "_")


def clean_table_name(file_name) -> Column:
    """Table name from a file name: text before the first dot, trimmed, lower-cased, whitespace runs to
    ``_``, then everything outside ``[a-z0-9_]`` removed."""
    stem = F.substring_index(_col(file_name), ".", 1)
    lowered = F.lower(strip_unicode(stem))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)\s+", "_"), r"[^a-z0-9_]", "")


def is_integer_text(c) -> Column:
    """Optional sign and digits, surrounding whitespace ignored."""
    return strip_unicode(c).rlike(r"^[+-]?[0-9]+$")


def is_decimal_text(c) -> Column:
    """A plain decimal number: optional sign, digits with an optional fraction (or a bare fraction)."""
    return strip_unicode(c).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
