"""Whole-table cleaning steps for DataFrames read from delimited files.

Each step is one projection over all columns, so Catalyst collapses a chain of them into a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.functions.dates import TIMESTAMP_FORMATS, parse_timestamp
from rowforge.functions.text import CLEANING_NULL_MARKERS, clean_cell


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalized_names(names: Sequence[str], strip: bool = True) -> list[str]:
    """Header clean-up of a list of names: trim (optional), lower-case, each space to ``_``.  Raises when
    two names become the same."""
    cleaned = [(n.strip() if strip else n).lower().replace(" ", "_") for n in names]
    repeated = sorted({n for n in cleaned if cleaned.count(n) > 1})
    if repeated:
        raise ValueError(f"column names collide after normalising: {repeated}")
    return cleaned


def normalize_columns(df: DataFrame, strip: bool = True) -> DataFrame:
    """Rename every column by :func:`normalized_names` (punctuation is kept)."""
    return df.toDF(*normalized_names(df.columns, strip))


def clean_columns(df: DataFrame, comma_columns: Sequence[str] | None = None,
                  null_tokens: Iterable[str] = CLEANING_NULL_MARKERS) -> DataFrame:
    """Clean every text column: trim, drop one final comma, drop the remaining commas (only in
    ``comma_columns`` when given; an empty list keeps commas everywhere), then null the markers."""
    tokens = list(null_tokens)
    out = []
    for field in df.schema.fields:
        col = F.col(_q(field.name))
        if isinstance(field.dataType, T.StringType):
            drop = comma_columns is None or field.name in comma_columns
            col = clean_cell(col, tokens, drop_commas=drop)
        out.append(col.alias(field.name))
    return df.select(*out)


def temporal_columns(df: DataFrame) -> list[str]:
    """Columns whose name contains ``date`` or ``time``."""
    return [c for c in df.columns if "date" in c or "time" in c]


def type_temporal(df: DataFrame, columns: Sequence[str] | None = None,
                  formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """Parse the temporal columns (by name, or ``columns``) to ``timestamp_ntz``; unreadable values become
    NULL.  Other columns pass through."""
    chosen = set(temporal_columns(df) if columns is None else columns)
    return df.select(*[(parse_timestamp(F.col(_q(c)), formats) if c in chosen else F.col(_q(c))).alias(c)
                       for c in df.columns])


def temporal_parse_failures(df: DataFrame, columns: Sequence[str] | None = None,
                            formats: Sequence[str] = TIMESTAMP_FORMATS) -> DataFrame:
    """One row: for each temporal column, how many non-NULL values would fail to parse (one aggregate)."""
    chosen = list(temporal_columns(df) if columns is None else columns)
    if not chosen:
        return df.sparkSession.createDataFrame([()], T.StructType([]))
    return df.agg(*[F.count_if(F.col(_q(c)).isNotNull() & parse_timestamp(F.col(_q(c)), formats).isNull())
                    .alias(c) for c in chosen])
