"""Delimited files read with Spark's CSV reader.

Values are kept as text (leading zeros survive); the standard missing-value markers become NULL; the
separator can be decided from a file's first line.  Types are inferred afterwards by one aggregate that
checks every value of every column, instead of Spark's sampling-based ``inferSchema``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.functions.text import (
    STANDARD_MISSING_MARKERS,
    TYPING_NULL_MARKERS,
    clean_table_name,
    is_decimal_text,
    is_integer_text,
    null_if_in,
    strip_unicode,
)
from rowforge.sources.landing import split_fields
from rowforge.sources.tables import quoted

CORRUPT_ROW = "corrupt row"  # the reader's column for rows that don't fit the header


def sniff_separator(spark: SparkSession, path: str) -> str:
    """Tab when the first line of the file holds a tab, otherwise comma."""
    first = spark.read.text(path).limit(1).collect()
    return "\t" if first and "\t" in (first[0][0] or "") else ","


def read_delimited(spark: SparkSession, path: str, sep: str | None = None,
                   null_tokens: Iterable[str] = STANDARD_MISSING_MARKERS, multi_line: bool = False) -> DataFrame:
    """Read a delimited file (or folder of like files) with a header row, every value as text.

    Double quotes quote and escape (``""``); short rows are padded with NULL; a row with more fields than the header
    fails the query that reads it; cells equal to one of ``null_tokens`` become NULL.  ``sep=None`` sniffs the separator from the first line.  ``multi_line``
    allows quoted newlines at the cost of reading each file in one task.
    """
    sep = sep if sep is not None else sniff_separator(spark, path)
    reader = spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"') \
        .option("inferSchema", False).option("multiLine", multi_line).option("emptyValue", "")
    names = reader.csv(path).columns
    if not names:
        return reader.csv(path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*names, CORRUPT_ROW]])
    raw = reader.option("columnNameOfCorruptRecord", CORRUPT_ROW).option("columnPruning", False).schema(schema).csv(path)
    # Short and long rows are both reported as corrupt; only long ones would lose something.  A reader that prunes
    # columns would overlook them.
    corrupt = F.col(CORRUPT_ROW)
    message = F.concat(F.lit(f"{path}: more than {len(names)} fields in the row that begins with "), F.coalesce(F.col(quoted(names[0])), F.lit("")))
    whole = F.when(corrupt.isNotNull() & (F.size(split_fields(corrupt, F.lit(sep))) > len(names)), F.raise_error(message).isNull())
    tokens = list(null_tokens)
    return raw.filter(whole.otherwise(True)).select(*[null_if_in(F.col(quoted(c)), tokens).alias(c) for c in names])


def infer_types(df: DataFrame) -> dict[str, str]:
    """The type each text column calls for: ``bigint`` when every non-NULL value is an integer, else
    ``double`` when every one is a plain decimal number, else ``string`` (also when all are NULL, or when
    whole numbers are too long for a bigint and would lose digits).  One aggregate over the table; only one
    row of flags reaches the driver."""
    if not df.columns:
        return {}
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(quoted(c))
        aggs += [F.count(v).alias(f"n{i}"), F.bool_and(v.isNull() | is_integer_text(v)).alias(f"i{i}"),
                 F.bool_and(v.isNull() | strip_unicode(v).try_cast("bigint").isNotNull()).alias(f"f{i}"),
                 F.bool_and(v.isNull() | is_decimal_text(v)).alias(f"d{i}")]
    flags = df.agg(*aggs).first()
    types = {}
    for i, c in enumerate(df.columns):
        if not flags[f"n{i}"]:
            types[c] = "string"
        elif flags[f"i{i}"]:
            types[c] = "bigint" if flags[f"f{i}"] else "string"
        elif flags[f"d{i}"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def read_typed(spark: SparkSession, path: str, sep: str | None = None,
               null_tokens: Iterable[str] = TYPING_NULL_MARKERS) -> DataFrame:
    """Read a delimited file with markers nulled, then cast every column to its inferred type."""
    text = read_delimited(spark, path, sep, null_tokens)
    types = infer_types(text)
    return text.select(*[(strip_unicode(F.col(quoted(c))).try_cast(t) if t != "string" else F.col(quoted(c))).alias(c)
                         for c, t in types.items()])


def list_table_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files directly in ``folder`` whose names end exactly in ``.csv`` or ``.txt``: ``path, table_name``.
    Only the listing is read, never the contents."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.{csv,txt}").load(folder).select("path")
    name = F.substring_index(F.col("path"), "/", -1)
    return listed.select("path", F.nullif(clean_table_name(name), F.lit("")).alias("table_name"))


class FolderTables(NamedTuple):
    """The tables of a folder by name, and the files that couldn't be read as one, with the reason."""

    tables: dict[str, DataFrame]
    failures: dict[str, str]


def read_folder(spark: SparkSession, folder: str) -> FolderTables:
    """Each ``.csv``/``.txt`` file of ``folder`` as a text table keyed by its cleaned table name; a missing or empty
    folder gives no tables.  Files whose names clean to the same table, or to nothing, are failures."""
    try:
        files = [(r["path"], r["table_name"]) for r in list_table_files(spark, folder).collect()]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return FolderTables({}, {})
    names = Counter(t for _, t in files)
    failures = {p: "no table name" if t is None else f"table name {t} shared by several files" for p, t in files
                if t is None or names[t] > 1}
    return FolderTables({t: read_delimited(spark, p) for p, t in files if p not in failures}, failures)
