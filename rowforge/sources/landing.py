"""Delimited landing files as Spark rows.

A landing folder is handled as a table of physical lines, ``(file_path, line_no, line)``: either a table that
already holds them or real files read with :func:`read_landing_folder`.  Parsing then runs as column
expressions over all lines of all files at once:

* the separator of a file is decided from its first line (tab if it holds one, else comma);
* a line is split into fields with one regular expression per separator -- a field that starts with a
  double quote runs to the matching closing quote, so separators inside it are literal and doubled quotes
  stand for one quote;
* per-file facts (separator, header fields) are one row per file, broadcast to the lines, which stay where they are.

Quoted fields never span lines in this layout; files whose cells hold newlines need a multi-line reader.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.text import clean_table_name
from rowforge.operators.keys import join_back

# One field per match, for a line with a separator put in front: every match consumes one separator, so empty
# first, middle and last fields count alike.  Group 1 is either a quoted field (closed right before a separator
# or the end) or the plain text up to the next separator.  Possessive loops keep the matcher from recursing
# once per character, so cells thousands of characters long are safe.
FIELD_PATTERNS = {
    ",": r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)',
    "\t": r'\t("[^"]*+(?:""[^"]*+)*+"(?=\t|\z)|[^\t]*+)',
}

TABLE_SUFFIXES = (".csv", ".txt")


def separator_of(first_line: Column) -> Column:
    """Tab when the first line holds a tab, otherwise comma (also for an empty or missing line)."""
    return F.when(F.coalesce(F.instr(first_line, "\t"), F.lit(0)) > 0, F.lit("\t")).otherwise(F.lit(","))


def split_fields(line: Column, separator: Column) -> Column:
    """``array<string>`` of the fields of ``line``, quotes removed from quoted fields."""
    fields = {sep: F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)
              for sep, pattern in FIELD_PATTERNS.items()}
    raw = F.when(separator == "\t", fields["\t"]).otherwise(fields[","])

    def unquote(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(field)

    return F.transform(raw, unquote)


def is_table_file(file_name: Column) -> Column:
    """Names ending exactly (case-sensitively) in ``.csv`` or ``.txt``."""
    return file_name.endswith(TABLE_SUFFIXES[0]) | file_name.endswith(TABLE_SUFFIXES[1])


def landing_files(lines: DataFrame) -> DataFrame:
    """One row per file: folder, name, separator, line 1, the first non-empty line (the header for loaders
    that skip empty lines), header fields of both, candidate flag and cleaned table name."""
    files = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line"),
        F.min(F.when(F.col("line") != "", F.struct(F.col("line_no").alias("n"), F.col("line").alias("text"))))
        .alias("__content"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    name = F.substring_index(F.col("file_path"), "/", -1)
    sep = separator_of(F.col("first_line"))
    return files.select(
        "file_path",
        F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1).alias("folder"),
        name.alias("file_name"),
        sep.alias("separator"),
        "first_line",
        F.when(F.col("first_line") != "", split_fields(F.col("first_line"), sep)).alias("line1_fields"),
        F.col("__content.n").alias("header_line_no"),
        F.when(F.col("__content.text").isNotNull(), split_fields(F.col("__content.text"), sep))
        .alias("header_fields"),
        "n_lines",
        is_table_file(name).alias("is_candidate"),
        clean_table_name(name).alias("table_name"),
    )


def body_lines(lines: DataFrame, files: DataFrame, header: str = "line1") -> DataFrame:
    """Non-empty data lines with their file's separator and header fields: ``file_path, line_no, line, separator,
    header_fields``.

    ``header="line1"`` treats line 1 as the header (files whose line 1 is empty have none);
    ``header="first_content"`` skips empty lines and takes the first non-empty line as the header.
    """
    if header == "line1":
        facts = files.filter(F.col("line1_fields").isNotNull()).select(
            "file_path", "separator", F.col("line1_fields").alias("header_fields"), F.lit(1).alias("__hdr"))
    else:
        facts = files.filter(F.col("header_fields").isNotNull()).select(
            "file_path", "separator", "header_fields", F.col("header_line_no").alias("__hdr"))
    # Without the hint the lines themselves may be broadcast, if they are few.
    return join_back(lines.filter(F.col("line") != ""), F.broadcast(facts), ["file_path"]) \
        .filter(F.col("line_no") > F.col("__hdr")).select("file_path", "line_no", "line", "separator", "header_fields")


def data_lines(lines: DataFrame, files: DataFrame, header: str = "line1") -> DataFrame:
    """The lines of :func:`body_lines` split into fields: ``file_path, line_no, fields, header_fields``."""
    return body_lines(lines, files, header).select(
        "file_path", "line_no", split_fields(F.col("line"), F.col("separator")).alias("fields"), "header_fields")


def csv_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The data lines after the first non-empty one, parsed by Spark's CSV reader: ``file_path, line_no, fields,
    header_fields`` and ``corrupt``, the text of a line with more or fewer fields than the header, else NULL.

    The reader wants to know the number of columns, so it is set up once for each kind of header.
    """
    body = body_lines(lines, files, "first_content")
    kinds = files.filter(F.col("header_fields").isNotNull()).select("separator", F.size("header_fields").alias("width")).distinct()
    parsed = F.lit(None).cast("struct<fields: array<string>, corrupt: string>")
    for kind in kinds.collect():
        names = [f"c{i}" for i in range(kind["width"])]
        options = {"sep": kind["separator"], "escape": '"', "columnNameOfCorruptRecord": "corrupt"}
        row = F.from_csv("line", ", ".join(f"{c} string" for c in [*names, "corrupt"]), options)
        one = F.struct(F.array(*[row[c] for c in names]).alias("fields"), row["corrupt"].alias("corrupt"))
        parsed = F.when((F.col("separator") == kind["separator"]) & (F.size("header_fields") == kind["width"]), one).otherwise(parsed)
    rows = body.withColumn("parsed", parsed)
    # Of a corrupt line the reader doesn't say how many fields it has.
    own = F.when(F.col("parsed.corrupt").isNotNull(), split_fields(F.col("line"), F.col("separator")))
    short = F.slice("parsed.fields", F.lit(1), F.size("own"))
    return rows.withColumn("own", own).select(
        "file_path", "line_no",
        F.when(F.col("own").isNull(), F.col("parsed.fields")).when(F.size("own") > F.size("header_fields"), F.col("own"))
        .otherwise(short).alias("fields"), "header_fields", F.col("parsed.corrupt").alias("corrupt"))


def delimited_cells(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """One row per field of every non-empty data line (line 1 is the header): ``file_path, line_no,
    field_no, header, value``.  Values keep their text exactly (no trimming, no NULL markers); fields
    beyond the header get a NULL header."""
    files = files if files is not None else landing_files(lines)
    rows = data_lines(lines, files, "line1")
    return rows.select("file_path", "line_no", "header_fields", F.posexplode("fields").alias("__pos", "value")) \
        .select("file_path", "line_no", (F.col("__pos") + 1).cast("int").alias("field_no"),
                F.try_element_at("header_fields", F.col("__pos") + 1).alias("header"), "value")


def ragged_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Data lines whose field count differs from their header's: ``file_path, line_no, fields,
    header_fields`` (counts, not values)."""
    files = files if files is not None else landing_files(lines)
    rows = data_lines(lines, files, "line1")
    return rows.select("file_path", "line_no", F.size("fields").alias("fields"),
                       F.size("header_fields").alias("header_fields")) \
        .filter(F.col("fields") != F.col("header_fields"))


def header_cells(files: DataFrame) -> DataFrame:
    """One row per header position of every file with a header on line 1: ``file_path, position,
    raw_header``."""
    return files.filter(F.col("line1_fields").isNotNull()) \
        .select("file_path", F.posexplode("line1_fields").alias("__pos", "raw_header")) \
        .select("file_path", (F.col("__pos") + 1).cast("int").alias("position"), "raw_header")


def padded(fields: Column, width: Column) -> Column:
    """``fields`` cut or padded with NULL to exactly ``width`` entries."""
    return F.when(width > 0, F.transform(F.sequence(F.lit(1), width), lambda i: F.try_element_at(fields, i))) \
        .otherwise(F.array().cast("array<string>"))


def relative_path(uri: Column, root: str) -> Column:
    """The path of a file below ``root``, with a leading slash."""
    root_path = root.split(":", 1)[1] if root.startswith("file:") else root
    path = F.regexp_replace(uri, r"^file:(//)?", "")
    return F.when(path.startswith(root_path), path.substr(F.lit(len(root_path) + 1), F.lit(1 << 30))).otherwise(path)


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """``(path, size)`` of every file under ``folder``, recursively, from the file system's listing
    (metadata only; zero-byte files included, which Spark's file readers skip)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found, it = [], fs.listFiles(path, True)
    while it.hasNext():
        status = it.next()
        found.append((status.getPath().toString(), status.getLen()))
    return found


def read_landing_folder(spark: SparkSession, folder: str, path_root: str | None = None) -> DataFrame:
    """Read every file under ``folder`` (recursively) as ``(file_path, line_no, line)`` rows.

    ``file_path`` is the path relative to ``path_root`` (default: the parent of ``folder``) with a leading
    slash.  See :func:`read_landing_files`.
    """
    root = path_root if path_root is not None else folder.rstrip("/").rsplit("/", 1)[0]
    return read_landing_files(spark, list_files(spark, folder), root)


def read_landing_files(spark: SparkSession, listed: list[tuple[str, int]], path_root: str) -> DataFrame:
    """Read the ``listed`` files (path and size) as ``(file_path, line_no, line)`` rows.

    Files are read by Spark's splittable text reader, so one huge file is read by many tasks.  Line
    numbers are rebuilt exactly: each split's lines are numbered in read order, and a small table with one
    row per split -- its line count, cumulated over the earlier splits of the same file -- supplies the
    offset.  The numbered lines are checkpointed so the numbering is computed once.  A zero-byte file is
    one empty line.
    """
    from rowforge.session import shared_dir

    root = path_root.rstrip("/")
    if not listed:
        return spark.createDataFrame([], "file_path string, line_no long, line string")
    shared_dir(spark)
    # The reader takes patterns, so signs with a meaning in patterns are escaped.
    paths = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path, _ in listed]
    raw = spark.read.option("lineSep", "\n").text(paths)
    # The metadata path is a URI: percent-decode it (keeping a literal '+') to get the file's name back.
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    tagged = raw.select(uri.alias("__uri"), F.col("_metadata.file_block_start")
                        .alias("__block"), F.col("value").alias("line"),
                        F.monotonically_increasing_id().alias("__id")).checkpoint(eager=True)
    blocks = tagged.groupBy("__uri", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__uri").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("__uri", "__block", "__first",
                            F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    lines = tagged.join(F.broadcast(offsets), ["__uri", "__block"]).select(
        relative_path(F.col("__uri"), root).alias("file_path"),
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).alias("line_no"), "line")
    empty = [(p, 1, "") for p, size in listed if size == 0]
    if empty:
        blanks = spark.createDataFrame(empty, "__uri string, line_no long, line string")
        lines = lines.unionByName(blanks.select(relative_path(F.col("__uri"), root).alias("file_path"), "line_no", "line"))
    return lines
