"""Jobs over landing folders of delimited files: parsing, cleaning, typing, loading and profiling.

The input is a table of physical lines ``(file_path, line_no, line)`` -- the ``landing_lines`` table, or real
files read with :func:`rowforge.sources.landing.read_landing_folder`.  All parsing, cleaning and typing is
one set of column expressions over every line of every file; per-file facts are aggregates joined back.
Only metadata reaches the driver: the list of loaded files with their header names, and per-column
widths, all bounded by the number of files and columns.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.functions.dates import parse_timestamp
from rowforge.functions.text import (
    ORDER_EXTRA_MARKERS,
    STANDARD_MISSING_MARKERS,
    TYPING_NULL_MARKERS,
    clean_cell,
    is_decimal_text,
    is_integer_text,
    normalize_header,
    null_if_in,
    strip_unicode,
)
from rowforge.operators.keys import join_back
from rowforge.operators.quality import VARCHAR_LIMIT
from rowforge.operators.sets import stack_by_name, surplus_counts
from rowforge.session import run_dir, stored
from rowforge.sources.landing import (
    csv_lines,
    data_lines,
    delimited_cells,
    header_cells,
    landing_files,
    padded,
    ragged_lines,
    read_landing_folder,
)
from rowforge.sources.sinks import append_table, write_csv, write_table
from rowforge.sources.tables import quoted, read_table

log = logging.getLogger(__name__)

ORDERS_FOLDER = "/landing/orders"
STATUS_SCHEMA = "file_path string, table_name string, status string, rows bigint, columns bigint"
# Folder under an ingestion target holding the chosen SQL column types of every loaded table.
SQL_TYPES_FOLDER = "_sql_types"
# Loaded tables lie in folders partitioned by this name; it holds a space, which no normalised header can.
TABLE_FOLDER = "loaded table"


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def is_temporal_name(name) -> F.Column:
    """A column is temporal when its cleaned name contains ``date`` or ``time``."""
    col = F.col(name) if isinstance(name, str) else name
    return col.contains("date") | col.contains("time")


# ------------------------------------------------------------------------------------------ file facts


def sniff_delimiter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's separator: tab when line 1 holds a tab, otherwise comma."""
    return landing_files(landing_lines(spark, tables_dir)).select("file_path", "separator")


def list_landing_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, the files that count as tables (names ending exactly in ``.csv`` or ``.txt``), with
    the table name each would load into."""
    files = landing_files(landing_lines(spark, tables_dir))
    named = F.when(F.col("table_name") != "", F.col("table_name")).alias("table_name")
    return files.filter("is_candidate").select("folder", "file_path", named)


def normalized_headers(lines: DataFrame) -> DataFrame:
    """``file_path, position, raw_header, column_name, collides`` for every header position."""
    headers = header_cells(landing_files(lines)).withColumn("column_name", normalize_header("raw_header", True))
    counts = headers.groupBy("file_path", "column_name").agg(F.count(F.lit(1)).alias("__n"))
    return join_back(headers, counts, ["file_path", "column_name"]) \
        .select("file_path", "position", "raw_header", "column_name", (F.col("__n") > 1).alias("collides"))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names trimmed, lower-cased and spaces turned into underscores, flagging collisions."""
    return normalized_headers(landing_lines(spark, tables_dir))


# ------------------------------------------------------------------------------------------ cells


def read_delimited_text(spark: SparkSession, tables_dir: str, ragged_report: str | None = None) -> DataFrame:
    """Every field of every data line as text (``file_path, line_no, field_no, header, value``).

    Lines whose field count differs from their header's are counted in the log; with ``ragged_report``
    they are also written there as CSV.
    """
    lines = landing_lines(spark, tables_dir)
    files = landing_files(lines)
    if ragged_report is not None:
        ragged = ragged_lines(lines, files)
        write_csv(ragged, ragged_report)
        log.info("lines with a field count different from the header: %d",
                 spark.read.option("header", True).csv(ragged_report).count())
    return delimited_cells(lines, files)


def ragged_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header's (``file_path, line_no, fields,
    header_fields``): short rows that loaders pad with NULL and long rows that make a file fail."""
    return ragged_lines(landing_lines(spark, tables_dir))


def clean_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data cell cleaned: trim, drop a final comma, drop all commas, null the markers."""
    cells = delimited_cells(landing_lines(spark, tables_dir))
    return cells.select("file_path", "line_no", "field_no", clean_cell(F.col("value")).alias("value"))


def temporal_cells(lines: DataFrame) -> DataFrame:
    """One row per data line and temporal column: cleaned ``value`` and its ``parsed`` timestamp."""
    files = landing_files(lines)
    headers = normalized_headers(lines).filter(is_temporal_name("column_name")) \
        .select("file_path", "position", "column_name")
    rows = data_lines(lines, files, "line1").select("file_path", "line_no", "fields")
    joined = rows.join(headers, "file_path")
    value = clean_cell(F.try_element_at("fields", F.col("position")))
    return joined.select("file_path", "line_no", "column_name", value.alias("value")) \
        .withColumn("parsed", parse_timestamp(F.col("value")))


def type_temporal_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of columns named like dates or times, parsed to ``timestamp_ntz`` (NULL when unreadable)."""
    return temporal_cells(landing_lines(spark, tables_dir))


def read_typed_with_markers(spark: SparkSession, tables_dir: str,
                            markers: Iterable[str] = TYPING_NULL_MARKERS) -> DataFrame:
    """Per file and header column: the type its values call for (``bigint``, ``double`` or ``string``)
    once null markers are NULL, and the NULL count (missing fields of short rows included).

    One aggregate over all cells: every position counts its NULLs and checks whether every value is an
    integer or a decimal number.
    """
    lines = landing_lines(spark, tables_dir)
    files = landing_files(lines)
    rows = data_lines(lines, files, "line1")
    cells = rows.select("file_path", F.posexplode(padded(F.col("fields"), F.size("header_fields")))
                        .alias("__pos", "__raw")) \
        .select("file_path", (F.col("__pos") + 1).alias("position"),
                null_if_in(F.col("__raw"), markers).alias("v"))
    stats = cells.groupBy("file_path", "position").agg(
        F.count_if(F.col("v").isNull()).alias("null_count"),
        F.count("v").alias("__filled"),
        F.bool_and(F.col("v").isNull() | is_integer_text(F.col("v"))).alias("__ints"),
        F.bool_and(F.col("v").isNull() | is_decimal_text(F.col("v"))).alias("__decs"),
    )
    headers = header_cells(files)
    joined = headers.join(stats, ["file_path", "position"], "left")
    inferred = F.when(F.coalesce(F.col("__filled"), F.lit(0)) == 0, "string") \
        .when(F.col("__ints"), "bigint").when(F.col("__decs"), "double").otherwise("string")
    return joined.select("file_path", F.col("raw_header").alias("column_name"), inferred.alias("inferred_type"),
                         F.coalesce(F.col("null_count"), F.lit(0)).cast("long").alias("null_count"))


# ------------------------------------------------------------------------------------------ ingestion


@dataclass
class IngestResult:
    """Outcome of :func:`ingest_lines`: one status row per file, the written tables, how many temporal values
    failed to parse in each loaded file, and the columns of each table with their counts."""

    statuses: DataFrame
    tables: dict[str, str] = field(default_factory=dict)
    temporal_failures: dict[str, int] = field(default_factory=dict)
    columns: dict[str, list[LoadedColumn]] = field(default_factory=dict)


@dataclass
class LoadedColumn:
    """A column of a loaded table: how many rows the table has and how many of them hold a value."""

    name: str
    data_type: str
    rows: int
    filled: int


def file_plan(lines: DataFrame, claimed_names: DataFrame | None = None, files: DataFrame | None = None,
              shape: DataFrame | None = None, arrivals: DataFrame | None = None) -> DataFrame:
    """Per file: whether it is a candidate, and for candidates whether it can load.

    A candidate fails with no non-empty line, a data row longer than its header, an empty table name, or a
    table name shared with another candidate (all sharers fail) or already ``claimed_names`` by earlier
    files.  Columns: ``file_path, table_name, status, rows, columns, reason, names``.  ``shape`` (data rows
    ``__rows`` and widest row ``__widest`` per file) is computed from the lines unless given.

    With ``arrivals`` (``file_path``, ``arrived``) the earliest of several sharers keeps the name, as if it had
    come alone, and only the later ones fail.
    """
    files = files if files is not None else landing_files(lines)
    if shape is None:
        body = data_lines(lines, files, "first_content")
        shape = body.groupBy("file_path").agg(F.count(F.lit(1)).alias("__rows"),
                                              F.max(F.size("fields")).alias("__widest"))
    facts = files.filter("is_candidate").join(shape, "file_path", "left")
    if arrivals is None:
        shared = F.col("__sharers") > 1
        sharers = facts.groupBy("table_name").agg(F.count(F.lit(1)).alias("__sharers"))
    else:
        shared = F.col("file_path") != F.col("__earliest.file_path")
        facts = facts.join(arrivals, "file_path")
        sharers = facts.groupBy("table_name").agg(F.min(F.struct("arrived", "file_path")).alias("__earliest"))
    facts = facts.join(sharers, "table_name")
    if claimed_names is not None:
        facts = facts.join(claimed_names.select(F.col("table_name"), F.lit(True).alias("__claimed")),
                           "table_name", "left")
    else:
        facts = facts.withColumn("__claimed", F.lit(None).cast("boolean"))
    width = F.size("header_fields")
    reason = F.when(F.col("header_fields").isNull(), "no non-empty line") \
        .when(F.coalesce(F.col("__widest"), F.lit(0)) > width, "row longer than header") \
        .when(F.col("table_name") == "", "empty table name") \
        .when(shared, "table name shared by several files") \
        .when(F.col("__claimed"), "table name claimed by an earlier file")
    loaded = reason.isNull()
    candidates = facts.select(
        "file_path",
        F.when(F.col("table_name") != "", F.col("table_name")).alias("table_name"),
        F.when(loaded, "loaded").otherwise("failed").alias("status"),
        F.when(loaded, F.coalesce(F.col("__rows"), F.lit(0))).cast("long").alias("rows"),
        F.when(loaded, width).cast("long").alias("columns"),
        reason.alias("reason"),
        F.when(loaded, F.transform("header_fields", lambda h: normalize_header(h, True))).alias("names"),
    )
    skipped = files.filter(~F.col("is_candidate")).select(
        "file_path", F.lit(None).cast("string").alias("table_name"), F.lit("skipped").alias("status"),
        F.lit(None).cast("long").alias("rows"), F.lit(None).cast("long").alias("columns"),
        F.lit("not a .csv or .txt file").alias("reason"), F.lit(None).cast("array<string>").alias("names"))
    return candidates.unionByName(skipped)


def _column_names(normalized: Sequence[str]) -> list[str]:
    """Normalised header names made usable as column names: empty names and repeats get the position."""
    names, seen = [], set()
    for position, name in enumerate(normalized, start=1):
        name = name or ""
        if not name or name in seen:
            name = f"{name or 'column'}_{position}"
        seen.add(name)
        names.append(name)
    return names


def stage_rows(body: DataFrame) -> DataFrame:
    """Data rows (``file_path, line_no, fields, header_fields``) cleaned once: ``file_path, line_no, width`` (the
    raw field count), ``cells``, padded or cut to the header width with standard missing markers, then
    the cleaning markers, turned into NULL, and whether each cell is ``filled`` once it is typed."""
    cells = F.transform(padded(F.col("fields"), F.size("header_fields")),
                        lambda v: clean_cell(null_if_in(v, STANDARD_MISSING_MARKERS)))
    staged = body.select("file_path", "line_no", F.size("fields").alias("width"), "header_fields", cells.alias("cells"))
    # Trimming a header and joining its words can't make or break "date" and "time", so the raw one will do.
    filled = F.transform("cells", lambda v, i: F.when(
        is_temporal_name(F.lower(F.get("header_fields", i))), parse_timestamp(v).isNotNull()).otherwise(v.isNotNull()))
    return staged.withColumn("filled", filled).drop("header_fields")


def column_facts(staged: DataFrame) -> DataFrame:
    """Per file and column, from one aggregate over the staged cells: ``__rows``, the ``__widest`` row, the longest
    text and how many cells hold text, and how many a value of the column's type."""
    cells = staged.select("file_path", "width", F.posexplode(F.arrays_zip("cells", "filled")).alias("place", "cell"))
    return cells.groupBy("file_path", "place").agg(
        F.count(F.lit(1)).alias("__rows"), F.max("width").alias("__widest"),
        F.max(F.length("cell.cells")).alias("longest"), F.count("cell.cells").alias("texts"),
        F.count_if("cell.filled").alias("filled"))


def ingest_lines(lines: DataFrame, target: str, claimed_names: DataFrame | None = None,
                 arrivals: DataFrame | None = None, parsed: DataFrame | None = None) -> IngestResult:
    """Load every delimited file into its own cleaned, typed table under ``target`` (see :func:`loaded_table_path`;
    an earlier table of that name is replaced) and report one status row per file.

    Cleaning: standard missing markers become NULL, short rows are padded with NULL, headers are
    normalised, cells cleaned, and columns named like dates or times parsed to ``timestamp_ntz``.  Text
    columns carry ``VARCHAR(255)`` or ``TEXT`` as their SQL type.  A file whose write fails is logged and
    reported as failed; the others still load.  For ``claimed_names`` and ``arrivals`` see :func:`file_plan`.
    ``parsed`` may hold the data rows of the candidates as another parser has split them.
    """
    spark = lines.sparkSession
    files = landing_files(lines)
    body = parsed if parsed is not None else data_lines(lines, files.filter("is_candidate"), "first_content")
    # Every data line is split and cleaned once, into a staging table partitioned by file.
    staging = run_dir(spark, "ingest-staging")
    rows = stage_rows(body)
    rows.write.partitionBy("file_path").parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    facts = stored(column_facts(staged), "column-facts")
    # Only metadata reaches the driver: one row per file and one per column.
    plan_rows = file_plan(lines, claimed_names, files, facts.filter("place = 0"), arrivals).collect()
    loaded = [r for r in plan_rows if r["status"] == "loaded"]
    measured = defaultdict(dict)
    for fact in facts.collect():
        measured[fact["file_path"]][fact["place"]] = fact
    path_of = {r["table_name"]: r["file_path"] for r in loaded}
    columns = {r["table_name"]: _typed_columns(r["names"], r["rows"], measured[r["file_path"]]) for r in loaded}

    layouts: dict[tuple, list[str]] = {}
    for table, own in columns.items():
        layouts.setdefault(tuple(c.name for c in own), []).append(table)
    outcome: dict[str, str | None] = {}
    # Tables with one header layout are written by one job, each into its own folder.  Layouts are few (one per
    # kind of export); their jobs run one after another because they commit into the same target folder.
    for names, tables in layouts.items():
        _load_tables(staged, names, {t: path_of[t] for t in tables}, target, outcome)
    for table, own in columns.items():
        if outcome[table] is None and own and not own[0].rows:  # no row, so no job has written it
            empty = ", ".join(f"{quoted(c.name)} {'timestamp_ntz' if _temporal(c.name) else 'string'}" for c in own)
            spark.createDataFrame([], empty).write.mode("overwrite").parquet(loaded_table_path(target, table))

    written = [t for t, err in outcome.items() if err is None]
    if written:
        types = [(t, c.name, "TEXT" if c.data_type == "string" else c.data_type.upper())
                 for t in written for c in columns[t] if not _temporal(c.name)]
        spark.createDataFrame(types, "table_name string, column_name string, sql_type string") \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name") \
            .parquet(f"{target.rstrip('/')}/{SQL_TYPES_FOLDER}")
    broken = {path_of[t] for t, err in outcome.items() if err}
    statuses = spark.createDataFrame(
        [(r["file_path"], r["table_name"], "failed" if r["file_path"] in broken else r["status"],
          None if r["file_path"] in broken else r["rows"], None if r["file_path"] in broken else r["columns"])
         for r in plan_rows], STATUS_SCHEMA)
    failures = {r["file_path"]: sum(f["texts"] - f["filled"] for f in measured[r["file_path"]].values()) for r in loaded}
    for path, count in failures.items():
        if count:
            log.warning("%s: %d temporal values could not be parsed", path, count)
    return IngestResult(statuses=statuses, tables={t: loaded_table_path(target, t) for t in written},
                        temporal_failures=failures, columns={t: columns[t] for t in written})


def _typed_columns(normalized: Sequence[str], rows: int, facts: dict) -> list[LoadedColumn]:
    columns = []
    for place, name in enumerate(_column_names(normalized)):
        fact = facts.get(place)
        short = fact is not None and fact["longest"] is not None and fact["longest"] < VARCHAR_LIMIT
        kind = "timestamp_ntz" if _temporal(name) else f"varchar({VARCHAR_LIMIT})" if short else "string"
        columns.append(LoadedColumn(name, kind, rows, fact["filled"] if fact else 0))
    return columns


def _layout_rows(staged: DataFrame, names: Sequence[str], path_of: dict[str, str]) -> DataFrame:
    """The typed rows of the tables (name -> file) of one header layout, with the table that each belongs to."""
    chosen = staged.sparkSession.createDataFrame([(path, table) for table, path in path_of.items()],
                                                 f"file_path string, {quoted(TABLE_FOLDER)} string")
    cells = [F.col("cells").getItem(i) for i in range(len(names))]
    typed = [(parse_timestamp(v) if _temporal(n) else v).alias(n) for v, n in zip(cells, names)]
    # Spark doesn't know that the list of files is short, and would broadcast the rows if they are few.
    return staged.join(F.broadcast(chosen), "file_path").select(*typed, quoted(TABLE_FOLDER))


def _load_tables(staged: DataFrame, names: Sequence[str], path_of: dict[str, str], target: str,
                 outcome: dict[str, str | None]) -> None:
    """Write the tables (name -> file) of one header layout; dynamic overwrite replaces exactly these.  If that fails,
    each is tried alone, so that one bad file can't keep the others out."""
    try:
        (_layout_rows(staged, names, path_of).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(TABLE_FOLDER).parquet(target.rstrip("/")))
        outcome.update(dict.fromkeys(path_of))
    except Exception as exc:
        for table, path in path_of.items():
            if len(path_of) == 1:
                log.error("loading %s into %s failed: %s", path, table, exc)
                outcome[table] = str(exc)
            else:
                _load_tables(staged, names, {table: path}, target, outcome)


def loaded_table_path(target: str, table: str) -> str:
    """Where :func:`ingest_lines` writes ``table`` under ``target``."""
    return f"{target.rstrip('/')}/{TABLE_FOLDER}={table}"


def sql_types(spark: SparkSession, target: str) -> DataFrame:
    """The SQL column types chosen for the text columns of the loaded tables: ``table_name, column_name,
    sql_type`` (``VARCHAR(255)`` under 255 characters, else ``TEXT``), for creating database tables."""
    return spark.read.parquet(f"{target.rstrip('/')}/{SQL_TYPES_FOLDER}")


def _temporal(name: str) -> bool:
    return "date" in name or "time" in name


def ingest_landing_folder(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every landing file of the ``landing_lines`` table into its own table under ``target`` and
    return the per-file status rows."""
    target = target or run_dir(spark, "landing-tables")
    return ingest_lines(landing_lines(spark, tables_dir), target).statuses


def ingest_folder(spark: SparkSession, landing_dir: str, target: str) -> IngestResult:
    """Entry point for real folders: read every file under ``landing_dir`` and load it into ``target``."""
    return ingest_lines(read_landing_folder(spark, landing_dir), target)


def ingest_csv_folder(spark: SparkSession, landing_dir: str, target: str,
                      path_root: str | None = None) -> tuple[IngestResult, DataFrame]:
    """Load real files under ``landing_dir`` like :func:`ingest_lines`, parsed by Spark's CSV reader.

    Also returns the corrupt rows, those with more or fewer fields than their header, with their original text:
    ``file_path, line_no, corrupt``.
    """
    lines = read_landing_folder(spark, landing_dir, path_root)
    rows = stored(csv_lines(lines, landing_files(lines).filter("is_candidate")), "csv-rows")
    corrupt = rows.filter(F.col("corrupt").isNotNull()).select("file_path", "line_no", "corrupt")
    return ingest_lines(lines, target, parsed=rows.drop("corrupt")), corrupt


def differing_rows(first: IngestResult, second: IngestResult) -> DataFrame:
    """Per table that either run has loaded, the number of rows that only one of them has (see
    :func:`rowforge.operators.sets.surplus_counts`): ``table_name, differing_rows``."""
    spark = first.statuses.sparkSession

    def rows(result: IngestResult) -> DataFrame:
        layouts = defaultdict(list)
        for table, own in result.columns.items():
            layouts[tuple(c.name for c in own)].append(result.tables[table])
        parts = [spark.createDataFrame([], "table_name string, layout string, cells array<string>")]
        for names, paths in layouts.items():
            tables = spark.read.option("basePath", paths[0].rsplit("/", 1)[0]).parquet(*paths)
            parts.append(tables.select(F.col(quoted(TABLE_FOLDER)).cast("string").alias("table_name"), F.lit("\n".join(names)).alias("layout"),
                                       F.array(*[F.col(quoted(n)).cast("string") for n in names]).alias("cells")))
        return stack_by_name(parts)

    loaded = spark.createDataFrame([(t,) for t in {*first.tables, *second.tables}], "table_name string")
    counts = surplus_counts(rows(first), rows(second), ["table_name"], "differing_rows")
    return loaded.join(counts, "table_name", "left").fillna(0, ["differing_rows"])


def profile_ingested(result: IngestResult) -> DataFrame:
    """Row and NULL counts of every column of every loaded table, as counted while loading: NULL after cleaning
    and typing, missing fields of short rows included."""
    counts = [(table, c.name, c.rows, c.rows - c.filled) for table, own in result.columns.items() for c in own]
    return result.statuses.sparkSession.createDataFrame(
        counts, "table_name string, column_name string, total_rows bigint, null_count bigint")


def create_typed_tables(result: IngestResult, spark: SparkSession, namespace: str, location: str) -> DataFrame:
    """Declare the loaded tables in a catalog ``namespace``, replacing tables of the same names, and list their
    columns as the catalog declares them: ``table_name, position, column_name, data_type``.

    The tables refer to the loaded folders, so no row is copied.  A namespace that doesn't exist yet is created
    at ``location``.
    """
    place = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{place}'")
    declared = []
    for table, path in result.tables.items():
        name = f"{namespace}.{quoted(table)}"
        columns = ", ".join(f"{quoted(c.name)} {c.data_type}" for c in result.columns[table])
        folder = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")
        described = spark.sql(f"DESCRIBE TABLE {name}").collect()
        declared += [(table, i, c["col_name"], c["data_type"]) for i, c in enumerate(described, start=1)]
    return spark.createDataFrame(declared, "table_name string, position int, column_name string, data_type string")


def typed_landing_tables(spark: SparkSession, tables_dir: str, namespace: str = "landing",
                         target: str | None = None) -> DataFrame:
    """Load the landing files as typed tables that can be read by name from ``namespace``, and list their columns."""
    target = target or run_dir(spark, "typed-landing-tables")
    return create_typed_tables(ingest_lines(landing_lines(spark, tables_dir), target), spark, namespace, target)


def clean_and_profile_landing(spark: SparkSession, tables_dir: str, target: str | None = None,
                              report_path: str | None = None) -> DataFrame:
    """Ingest the landing folders, then report row and NULL counts of every loaded column (CSV report)."""
    base = run_dir(spark, "landing-profile")
    result = ingest_lines(landing_lines(spark, tables_dir), target or f"{base}/tables")
    report = profile_ingested(result)
    write_csv(report, report_path or f"{base}/report", single_file=True)
    return report


# ------------------------------------------------------------------------------------------ order pricing

PRICED_SCHEMA = ("source_file string, order_id bigint, order_date timestamp_ntz, ship_mode string, "
                 "_region_ string, product_code string, quantity bigint, notes string, discount double, "
                 "sale_price double, profit double")


def order_files(lines: DataFrame, folder: str = ORDERS_FOLDER, files: Sequence[str] | None = None) -> DataFrame:
    """Lines of the order export files: under ``folder``, ending in ``.csv`` or ``.txt`` (optionally only
    the listed ``files``)."""
    chosen = lines.filter(F.col("file_path").startswith(folder.rstrip("/") + "/")
                          & (F.col("file_path").endswith(".csv") | F.col("file_path").endswith(".txt")))
    if files is not None:
        chosen = chosen.filter(F.col("file_path").isin(list(files)))
    return chosen


def price_orders(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Priced order rows of every accepted file, and the rejected files with their reason.

    Headers are lower-cased with spaces as ``_`` (not trimmed); a raw cell equal to a missing marker is
    NULL; ``order_id`` and ``quantity`` must be integers and the prices plain decimal numbers (after
    trimming), else NULL.  ``discount = list_price * discount_percent * 0.01``, ``sale_price = list_price -
    discount``, ``profit = sale_price - cost_price``; ``order_date`` tries four formats.  A file without a
    header or with a row longer than it is rejected whole.
    """
    files = landing_files(lines)
    body = stored(data_lines(lines, files, "first_content").select("file_path", "fields"), "order-lines")  # split once
    shape = body.groupBy("file_path").agg(F.max(F.size("fields")).alias("__widest"))
    facts = files.join(shape, "file_path", "left")
    reason = F.when(F.col("header_fields").isNull(), "no header") \
        .when(F.coalesce(F.col("__widest"), F.lit(0)) > F.size("header_fields"), "row longer than header")
    checked = facts.select("file_path", reason.alias("reason"),
                           F.transform("header_fields", lambda h: normalize_header(h, strip=False)).alias("__names"))
    rejected = checked.filter(F.col("reason").isNotNull()).select("file_path", "reason")
    accepted = checked.filter(F.col("reason").isNull()).select("file_path", "__names")
    rows = body.join(accepted, "file_path")
    markers = list(STANDARD_MISSING_MARKERS) + list(ORDER_EXTRA_MARKERS)

    def cell(name: str):
        pos = F.array_position(F.col("__names"), name)
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        return null_if_in(raw, markers)

    def integer(name: str):
        v = cell(name)
        return F.when(is_integer_text(v), strip_unicode(v).try_cast("long"))

    def decimal(name: str):
        v = cell(name)
        return F.when(is_decimal_text(v), strip_unicode(v).try_cast("double"))

    list_price, cost_price, percent = decimal("list_price"), decimal("cost_price"), decimal("discount_percent")
    # Each step needs only its own inputs: a file without a discount percentage may supply the discount.
    discount = F.when(F.array_contains(F.col("__names"), "discount_percent"), list_price * percent * F.lit(0.01)) \
        .otherwise(decimal("discount"))
    sale_price = list_price - discount
    priced = rows.select(
        F.col("file_path").alias("source_file"),
        integer("order_id").alias("order_id"),
        parse_timestamp(cell("order_date")).alias("order_date"),
        cell("ship_mode").alias("ship_mode"),
        cell("_region_").alias("_region_"),
        cell("product_code").alias("product_code"),
        integer("quantity").alias("quantity"),
        cell("notes").alias("notes"),
        discount.alias("discount"),
        sale_price.alias("sale_price"),
        (sale_price - cost_price).alias("profit"),
    )
    return priced, rejected


def _report_rejected(rejected: DataFrame) -> list[tuple[str, str]]:
    found = [(r["file_path"], r["reason"]) for r in rejected.collect()]
    for path, why in found:
        log.warning("rejected %s: %s", path, why)
    return found


def load_orders(lines: DataFrame, target: str, files: Sequence[str] | None = None) -> tuple[DataFrame, list]:
    """Price the order files and replace the ``target`` orders table; returns the table and the rejected
    files with their reasons."""
    priced, rejected = price_orders(order_files(lines, files=files))
    found = _report_rejected(rejected)
    write_table(priced, target, "overwrite")
    return lines.sparkSession.read.parquet(target), found


def load_order_files(spark: SparkSession, folder: str, target: str) -> tuple[DataFrame, list]:
    """Entry point for real files: price every ``.csv``/``.txt`` order export under ``folder`` and
    replace the ``target`` orders table; returns the table and the rejected files with their reasons."""
    lines = read_landing_folder(spark, folder, path_root=folder)
    priced, rejected = price_orders(order_files(lines, folder=""))
    found = _report_rejected(rejected)
    write_table(priced, target, "overwrite")
    return spark.read.parquet(target), found


def append_orders(lines: DataFrame, target: str, files: Sequence[str] | None = None) -> tuple[DataFrame, list]:
    """Price a batch of order files and append it to ``target`` (never replacing earlier rows); the batch's
    schema must equal the table's.  Returns the table after the append and the rejected files."""
    priced, rejected = price_orders(order_files(lines, files=files))
    found = _report_rejected(rejected)
    append_table(priced, target, check_schema=True)
    return lines.sparkSession.read.parquet(target), found


def load_order_pricing(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Price every order export of the landing table and replace the orders table."""
    table, _ = load_orders(landing_lines(spark, tables_dir), target or f"{run_dir(spark, 'orders')}/orders")
    return table


def append_order_pricing(spark: SparkSession, tables_dir: str, target: str | None = None,
                         batches: Sequence[Sequence[str]] | None = None) -> DataFrame:
    """Append order batches to the orders table.  By default the order files, in name order, are split
    into two batches appended one after the other (the first creates the table)."""
    lines = landing_lines(spark, tables_dir)
    target = target or f"{run_dir(spark, 'orders')}/orders"
    if batches is None:
        names = sorted(r["file_path"] for r in order_files(lines).select("file_path").distinct().collect())
        half = (len(names) + 1) // 2
        batches = [names[:half], names[half:]]
    table = None
    for batch in batches:
        if batch:
            table, _ = append_orders(lines, target, batch)
    return table if table is not None else spark.createDataFrame([], PRICED_SCHEMA)


# ------------------------------------------------------------------------------------------ oracle SQL
# DuckDB statements over ``landing_lines`` stating what the parsing jobs return.  They split lines with
# DuckDB's own regular-expression engine, independently of the Spark patterns above.

_DUCK_FILES = """
WITH f AS (SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS first_line FROM landing_lines
           GROUP BY file_path),
s AS (SELECT file_path, first_line,
             CASE WHEN strpos(coalesce(first_line, ''), chr(9)) > 0 THEN chr(9) ELSE ',' END AS sep FROM f)"""
_DUCK_SPLIT = ("CASE WHEN {sep} = ',' THEN regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) "
               "ELSE regexp_extract_all(chr(9) || {x}, '\\t(\"(?:[^\"]|\"\")*\"|[^\\t]*)', 1) END")
_DUCK_UNQUOTE = ("CASE WHEN length({v}) >= 2 AND starts_with({v}, '\"') AND ends_with({v}, '\"') "
                 "THEN replace(substr({v}, 2, length({v}) - 2), '\"\"', '\"') ELSE {v} END")
_DUCK_CELLS = _DUCK_FILES + """,
h AS (SELECT file_path, sep, list_transform(""" + _DUCK_SPLIT.format(sep="sep", x="first_line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS hdr FROM s WHERE first_line <> ''),
d AS (SELECT l.file_path, l.line_no, list_transform(""" + _DUCK_SPLIT.format(sep="h.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS fields, h.hdr
      FROM landing_lines l JOIN h ON l.file_path = h.file_path WHERE l.line_no > 1 AND l.line <> ''),
c AS (SELECT file_path, line_no, CAST(i AS INTEGER) AS field_no, hdr[i] AS header, fields[i] AS value
      FROM d, range(1, len(fields) + 1) t(i))"""
_DUCK_WS = "[\\s\\x{000B}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SNIFF_DELIMITER_SQL = _DUCK_FILES + "\nSELECT file_path, sep AS separator FROM s"
LIST_LANDING_TABLES_SQL = f"""
WITH n AS (SELECT DISTINCT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
                  regexp_extract(file_path, '[^/]*$', 0) AS file_name FROM landing_lines)
SELECT folder, file_path,
       nullif(regexp_replace(regexp_replace(lower(regexp_replace(split_part(file_name, '.', 1),
                      '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')), '{_DUCK_WS}+', '_', 'g'), '[^a-z0-9_]', '', 'g'), '')
       AS table_name
FROM n WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.txt')"""
READ_DELIMITED_TEXT_SQL = _DUCK_CELLS + "\nSELECT file_path, line_no, field_no, header, value FROM c"
CLEAN_CELLS_SQL = _DUCK_CELLS + f"""
, cleaned AS (SELECT file_path, line_no, field_no,
       replace(regexp_replace(regexp_replace(value, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g'), ',$', ''), ',', '') AS v
       FROM c)
SELECT file_path, line_no, field_no, CASE WHEN v IN ('', 'nan', 'None', 'NULL') THEN NULL ELSE v END AS value
FROM cleaned"""
NORMALIZE_HEADERS_SQL = _DUCK_FILES + """,
h AS (SELECT file_path, list_transform(""" + _DUCK_SPLIT.format(sep="sep", x="first_line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS hdr FROM s WHERE first_line <> ''),
p AS (SELECT file_path, CAST(i AS INTEGER) AS position, hdr[i] AS raw_header,
             replace(lower(regexp_replace(hdr[i], '^""" + _DUCK_WS + """+|""" + _DUCK_WS + """+$', '', 'g')), ' ', '_')
             AS column_name
      FROM h, range(1, len(hdr) + 1) t(i))
SELECT file_path, position, raw_header, column_name,
       count(*) OVER (PARTITION BY file_path, column_name) > 1 AS collides FROM p"""
def _duck_trim(v: str) -> str:
    return "regexp_replace(" + v + ", '^" + _DUCK_WS + "+|" + _DUCK_WS + "+$', '', 'g')"

_DUCK_PARSE = """COALESCE(
  CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S') END,
  CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({v}, '%Y-%m-%d') END,
  CASE WHEN regexp_full_match({v}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN try_strptime({v}, '%Y/%m/%d') END,
  CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({v}, '%m/%d/%Y') END)"""
_DUCK_HEADER_POSITIONS = _DUCK_FILES + """,
h AS (SELECT file_path, sep, list_transform(""" + _DUCK_SPLIT.format(sep="sep", x="first_line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS hdr FROM s WHERE first_line <> ''),
d AS (SELECT l.file_path, l.line_no, list_transform(""" + _DUCK_SPLIT.format(sep="h.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS fields, h.hdr
      FROM landing_lines l JOIN h ON l.file_path = h.file_path WHERE l.line_no > 1 AND l.line <> ''),
p AS (SELECT file_path, CAST(i AS INTEGER) AS position, hdr[i] AS raw_header,
             replace(lower(""" + _duck_trim("hdr[i]") + """), ' ', '_') AS column_name
      FROM h, range(1, len(hdr) + 1) t(i))"""

TYPE_TEMPORAL_COLUMNS_SQL = _DUCK_HEADER_POSITIONS + """,
c AS (SELECT d.file_path, d.line_no, p.column_name, d.fields[p.position] AS raw
      FROM d JOIN p ON d.file_path = p.file_path
      WHERE p.column_name LIKE '%date%' OR p.column_name LIKE '%time%'),
v AS (SELECT file_path, line_no, column_name,
             replace(regexp_replace(""" + _duck_trim("raw") + """, ',$', ''), ',', '') AS cleaned FROM c),
w AS (SELECT file_path, line_no, column_name,
             CASE WHEN cleaned IN ('', 'nan', 'None', 'NULL') THEN NULL ELSE cleaned END AS value FROM v)
SELECT file_path, line_no, column_name, value, """ + _DUCK_PARSE.format(v="value") + """ AS parsed FROM w"""

READ_TYPED_WITH_MARKERS_SQL = _DUCK_HEADER_POSITIONS + """,
c AS (SELECT d.file_path, CAST(i AS INTEGER) AS position,
             CASE WHEN d.fields[i] IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'nan', 'NaN', 'Not Available',
                                       'unknown') THEN NULL ELSE d.fields[i] END AS v
      FROM d, range(1, len(d.hdr) + 1) t(i)),
st AS (SELECT file_path, position, count(*) FILTER (WHERE v IS NULL) AS null_count, count(v) AS filled,
              bool_and(v IS NULL OR regexp_full_match(""" + _duck_trim("v") + """, '[+-]?[0-9]+')) AS ints,
              bool_and(v IS NULL OR regexp_full_match(""" + _duck_trim("v") + """,
                       '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')) AS decs
       FROM c GROUP BY file_path, position)
SELECT p.file_path, p.raw_header AS column_name,
       CASE WHEN coalesce(st.filled, 0) = 0 THEN 'string' WHEN st.ints THEN 'bigint' WHEN st.decs THEN 'double'
            ELSE 'string' END AS inferred_type,
       CAST(coalesce(st.null_count, 0) AS BIGINT) AS null_count
FROM p LEFT JOIN st ON p.file_path = st.file_path AND p.position = st.position"""
_DUCK_STANDARD = ", ".join("'" + m.replace("'", "''") + "'" for m in STANDARD_MISSING_MARKERS)
_DUCK_INGEST = """
WITH fl AS (SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS first_line,
                   min(CASE WHEN line <> '' THEN line_no END) AS header_no
            FROM landing_lines GROUP BY file_path),
f AS (SELECT fl.*, CASE WHEN strpos(coalesce(first_line, ''), chr(9)) > 0 THEN chr(9) ELSE ',' END AS sep,
             regexp_extract(file_path, '[^/]*$', 0) AS file_name FROM fl),
named AS (SELECT f.*, regexp_replace(regexp_replace(lower(regexp_replace(split_part(file_name, '.', 1),
                 '^""" + _DUCK_WS + """+|""" + _DUCK_WS + """+$', '', 'g')), '""" + _DUCK_WS + """+', '_', 'g'),
                 '[^a-z0-9_]', '', 'g') AS table_name
          FROM f WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.txt')),
h AS (SELECT n.file_path, n.sep, n.table_name, n.header_no, list_transform(""" + _DUCK_SPLIT.format(sep="n.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS hdr
      FROM named n JOIN landing_lines l ON l.file_path = n.file_path AND l.line_no = n.header_no),
d AS (SELECT h.file_path, h.table_name, h.hdr, list_transform(""" + _DUCK_SPLIT.format(sep="h.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS fields
      FROM h JOIN landing_lines l ON l.file_path = h.file_path WHERE l.line_no > h.header_no AND l.line <> ''),
shape AS (SELECT file_path, count(*) AS n_rows, max(len(fields)) AS widest FROM d GROUP BY file_path),
sharers AS (SELECT table_name, count(*) AS n FROM named GROUP BY table_name),
"""
_DUCK_LOADED_CELLS = _DUCK_INGEST + """loaded AS (SELECT h.file_path, h.table_name, h.hdr, coalesce(shape.n_rows, 0) AS total_rows
           FROM h LEFT JOIN shape ON h.file_path = shape.file_path JOIN sharers ON h.table_name = sharers.table_name
           WHERE coalesce(shape.widest, 0) <= len(h.hdr) AND h.table_name <> '' AND sharers.n = 1),
cols AS (SELECT file_path, table_name, total_rows, CAST(i AS INTEGER) AS pos,
                replace(lower(""" + _duck_trim("hdr[i]") + """), ' ', '_') AS column_name
         FROM loaded, range(1, len(hdr) + 1) t(i)),
cells AS (SELECT c.table_name, c.pos, c.column_name,
                 CASE WHEN d.fields[c.pos] IN (""" + _DUCK_STANDARD + """) THEN NULL ELSE d.fields[c.pos] END AS raw
          FROM cols c JOIN d ON c.file_path = d.file_path),
cleaned AS (SELECT table_name, pos, column_name,
                   replace(regexp_replace(""" + _duck_trim("raw") + """, ',$', ''), ',', '') AS v FROM cells),
typed AS (SELECT table_name, pos, column_name, CASE WHEN v IN ('', 'nan', 'None', 'NULL') THEN NULL ELSE v END AS v
          FROM cleaned)"""
CLEAN_AND_PROFILE_LANDING_SQL = _DUCK_LOADED_CELLS + """,
filled AS (SELECT table_name, column_name,
                  count(*) FILTER (WHERE CASE WHEN column_name LIKE '%date%' OR column_name LIKE '%time%'
                                              THEN """ + _DUCK_PARSE.format(v="v") + """ IS NOT NULL
                                              ELSE v IS NOT NULL END) AS n
           FROM typed GROUP BY table_name, column_name)
SELECT c.table_name, c.column_name, CAST(c.total_rows AS BIGINT) AS total_rows,
       CAST(c.total_rows - coalesce(filled.n, 0) AS BIGINT) AS null_count
FROM cols c LEFT JOIN filled ON c.table_name = filled.table_name AND c.column_name = filled.column_name"""

TYPED_LANDING_TABLES_SQL = _DUCK_LOADED_CELLS + """
SELECT c.table_name, c.pos AS position, c.column_name,
       CASE WHEN c.column_name LIKE '%date%' OR c.column_name LIKE '%time%' THEN 'timestamp_ntz'
            WHEN max(length(typed.v)) < 255 THEN 'varchar(255)' ELSE 'string' END AS data_type
FROM cols c LEFT JOIN typed ON c.table_name = typed.table_name AND c.pos = typed.pos
GROUP BY c.table_name, c.pos, c.column_name"""

INGEST_LANDING_FOLDER_SQL = _DUCK_INGEST + """
status AS (SELECT n.file_path, NULLIF(n.table_name, '') AS table_name,
                  h.hdr IS NOT NULL AND coalesce(shape.widest, 0) <= len(h.hdr) AND n.table_name <> ''
                  AND sharers.n = 1 AS ok, coalesce(shape.n_rows, 0) AS n_rows, len(h.hdr) AS width
           FROM named n LEFT JOIN h ON n.file_path = h.file_path LEFT JOIN shape ON n.file_path = shape.file_path
           JOIN sharers ON n.table_name = sharers.table_name)
SELECT file_path, table_name, CASE WHEN ok THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN ok THEN CAST(n_rows AS BIGINT) END AS rows, CASE WHEN ok THEN CAST(width AS BIGINT) END AS columns
FROM status
UNION ALL
SELECT file_path, NULL, 'skipped', NULL, NULL FROM f
WHERE NOT (ends_with(file_name, '.csv') OR ends_with(file_name, '.txt'))"""

_DUCK_ORDER_MARKERS = ", ".join("'" + m.replace("'", "''") + "'"
                                for m in (*STANDARD_MISSING_MARKERS, *ORDER_EXTRA_MARKERS))


def _duck_cell(name: str) -> str:
    v = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN {v} IN ({_DUCK_ORDER_MARKERS}) THEN NULL ELSE {v} END"


def _duck_integer(name: str) -> str:
    t = _duck_trim(_duck_cell(name))
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _duck_decimal(name: str) -> str:
    t = _duck_trim(_duck_cell(name))
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


LOAD_ORDER_PRICING_SQL = """
WITH fl AS (SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS first_line,
                   min(CASE WHEN line <> '' THEN line_no END) AS header_no
            FROM landing_lines
            WHERE starts_with(file_path, '""" + ORDERS_FOLDER + """/')
              AND (ends_with(file_path, '.csv') OR ends_with(file_path, '.txt'))
            GROUP BY file_path),
f AS (SELECT fl.*, CASE WHEN strpos(coalesce(first_line, ''), chr(9)) > 0 THEN chr(9) ELSE ',' END AS sep FROM fl),
h AS (SELECT f.file_path, f.sep, f.header_no, list_transform(list_transform(""" + _DUCK_SPLIT.format(sep="f.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """), lambda x: replace(lower(x), ' ', '_')) AS names
      FROM f JOIN landing_lines l ON l.file_path = f.file_path AND l.line_no = f.header_no),
d AS (SELECT h.file_path, h.names, list_transform(""" + _DUCK_SPLIT.format(sep="h.sep", x="l.line") + """,
             lambda v: """ + _DUCK_UNQUOTE.format(v="v") + """) AS fields
      FROM h JOIN landing_lines l ON l.file_path = h.file_path WHERE l.line_no > h.header_no AND l.line <> ''),
ok AS (SELECT file_path FROM d GROUP BY file_path HAVING max(len(fields)) <= max(len(names))),
p AS (SELECT d.file_path AS source_file, """ + _duck_integer("order_id") + """ AS order_id,
             """ + _DUCK_PARSE.format(v=_duck_cell("order_date")) + """ AS order_date,
             """ + _duck_cell("ship_mode") + """ AS ship_mode, """ + _duck_cell("_region_") + """ AS _region_,
             """ + _duck_cell("product_code") + """ AS product_code, """ + _duck_integer("quantity") + """ AS quantity,
             """ + _duck_cell("notes") + """ AS notes,
             """ + _duck_decimal("list_price") + """ AS lp, """ + _duck_decimal("cost_price") + """ AS cp,
             """ + _duck_decimal("discount_percent") + """ AS dp, """ + _duck_decimal("discount") + """ AS supplied,
             list_contains(names, 'discount_percent') AS has_percent
      FROM d JOIN ok ON d.file_path = ok.file_path),
q AS (SELECT *, CASE WHEN has_percent THEN lp * dp * 0.01 ELSE supplied END AS discount FROM p)
SELECT source_file, order_id, order_date, ship_mode, _region_, product_code, quantity, notes,
       discount, lp - discount AS sale_price, lp - discount - cp AS profit
FROM q"""
APPEND_ORDER_PRICING_SQL = LOAD_ORDER_PRICING_SQL
RAGGED_LANDING_LINES_SQL = _DUCK_HEADER_POSITIONS + """
SELECT file_path, line_no, CAST(len(fields) AS INTEGER) AS fields, CAST(len(hdr) AS INTEGER) AS header_fields
FROM d WHERE len(fields) <> len(hdr)"""
