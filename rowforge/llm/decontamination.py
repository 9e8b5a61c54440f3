"""Find benchmark items in training documents, re-parameterised copies included.

Texts are turned into templates: words are lower-cased and freed of punctuation, and numbers, units after
numbers, and names (capitalised words inside a sentence) become typed placeholders.  A number like 1,200.50 and
a name of several words are one placeholder each, so a new value may have another number of words.  Runs of
eight template words are matched by hash between items and documents.  Where placeholders stand, the values on both sides
are compared: a copy may have new values, but the same value of the item must always have become the same
value of the document.  That is asked only of runs with new values; those with the item's own values count in
any case, so a passage copied word for word is found whatever was changed around it.

Capitals tell names from other words only where both texts use them alike, and not at the start of a sentence.  So
every text has two more forms.  In one, names are words like all others; it finds copies in capitals or in small
letters.  In the other, capitalised words that open a sentence are names too; it finds questions whose sentences
begin with a name that was changed.  An item is held when one form covers enough of it.  All letters are
case-folded, in every form.

A document holds an item when matching runs cover at least 13 of the item's words or 60 % of them.  Runs that
stand at the same distance in both texts are one copy and judged alone, so a document may hold several copies
with values of their own.  Copies with words put in or left out fall apart into several distances; therefore
all runs together are judged as well.  Runs with more placeholders than words count for nothing.  The hashes of the item runs are handed to all tasks in
blocks of bounded size; a larger benchmark takes more passes.

An item too short for a run is held where all its words stand in a row, with its own values.

NULL and empty texts match nothing.  Rows with a NULL id are left out of the report, but not of the clean documents'
check.  Documents that share an id are judged together, and so are items.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.wordhash import SLICE_BYTES, Words, hashed_words, mix, slices, text_bytes, window_hashes
from rowforge.session import run_dir

RUN_WORDS = 8
COVERED_WORDS = 13
COVERED_SHARE = 0.6
BLOCK_RUNS = 2_000_000

UNITS = ("km m cm mm miles mile feet foot inches inch kg g mg pounds pound ounces ounce tons liters litres gallons "
         "seconds second minutes minute hours hour days day weeks week months month years year percent dollars dollar "
         "euros euro cents cent degrees mph kmh").split()

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
          *range(128, 256)]] = False
_IN_NUMBER = np.isin(np.arange(256), [ord(c) for c in ".,'"])
_ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?:\n\""])
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_UNIT_HASHES = np.sort(next(hashed_words(pa.array([" ".join(UNITS)]), _BETWEEN)).hashes)
_PLAIN, _NAMED, _OPENED = range(3)  # no names; names inside sentences; those that open sentences as well
_FORMS = ((_NAMED, np.uint64(0)), (_PLAIN, np.uint64(0x5851F42D4C957F2D)), (_OPENED, np.uint64(0x14057B7EF767814F)))  # runs are set apart
_SCHEMA = "id {kind}, form int, run long, place long, first long, last long, parts long, slots array<long>, words long"


def cased_words(column: pa.Array) -> Iterator[tuple[int, Words, Words]]:
    """The words of every text as written and case-folded, slice by slice, with the slice's first row."""
    # Folding makes a text at most three times as long and adds no word, so both sides stay one slice of equal words.
    for first, last in slices(text_bytes(column)[1], SLICE_BYTES // 3):
        part = column.slice(first, last - first)
        folded = pa.array([text and text.casefold() for text in part.to_pylist()], pa.large_string())
        yield first, next(hashed_words(part, _BETWEEN)), next(hashed_words(folded, _BETWEEN))


def _capitalised(written: Words, folded: Words) -> np.ndarray:
    """Whether folding changes a word's first letter, which has up to three bytes."""
    lead, changed = written.text[written.starts], np.zeros(len(written.starts), dtype=bool)
    for byte, least in enumerate((0, 0xC0, 0xE0)):
        changed |= (lead >= least) & (written.text.take(written.starts + byte, mode="clip")
                                      != folded.text.take(folded.starts + byte, mode="clip"))
    return changed


class Template(NamedTuple):
    """Template words of consecutive texts: ``words[bounds[i]:bounds[i + 1]]`` belong to text i.

    ``words`` has placeholders where ``slot`` is set, and ``values`` has what stands there.  Template word j
    begins with word ``begins[j]`` and ends before word ``begins[j + 1]``.
    """

    words: np.ndarray
    slot: np.ndarray
    values: np.ndarray
    begins: np.ndarray
    bounds: np.ndarray


def template(written: Words, folded: Words, form: int) -> Template:
    """Put placeholders for numbers, units and the names of the ``form``; there must be a word at least."""
    initial = written.text[written.starts]
    number = (initial >= ord("0")) & (initial <= ord("9"))
    text_begins = np.zeros(len(initial), dtype=bool)
    text_begins[written.bounds[:-1][written.bounds[:-1] < len(initial)]] = True
    opening = text_begins.copy()
    opening[1:] |= _ENDS_SENTENCE[written.text[written.ends[:-1]]] | _ENDS_SENTENCE[written.text[written.starts[1:] - 1]]
    name = _capitalised(written, folded) & (~opening | (form == _OPENED)) & (form != _PLAIN) & ~number
    unit = np.isin(folded.hashes, _UNIT_HASHES) & np.concatenate(([False], number[:-1]))
    words = folded.hashes.copy()
    words[number], words[name], words[unit] = _NUMBER, _NAME, _UNIT

    goes_on = np.zeros(len(initial), dtype=bool)
    goes_on[1:] = ((written.starts[1:] - written.ends[:-1] == 1) & ~text_begins[1:]
                   & (number[1:] & number[:-1] & _IN_NUMBER[written.text[written.ends[:-1]]]
                      | (words[1:] == _NAME) & (words[:-1] == _NAME) & ~_IN_NUMBER[written.text[written.ends[:-1]]]))
    begins = np.flatnonzero(~goes_on)
    part = np.arange(len(initial)) - np.repeat(begins, np.diff(np.append(begins, len(initial))))
    values = np.add.reduceat(mix(folded.hashes + part.astype(np.uint64)), begins)
    return Template(words[begins], (number | name | unit)[begins], values, np.append(begins, len(initial)),
                    np.searchsorted(begins, written.bounds))


def template_runs(texts: DataFrame, wanted: np.ndarray | None = None,
                  short: Iterable[int] = range(1, RUN_WORDS)) -> DataFrame:
    """Runs of template words of (``id``, ``text``) rows: ``run`` (a hash), ``place``, ``slots`` and ``words``.

    ``form`` says what counts as a name, ``first`` and ``last`` are the words of the text that the run goes over, ``slots``
    the values behind the placeholders and ``words`` is the length of the text.  With ``wanted`` (sorted hashes), only runs among these are returned.

    A text of fewer than :data:`RUN_WORDS` template words, its ``parts``, is one run of its own.  With ``wanted``,
    the first of every such run of ``short`` parts is looked for in all texts.
    """
    sieve = np.zeros(1 << 22, dtype=bool)
    if wanted is not None:
        sieve[wanted & np.uint64(len(sieve) - 1)] = True

    kinds = [(form, mark, RUN_WORDS) for form, mark in _FORMS] + [(_PLAIN, np.uint64(0), parts) for parts in short]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, written, folded in cased_words(batch.column(1)):
                if not len(written.starts):
                    continue
                lines = {form: template(written, folded, form) for form, _ in _FORMS}
                for form, mark, parts in kinds:
                    line, whole = lines[form], parts < RUN_WORDS
                    runs = window_hashes(line.values if whole else line.words, parts) ^ mark
                    starts = np.arange(len(runs))
                    if wanted is not None:
                        starts = starts[sieve[runs & np.uint64(len(sieve) - 1)]]
                        starts = starts[np.isin(runs[starts], wanted)]
                    owner = np.searchsorted(line.bounds, starts, side="right") - 1
                    slot = np.zeros_like(line.slot) if whole else line.slot
                    slots_before = np.concatenate(([0], np.cumsum(slot)))
                    keep = ((starts + parts <= line.bounds[owner + 1])
                            & (2 * (slots_before[starts + parts] - slots_before[starts]) <= parts))
                    if whole and wanted is None:
                        keep &= np.diff(line.bounds)[owner] == parts
                    starts, owner = starts[keep], owner[keep]
                    if whole:
                        _, firsts = np.unique(np.stack((owner.view(np.uint64), runs[starts])), axis=1, return_index=True)
                        starts, owner = starts[firsts], owner[firsts]
                    values = [line.values[s:s + parts][slot[s:s + parts]].view(np.int64) for s in starts]
                    text_begins = written.bounds[owner]
                    yield pa.record_batch([
                        batch.column(0).take(pa.array(first + owner)), pa.array(np.full(len(starts), form), pa.int32()),
                        pa.array(runs[starts].view(np.int64)), pa.array(starts - line.bounds[owner]),
                        pa.array(line.begins[starts] - text_begins),
                        pa.array(line.begins[starts + parts] - 1 - text_begins),
                        pa.array(np.full(len(starts), parts)),
                        pa.array(values, pa.list_(pa.int64())), pa.array(np.diff(written.bounds)[owner])],
                        names=["id", "form", "run", "place", "first", "last", "parts", "slots", "words"])

    return texts.mapInArrow(find, _SCHEMA.format(kind=texts.schema["id"].dataType.simpleString()))


def find_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", block_runs: int = BLOCK_RUNS) -> DataFrame:
    """Pairs of a document and an item it holds, with ``covered`` words, ``item_words`` and ``new_values``.

    ``new_values`` counts the values that differ from the item's, in the copy that covers most of it.
    """
    spark = documents.sparkSession
    rows = lambda frame, key, text: frame.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id is not null")
    items_path, hits_path = run_dir(spark, "item-runs"), run_dir(spark, "document-runs")
    items = template_runs(rows(benchmark, item_column, item_text))
    items.write.parquet(items_path)
    items = spark.read.schema(items.schema).parquet(items_path)
    runs = items.select("run").distinct()
    short = [row["parts"] for row in items.filter(F.col("parts") < RUN_WORDS).select("parts").distinct().collect()]
    blocks = max(1, -(-runs.count() // block_runs))
    texts = rows(documents, id_column, text_column)
    for block in range(blocks):
        own = runs.filter(F.pmod("run", F.lit(blocks)) == block).toPandas()["run"].to_numpy(np.int64)
        hits = template_runs(texts, np.sort(own.view(np.uint64)), short)
        hits.write.mode("append").parquet(hits_path)
    hits = spark.read.schema(hits.schema).parquet(hits_path)

    met = hits.select("id", "run", F.col("place").alias("at"), F.col("slots").alias("values")).join(
        items.select("run", F.col("id").alias("item"), "form", "place",
                     F.struct("first", "last").alias("span"), "slots", "words"), "run")
    same = F.col("slots") == F.col("values")
    copies = met.groupBy("id", "item", "form", F.col("at") - F.col("place")).agg(
        F.max("words").alias("item_words"),
        F.collect_set("span").alias("spans"),
        F.collect_set(F.when(same, F.col("span"))).alias("same_spans"),
        F.array_distinct(F.flatten(F.collect_set(F.when(~same, F.arrays_zip("slots", "values"))))).alias("changes"))
    united = lambda lists: F.array_distinct(F.flatten(F.collect_set(lists)))
    pairs = copies.withColumn("copy", _held()).groupBy("id", "item", "form").agg(
        F.max("item_words").alias("item_words"), united("spans").alias("spans"),
        united("same_spans").alias("same_spans"), united("changes").alias("changes"), F.max("copy").alias("copy"))
    return (pairs.withColumn("held", F.coalesce("copy", _held())).filter("held is not null")
            .groupBy("id", "item").agg(F.max("item_words").alias("item_words"), F.max("held").alias("held"))
            .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "held.covered", "item_words",
                    (-F.col("held.fewer_values")).alias("new_values")))


def _held() -> Column:
    """What matching ``spans`` and ``changes`` of values amount to: NULL unless they make a copy.

    The words ``covered`` and, below zero, the number of new values; so the greatest is the closest copy.
    ``same_spans`` are those whose values are the item's; they can make a copy alone.
    """
    changed = F.size(F.filter("changes", lambda c: c["slots"] != c["values"]))
    steady = F.size("changes") == F.size(F.array_distinct(F.col("changes.slots")))

    def copy(spans: str, new_values: Column) -> Column:
        covered = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))))
        return F.when((covered >= COVERED_WORDS) | (covered >= COVERED_SHARE * F.col("item_words")),
                      F.struct(covered.alias("covered"), (-new_values).alias("fewer_values")))

    return F.greatest(copy("same_spans", F.lit(0)), F.when(steady, copy("spans", changed)))


def keep_clean(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that hold no benchmark item, with all their columns."""
    path, key = run_dir(documents.sparkSession, "contaminated"), "document key"
    # Rows without an id are told apart by their texts.
    keyed = documents.withColumn(key, F.coalesce(F.col(id_column).cast("string"), F.concat(F.lit("text "), F.sha2(text_column, 256))))
    found = find_items(keyed, benchmark, key, text_column).select(key).distinct()
    found.write.parquet(path)
    found = documents.sparkSession.read.schema(found.schema).parquet(path)
    return keyed.join(found, key, "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with that item."""
    return find_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                      spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
