"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector over hashed runs of three bytes.  Letters are lower-cased (a-z and
the accented Latin ones), everything else in ASCII counts as a space, and runs with two spaces are left out,
so digits, marks and capitals don't pull a text away from its language.  Every language has several centroids, found by clustering its training vectors, so one language may hold different kinds
of text.  A text gets the language of the centroid with the highest cosine.  If even that cosine is lower than
texts of its length have in every known language, the text is like none of them and isn't accepted.  Short texts
are far from everything, so the least cosine depends on the number of runs.  It is learned from pieces of many
lengths of one half of the training texts, judged by centroids of the other half.  Texts without any run, and all
texts if training has nothing for both halves, can't be judged so and are accepted.

Training uses a sample of at most about ``sample_rows`` labelled rows per language, spread over all of them
by a hash of the id; prediction reads every text in full.

NULL texts and texts without any letter get ``und`` with score 0 and aren't accepted.  Rows with a NULL
language or text teach nothing.  Without any usable training row every text gets ``und``.  Equal cosines go
to the language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.wordhash import slices, text_bytes

UNKNOWN = "und"
FEATURES = 1 << 12
CENTROIDS = 4
SAMPLE_ROWS = 600
PIECES = [1 << power for power in range(2, 15)]  # letters
OUTLIERS = 0.005  # share of a language's pieces that may be less near than the least cosine
MARGIN = 0.8  # of the cosine that the other pieces reach
SLICE_ROWS = 512

_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = ord(" ")
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


class LanguageModel(NamedTuple):
    """Languages (one entry per centroid), unit centroids, the weight of every feature, and the least cosines.

    ``least[i]`` is the least cosine of a text with 2 ** ``sizes[i]`` runs; between them it is interpolated.
    """

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray
    least: np.ndarray


def term_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed three-byte runs, a row per text, slice by slice."""
    data, offsets = text_bytes(column)
    for first, last in slices(offsets, most_rows=SLICE_ROWS):
        text = _LETTER[data[offsets[first]:offsets[last]]]
        # In UTF-8 the capitals from À to Þ are C3 80 to C3 9E; the small letters stand 32 further on.
        text[1:][(text[:-1] == 0xC3) & (text[1:] < 0x9F)] += np.uint32(32)
        owner = np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
        a, b, c = text[:-2], text[1:-1], text[2:]
        spaces = (a == 32).astype(np.int8) + (b == 32) + (c == 32)
        inside = (owner[:-2] == owner[2:]) & (spaces < 2)
        grams = (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77) + c * np.uint32(0xC2B2AE3D)) >> np.uint32(20)
        cells = owner[:-2][inside] * FEATURES + grams[inside]
        yield np.bincount(cells, minlength=(last - first) * FEATURES).reshape(-1, FEATURES)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts, dtype=np.float32) * weights
    return vectors / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-9)[:, None]


def _clustered(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of a spherical k-means that starts from vectors far from each other."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(np.argmin((vectors @ vectors[chosen].T).max(axis=1))))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        lengths = np.linalg.norm(sums, axis=1)
        centroids = sums[lengths > 0] / lengths[lengths > 0, None]
    return centroids


def train(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", id_column: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Learn from labelled rows; None if no row has both a text and a language."""
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).alias("lang")).filter("text is not null and lang is not null")
    totals = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not totals:
        return None
    share = F.lit(1.0)
    for language, total in totals.items():
        share = F.when(F.col("lang") == language, min(1.0, sample_rows / total)).otherwise(share)
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.astype(np.uint16 if row.max() < 1 << 16 else np.uint32).tobytes()
                      for counts in term_counts(batch.column(0)) for row in counts]
            yield pa.record_batch([batch.column(1), batch.column(2), pa.array(packed, pa.binary())],
                                  names=["lang", "half", "counts"])

    second = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 1
    found = sample.select("text", "lang", (~second).alias("half")).mapInArrow(
        count, "lang string, half boolean, counts binary").toPandas()
    if found.empty:
        return None
    counts = np.stack([np.frombuffer(c, np.uint16 if len(c) == 2 * FEATURES else np.uint32) for c in found["counts"]])
    names, half = found["lang"].to_numpy(), found["half"].to_numpy(bool)
    model = _fitted(counts, names, centroids)
    if not half.any():
        return model
    sizes, least = _least_cosines(sample.filter(second), _fitted(counts[half], names[half], centroids))
    return model._replace(sizes=sizes, least=least)


def _fitted(counts: np.ndarray, names: np.ndarray, centroids: int) -> LanguageModel:
    """Weights and centroids of texts in the languages ``names``; every text is near enough."""
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors, languages, centres = _vectors(counts, weights), [], []
    for language in sorted(set(names)):
        centres.append(_clustered(vectors[names == language], centroids))
        languages += [language] * len(centres[-1])
    return LanguageModel(languages, np.concatenate(centres), weights, np.zeros(1), np.zeros(1))


def _nearest(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the nearest centroid, its cosine and the number of runs; there must be a text at least."""
    found = []
    for counts in term_counts(column):
        scores = _vectors(counts, model.weights) @ model.centroids.T
        found.append((np.argmax(scores, axis=1), scores.max(axis=1), counts.sum(axis=1)))
    nearest, cosines, runs = map(np.concatenate, zip(*found))
    return nearest, np.clip(cosines.astype(float), 0, 1), runs


def _least_cosines(texts: DataFrame, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The least cosine by size (log2 of the runs) that pieces of known languages have to ``model``."""
    known = set(model.languages)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.is_in(batch.column(1), pa.array(sorted(known), pa.string())))
            for letters in PIECES if len(batch) else ():
                _, cosines, runs = _nearest(pc.utf8_slice_codeunits(batch.column(0), 0, letters), model)
                sizes = np.round(np.log2(np.maximum(runs, 1))).astype(np.int64)
                yield pa.record_batch([batch.column(1), pa.array(sizes), pa.array(cosines)],
                                      names=["lang", "size", "cosine"]).filter(pa.array(runs > 0))

    rows = (texts.select("text", "lang").mapInArrow(judge, "lang string, size long, cosine double")
            .groupBy("lang", "size").agg(F.percentile("cosine", F.lit(OUTLIERS)).alias("least"))
            .groupBy("size").agg(F.min("least").alias("least")).orderBy("size").collect())
    if not rows:
        return np.zeros(1), np.zeros(1)
    return np.array([float(r["size"]) for r in rows]), MARGIN * np.array([r["least"] for r in rows])


def classify(column: pa.Array, model: LanguageModel | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of every text, its cosine (0 to 1) and whether it is near enough."""
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if model is None or not len(column):
        return [UNKNOWN] * len(column), np.zeros(len(column)), np.zeros(len(column), dtype=bool)
    nearest, cosines, runs = _nearest(column, model)
    least = np.interp(np.log2(np.maximum(runs, 1)), model.sizes, model.least)
    accepted = lettered & ((cosines >= least) | (runs == 0))
    names = np.where(lettered, np.array(model.languages, dtype=object)[nearest], UNKNOWN)
    return names.tolist(), np.where(lettered, cosines, 0.0), accepted


def identify(documents: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text",
             held_out: Column | None = None) -> DataFrame:
    """Per document: id, ``held_out``, ``lang_pred``, ``score`` (cosine) and ``accepted`` (near enough)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, accepted = classify(batch.column(2), model)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(names, pa.string()),
                                   pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                  names=["id", "held_out", "lang_pred", "score", "accepted"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"),
                            (F.lit(False) if held_out is None else held_out).alias("held_out"),
                            F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, f"id {kind}, held_out boolean, lang_pred string, score double, accepted boolean"
                           ).withColumnRenamed("id", id_column)


def keep_identified(documents: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """The rows whose text is near enough to some language, with all their columns."""

    place = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classify(batch.column(place), model)[2], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def fold(id_column: str, folds: int) -> Column:
    """A row's fold, from the checksum of its id as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the labelled rows is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify(documents, train(documents.filter(~held_out)), held_out=held_out)
