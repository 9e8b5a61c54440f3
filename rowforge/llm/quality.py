"""Text quality from a generalised additive model with pairwise interactions.

Every text is described by a few shares and averages (capitals, marks, repeated words and so on).  Each
feature is cut into bins, and the model is one table of score contributions per feature plus a few tables
for pairs of features.  The tables are learned by cyclic boosting: in turn, a shallow tree over the bins of
one feature is fitted to what the model still gets wrong and added to that feature's table in small steps.
The pairs are those that explain most of what the single features leave over.  Scoring looks up and adds
bins, for a whole batch at a time.

Training uses at most about ``sample_rows`` labelled texts, spread over all of them by a hash of the id.

NULL and empty texts have all features at 0 and get the score learned for such texts.  Repeated labels of a
document count once, as the lowest.  Without any usable label every text gets the score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.llm.wordhash import hashed_words, text_bytes

SAMPLE_ROWS = 20_000
CUTOFF = 0.3
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
STEP = 0.1
LEAVES = 4

_CLASSES = {
    "capitals": range(ord("A"), ord("Z") + 1),
    "digits": range(ord("0"), ord("9") + 1),
    "points": map(ord, ".,;:?'\"-()"),
    "bars": map(ord, "|"),
    "marks": map(ord, "!#$%&*+/<=>@[\\]^_`{}~"),
    "newlines": map(ord, "\n"),
    "beyond ascii": range(128, 256),
}
_MEMBERS = [np.isin(np.arange(256), list(members)) for members in _CLASSES.values()]
FEATURES = [*_CLASSES, "words", "word length", "repeats of the last word", "different words"]


class QualityModel(NamedTuple):
    """Bin edges per feature, tables per feature, and (first, second, table) for every pair; all in log odds."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]


def features(column: pa.Array) -> np.ndarray:
    """A row of :data:`FEATURES` for every text."""
    data, offsets = text_bytes(column)
    rows = []
    for words in hashed_words(column):
        count = len(words.bounds) - 1
        bounds = offsets[words.first:words.first + count + 1]
        text, ends = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        lengths = np.maximum(np.diff(ends), 1)
        totals = np.diff(words.bounds)
        found = np.zeros((count, len(FEATURES)))
        for place, members in enumerate(_MEMBERS):
            found[:, place] = np.diff(np.concatenate(([0], np.cumsum(members[text])))[ends]) / lengths
        same = np.concatenate(([False], words.hashes[1:] == words.hashes[:-1]))[:len(words.hashes)]
        repeats = np.diff(np.concatenate(([0], np.cumsum(same)))[words.bounds])
        different = [len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        found[:, -4] = np.log1p(totals)
        found[:, -3] = np.where(totals, lengths / np.maximum(totals, 1), 0)
        found[:, -2] = repeats / np.maximum(totals, 1)
        found[:, -1] = np.array(different) / np.maximum(totals, 1)
        rows.append(found)
    return np.concatenate(rows) if rows else np.zeros((0, len(FEATURES)))


def _tree(slopes: np.ndarray, weights: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """The step of every bin from a tree over ordered bins: the best cut is made until there are ``leaves`` runs."""

    def gain(slope, weight):
        return slope ** 2 / (weight + 1)

    runs = [(0, len(slopes))]
    while len(runs) < leaves:
        best = (1e-9, None, 0)
        for run in runs:
            left_slope, left_weight = np.cumsum(slopes[run[0]:run[1]])[:-1], np.cumsum(weights[run[0]:run[1]])[:-1]
            slope, weight = slopes[run[0]:run[1]].sum(), weights[run[0]:run[1]].sum()
            gains = gain(left_slope, left_weight) + gain(slope - left_slope, weight - left_weight) - gain(slope, weight)
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), run, run[0] + 1 + int(np.argmax(gains)))
        if best[1] is None:
            break
        runs.remove(best[1])
        runs += [(best[1][0], best[2]), (best[2], best[1][1])]
    steps = np.zeros(len(slopes))
    for start, end in runs:
        steps[start:end] = slopes[start:end].sum() / (weights[start:end].sum() + 1)
    return steps


def _pair_tree(slopes: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts one feature once and then each side along the other feature; with its gain."""
    best = (-1.0, np.zeros_like(slopes))
    for axis in (0, 1):
        s, w = (slopes, weights) if axis == 0 else (slopes.T, weights.T)
        for cut in range(1, len(s)):
            steps = np.vstack([np.tile(_tree(s[part].sum(axis=0), w[part].sum(axis=0), 2), (len(s[part]), 1))
                               for part in (slice(0, cut), slice(cut, None))])
            value = float((steps * s).sum() - (steps ** 2 * w).sum() / 2)
            if value > best[0]:
                best = (value, steps if axis == 0 else steps.T)
    return best


def fit(described: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn the tables from feature rows and their labels (0 or 1)."""
    cut = lambda count: [np.unique(np.quantile(f, np.linspace(0, 1, count + 1)[1:-1])) for f in described.T]
    edges, coarse = cut(BINS), cut(PAIR_BINS)
    bins = [np.searchsorted(e, f, side="right") for e, f in zip(edges, described.T)]
    wide = [np.searchsorted(e, f, side="right") for e, f in zip(coarse, described.T)]
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    odds, tables = np.full(len(labels), base), np.zeros((len(edges), BINS))
    for _ in range(ROUNDS):
        for place, own in enumerate(bins):
            chance = 1 / (1 + np.exp(-odds))
            step = STEP * _tree(np.bincount(own, labels - chance, BINS), np.bincount(own, chance * (1 - chance), BINS))
            tables[place] += step
            odds += step[own]

    def pair_tree(first, second):
        chance = 1 / (1 + np.exp(-odds))
        cell = wide[first] * PAIR_BINS + wide[second]
        grid = lambda values: np.bincount(cell, values, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
        return *_pair_tree(grid(labels - chance), grid(chance * (1 - chance))), cell

    ranked = sorted(((pair_tree(a, b)[0], a, b) for a in range(len(edges)) for b in range(a)), reverse=True)[:PAIRS]
    pairs = [(a, b, np.zeros((PAIR_BINS, PAIR_BINS))) for _, a, b in ranked]
    for _ in range(ROUNDS // 5):
        for a, b, table in pairs:
            _, steps, cell = pair_tree(a, b)
            table += STEP * steps
            odds += STEP * steps.ravel()[cell]
    return QualityModel(base, edges, tables, coarse, pairs)


def scores(described: np.ndarray, model: QualityModel | None) -> np.ndarray:
    """The chance (0 to 1) that each described text is good."""
    if model is None:
        return np.full(len(described), 0.5)
    odds = np.full(len(described), model.base)
    for edges, table, values in zip(model.edges, model.tables, described.T):
        odds += table[np.searchsorted(edges, values, side="right")]
    wide = [np.searchsorted(edges, values, side="right") for edges, values in zip(model.coarse, described.T)]
    for first, second, table in model.pairs:
        odds += table[wide[first], wide[second]]
    return 1 / (1 + np.exp(-odds))


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Learn from the labelled documents; None if there are none."""
    marked = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .filter("id is not null and label is not null"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    sample = (marked.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("id").agg(F.min("label").alias("label")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column(1)).tolist()
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])

    # About sample_rows pairs of an id and a label, whatever the size of the tables.
    found = (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
             .join(F.broadcast(sample), "id").select("label", "text")
             .mapInArrow(describe, "label double, features array<double>").toPandas())
    return None if found.empty else fit(np.array(found["features"].tolist()), found["label"].to_numpy())


def score_documents(documents: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                    text_column: str = "text", held_out: Column | None = None) -> DataFrame:
    """Per document: id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from :data:`CUTOFF` on)."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores(features(batch.column(2)), model))],
                                  names=["id", "held_out", "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"),
                            (F.lit(False) if held_out is None else held_out).alias("held_out"),
                            F.col(text_column).alias("text"))
    return (rows.mapInArrow(score, f"id {kind}, held_out boolean, score double").withColumnRenamed("id", id_column)
            .withColumn("predicted", (F.col("score") >= CUTOFF).cast("int")))


def keep_good(documents: DataFrame, model: QualityModel | None, text_column: str = "text") -> DataFrame:
    """The rows whose text scores at least :data:`CUTOFF`, with all their columns."""
    place = documents.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(features(batch.column(place)), model) >= CUTOFF))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the labels is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    return score_documents(documents, train(documents, labels.filter(fold != 0)),
                           held_out=F.coalesce(fold == 0, F.lit(False)))
