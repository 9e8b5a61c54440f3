"""Periodic passages: stretches of a text that repeat a sequence of words over and over.

A run is a stretch of consecutive words with smallest period q -- words q apart are identical -- that holds at
least two periods and :data:`LEAST_WORDS` words, and that no neighbouring word extends.  All runs of a text are found:

1. In a run, every window of half the least length occurs again one period further.  Words that no repeated
   window covers are in no run, and in ordinary prose that is all of them.  What is left is searched exactly.
2. The first phase of a suffix sorter puts the suffixes into groups that start with the same Lyndon word, the
   longest one at that place.  It is run under an order of the words and under the reverse order.
3. Every run holds such a Lyndon word whose length is its period.  Each word found is extended to both sides as
   far as words one period apart agree, which gives the run.

The collapsed text keeps the first period of every run and drops its repetitions.  NULL texts count as empty.
Repeated rows are reported one by one.  A text is searched in one piece, in about 200 bytes for each word that
repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.llm.wordhash import hashed_words, window_hashes

LEAST_WORDS = 12
WINDOW = LEAST_WORDS // 2


def lyndon_lengths(symbols: list[int]) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each place.

    Groups of places are taken from the highest to the lowest.  Each place of a group is appended to the nearest
    lower place before it, and places that were extended alike move on together to a group of their own,
    right above the one they leave.
    """
    members: dict[int, list[int]] = {}
    for place, symbol in enumerate(symbols):
        members.setdefault(symbol, []).append(place)
    ordered = sorted(members)
    lower = dict(zip(ordered[1:], ordered))
    higher = dict(zip(ordered, ordered[1:]))
    length = dict.fromkeys(ordered, 1)
    fresh = ordered[-1] + 1 if ordered else 0
    group_of, before, done = list(symbols), list(range(-1, len(symbols) - 1)), bytearray(len(symbols))
    found = np.ones(len(symbols), dtype=np.int64)
    group = ordered[-1] if ordered else None
    while group is not None:
        places = [place for place in members.pop(group) if group_of[place] == group]
        for place in places:
            done[place] = 1
        appended: dict[int, int] = {}
        for place in places:
            earlier = before[place]
            while earlier >= 0 and done[earlier]:
                beyond = before[earlier]
                if beyond >= 0 and done[beyond]:
                    before[earlier] = before[beyond]
                earlier = beyond
            before[place] = earlier
            if earlier >= 0:
                appended[earlier] = appended.get(earlier, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for place, times in appended.items():
            moves.setdefault((times, group_of[place]), []).append(place)
        for times, old in sorted(moves, reverse=True):
            above = higher[old]
            lower[above] = higher[old] = fresh
            lower[fresh], higher[fresh] = old, above
            length[fresh] = length[old] + times * length[group]
            members[fresh] = moves[times, old]
            for place in members[fresh]:
                group_of[place] = fresh
            fresh += 1
        found[places] = length[group]
        group = lower.get(group)
    return found


def block_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... symbols: a number for the block that starts at each place, equal for equal blocks."""
    names = [symbols]
    while 2 << len(names) - 1 <= len(symbols):
        half, width = names[-1], 1 << len(names) - 1
        names.append(np.unique(half[:-width] * (half.max() + 1) + half[width:], return_inverse=True)[1])
    return names


def in_common(names: list[np.ndarray], first: np.ndarray, second: np.ndarray, onwards: bool) -> np.ndarray:
    """How many symbols agree from both places ``onwards``, or else before both; ``first`` lies before ``second``."""
    size, total = len(names[0]), np.zeros(len(first), dtype=np.int64)
    for level in range(len(names) - 1, -1, -1):
        width = 1 << level
        a, b = (first + total, second + total) if onwards else (first - total - width, second - total - width)
        inside = np.flatnonzero((b + width <= size) if onwards else (a >= 0))
        same = inside[names[level][a[inside]] == names[level][b[inside]]]
        total[same] += width
    return total


def runs_of(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs of a sequence of small numbers: rows of start, length and period, sorted by start and period."""
    names, places, found = block_names(symbols), np.arange(len(symbols)), []
    for ordered in (symbols, symbols.max(initial=0) - symbols):
        period = lyndon_lengths(ordered.tolist())
        ends = places + period
        start = places - in_common(names, places, ends, onwards=False)
        length = ends + in_common(names, places, ends, onwards=True) - start
        kept = length >= np.maximum(least, 2 * period)
        found.append(np.stack([start, length, period], axis=1)[kept])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _covered(windows: np.ndarray) -> np.ndarray:
    """Start and end of the stretches of words that are covered by windows which occur more than once."""
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return np.zeros((0, 2), dtype=np.int64)
    repeated = np.union1d(order[1:][same], order[:-1][same])
    breaks = np.flatnonzero(np.diff(repeated) > WINDOW) + 1
    return np.stack([repeated[np.concatenate(([0], breaks))],
                     repeated[np.concatenate((breaks - 1, [len(repeated) - 1]))] + WINDOW], axis=1)


def text_runs(words: list[bytes], windows: np.ndarray) -> np.ndarray:
    """All runs of a text, given its words and the hash of every window of :data:`WINDOW` words."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    for start, end in _covered(windows):
        if end - start >= LEAST_WORDS:
            numbers: dict[bytes, int] = {}
            symbols = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]], dtype=np.int64)
            found.append(runs_of(symbols) + [start, 0, 0])
    return np.concatenate(found)


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that repeat the first period of a run, joined by spaces."""
    if len(runs):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def find_runs(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, ``runs`` (``start``, ``length``, ``period`` in words, from 0; by start, then period) and
    ``collapsed``, the text with single spaces and without repetitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for part in hashed_words(batch.column(1)):
                windows, bounds = window_hashes(part.hashes, WINDOW), part.bounds
                found, collapsed = [], []
                for i in range(len(bounds) - 1):
                    words = (texts[part.first + i].as_py() or b"").split()
                    found.append(text_runs(words, windows[bounds[i]:max(bounds[i], bounds[i + 1] - WINDOW + 1)]))
                    collapsed.append(collapse(words, found[-1]))
                flat = np.concatenate(found)
                spans = pa.StructArray.from_arrays([pa.array(column) for column in flat.T.copy()],
                                                   names=["start", "length", "period"])
                ends = pa.array(np.concatenate(([0], np.cumsum([len(runs) for runs in found]))), pa.int32())
                yield pa.record_batch([batch.column(0).slice(part.first, len(found)), pa.ListArray.from_arrays(ends, spans),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], names=["id", "runs", "collapsed"])

    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema)
            .withColumnRenamed("id", id_column))


def summarize(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Per document of :func:`find_runs`: the number of runs, the longest one (``start``, ``length``, ``period`` and
    ``exponent_milli``, a thousand times the periods it holds), and SHA-256 digests of all runs and of the
    collapsed text.  Of equally long runs the first counts, then the one with the shorter period."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.floor(F.expr("1000 * longest.length div -longest.shorter")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
