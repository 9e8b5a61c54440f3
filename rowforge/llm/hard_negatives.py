"""Hard negatives for contrastive training, mined exactly with packed R-trees.

For every anchor, the most similar rows of its own label are its positives.  The hard negatives of a positive are
the most similar rows of other labels whose score lies within a window below the positive's score: near enough
to be hard, far enough not to be unlabelled positives.  Scores are inner products of vectors scaled to integers.

Each task packs the vectors it reads into R-trees, sort-tile-recursively: by label, then by one coordinate after
the other.  The bounding boxes of the tree give an interval for every product of coordinates and so for the
score of everything inside.  A queue takes the boxes with the highest possible score first.  Boxes outside
the window, without a fitting label or strictly below the last of the best rows found so far are left out.
A task carries what it has found from tree to tree and hands on the best rows of each anchor only, so the vectors
themselves are never shuffled for the search.  Anchors go to the tasks in portions of :data:`PORTION_BYTES`.

Rows take no part if their id, label or vector is NULL or the vector holds NULL, NaN or infinite components.
Shorter vectors count as filled up with zeros.  Equal scores are ranked by id.  An anchor is matched with no row
of its own id; a repeated anchor is asked once, with its smallest label and vector.  Scores must fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowforge.session import run_dir, shared_dir

SCALE = 256
LEAF = 256  # vectors in a leaf
FAN_OUT = 8  # boxes in a box
PORTION_BYTES = 32 << 20
EXACT_FLOAT = 2 ** 53
_ANY = 2 ** 63 - 1


class Tree(NamedTuple):
    """Vectors in tree order; per level, leaves first, the corners of its boxes and their lowest and highest label."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def _tiled(rows: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """The rows, sorted by the first column, cut into slabs, and each slab tiled by the other columns."""
    leaves = -(-len(rows) // LEAF)
    if leaves <= 1 or not columns:
        return rows
    rows = rows[np.argsort(columns[0][rows], kind="stable")]
    left = min(len(columns), max(1, leaves.bit_length() - 1))  # more columns would leave nothing to cut
    slab = LEAF * -(-leaves // max(2, round(leaves ** (1 / left))))
    return np.concatenate([_tiled(rows[start:start + slab], columns[1:]) for start in range(0, len(rows), slab)])


def pack(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
    """Pack vectors into a tree whose leaves are full."""
    order = _tiled(np.arange(len(ids)), [labels, *vectors.T])
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    low, high, least, most, boxes, step = vectors, vectors, labels, labels, [], LEAF
    while not boxes or len(low) > 1:
        starts = np.arange(0, len(low), step)
        low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
        least, most = np.minimum.reduceat(least, starts), np.maximum.reduceat(most, starts)
        boxes.append((low, high, least, most))
        step = FAN_OUT
    return Tree(ids, labels, vectors, boxes)


def score_intervals(anchors: np.ndarray, tree: Tree) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level: the lowest and the highest score that each anchor can have in each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high, _, _ in tree.boxes]


def best_within(tree: Tree, intervals: list[tuple[np.ndarray, np.ndarray]], scores: dict[int, np.ndarray], anchor: np.ndarray,
                own_id: int, label: int, same: bool, low: int, high: int, count: int,
                best: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ``count`` best (negative score, id) of the ``best`` so far and the tree.

    ``intervals`` are those of this anchor; ``scores`` remembers its products with whole leaves.
    """
    fitting = []
    for (lowest, highest), (_, _, least, most) in zip(intervals, tree.boxes):
        fits = (least <= label) & (label <= most) if same else (least != label) | (most != label)
        fitting.append(fits & (highest >= low) & (lowest <= high))
    top = len(tree.boxes) - 1
    queue = [(-intervals[top][1][box], top, box) for box in np.flatnonzero(fitting[top]).tolist()]
    heapify(queue)
    while queue:
        least_negative, level, box = heappop(queue)
        if len(best) == count and least_negative > best[-1][0]:
            break
        if level:
            inside = range(box * FAN_OUT, min((box + 1) * FAN_OUT, len(fitting[level - 1])))
            for child in inside:
                if fitting[level - 1][child]:
                    heappush(queue, (-intervals[level - 1][1][child], level - 1, child))
            continue
        part = slice(box * LEAF, (box + 1) * LEAF)
        if box not in scores:
            scores[box] = tree.vectors[part] @ anchor
        found, ids = scores[box], tree.ids[part]
        floor = max(low, -best[-1][0]) if len(best) == count else low
        hits = np.flatnonzero((found >= floor) & (found <= high) & ((tree.labels[part] == label) == same) & (ids != own_id))
        if len(hits):
            hits = hits[np.lexsort((ids[hits], -found[hits]))[:count]]
            best = sorted([*best, *zip((-found[hits]).astype(np.int64).tolist(), ids[hits].tolist())])[:count]
    return best


def _matrix(column: pa.Array) -> np.ndarray:
    """An array<long> column as a matrix, shorter rows filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), int(lengths.max(initial=0))), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _same_width(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the narrower one, as floats if all products are exact in them."""
    width = min(first.shape[1], second.shape[1])
    first, second = first[:, :width], second[:, :width]
    peak = float(np.abs(first).max(initial=0)) * float(np.abs(second).max(initial=0))
    return (first.astype(np.float64), second.astype(np.float64)) if peak * max(width, 1) < EXACT_FLOAT else (first, second)


def _best_rows(rows: DataFrame, asked: DataFrame, same: bool, count: int) -> DataFrame:
    """For each of the ``windows`` (``low``, ``high``) of every anchor, the ``count`` best rows whose label is the
    ``same``, or another: ``anchor_id``, ``low``, ``high``, ``rank``, ``id``, ``score``."""
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "matches")
    schema = "anchor_id long, low long, high long, id long, score long"
    size = asked.agg(F.sum(8 * (F.size("vector") + 2 * F.size("windows") + 2))).first()[0] or 0
    portions = -(-size // PORTION_BYTES)
    for portion in range(portions):
        anchors = asked.filter(F.pmod(F.xxhash64("id"), F.lit(portions)) == portion).toArrow().combine_chunks()
        if not anchors.num_rows:
            continue
        windows = [[(w["low"], w["high"]) for w in row] for row in anchors["windows"].to_pylist()]
        sent = spark.sparkContext.broadcast((anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                             _matrix(anchors["vector"].combine_chunks()), windows))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own_ids, labels, vectors, windows = sent.value
            best: dict[tuple[int, int, int], list[tuple[int, int]]] = {}
            for batch in filter(len, batches):
                asking, matrix = _same_width(vectors, _matrix(batch.column(2)))
                tree = pack(batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix)
                intervals = score_intervals(asking, tree)
                for i, (own_id, label) in enumerate(zip(own_ids, labels)):
                    own, scores = [(lowest[i], highest[i]) for lowest, highest in intervals], {}
                    for low, high in windows[i]:
                        best[own_id, low, high] = best_within(tree, own, scores, asking[i], own_id, label, same, low, high,
                                                              count, best.get((own_id, low, high), []))
            found = [(*key, number, -negative) for key, rows in best.items() for negative, number in rows]
            columns = np.array(found, dtype=np.int64).reshape(-1, 5).T.copy()
            yield pa.record_batch([pa.array(c) for c in columns], names=["anchor_id", "low", "high", "id", "score"])

        rows.mapInArrow(search, schema).write.mode("append").parquet(path)
        sent.destroy()
    if not portions:
        spark.createDataFrame([], schema).write.parquet(path)
    order = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "id")
    return (spark.read.schema(schema).parquet(path).withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= count))


def _percent(score: str, share: int) -> Column:
    """``share`` percent of a score, rounded down, in whole numbers."""
    return F.expr(f"({score} * {share} - pmod({score} * {share}, 100)) div 100")


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least_share: int = 50,
         most_share: int = 95, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
         scale: int = SCALE) -> DataFrame:
    """The hard negatives of every positive of the rows that fulfil ``anchors``.

    Negatives score at least ``least_share`` and at most ``most_share`` percent of the positive's score.  Columns:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    vector = F.transform(vector_column, lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
            .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"), anchors.alias("is_anchor"))
            .repartition(2 * spark.sparkContext.defaultParallelism).checkpoint())  # a checkpoint keeps the partitions
    asked = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    rows = rows.select("id", "label", "vector")

    everything = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    alike = _best_rows(rows, asked.withColumn("windows", everything), True, positives)
    alike = alike.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
                         (-_percent("-score", least_share)).alias("low"), _percent("score", most_share).alias("high")).filter("low <= high")
    windows = alike.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    unlike = _best_rows(rows, asked.join(windows, "id"), False, negatives)
    return alike.join(unlike, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
