"""Exact top-k search by inner product: columnar branch and bound.

Vectors are scaled to integers and packed into blocks that are stored dimension by dimension.  A search
adds up the products of a few dimensions at a time for a whole block.  After each step the mass that is
left in the remaining dimensions (Cauchy-Schwarz on the rest of both vectors) bounds what a candidate can
still reach; candidates that can't enter the k best are dropped and the survivors compacted.

Queries are packed into blocks as well.  A task takes one block of queries through several blocks of candidates
and carries the k-th best score of every query along, so later blocks are pruned from the start.  Blocks are
shuffled once, when they are packed; tasks read the two sides where they lie, so what is written grows with the
vectors and not with the pairs of blocks.  A last aggregation keeps the k best rows of every query.

Vectors that are NULL or hold NULL, NaN or infinite components take no part, as queries or as candidates.
Shorter vectors count as filled up with zeros.  Equal scores are ranked by id.  Rows with a NULL id take no
part.  A query isn't its own candidate, nor are other rows with its id; a repeated query id is asked once,
with its smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 8192
TASK_BLOCKS = 8  # blocks of candidates that a task goes through
STEP = 16  # dimensions per step
EXACT_FLOAT = 2 ** 53

_BLOCK = "side int, n int, ids binary, columns binary"


def _pack(side: int, ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
    width = max((v.shape[1] for v in vectors), default=0)
    columns = np.hstack([np.pad(v, ((0, 0), (0, width - v.shape[1]))).T for v in vectors])
    numbers = np.concatenate(ids)
    return pa.record_batch([pa.array([side], pa.int32()), pa.array([len(numbers)], pa.int32()),
                            pa.array([numbers.tobytes()], pa.binary()),
                            pa.array([np.ascontiguousarray(columns).tobytes()], pa.binary())],
                           names=["side", "n", "ids", "columns"])


def _packed(side: int, block_rows: int):
    """Packs (id, array<long>) rows into blocks of up to ``block_rows`` vectors, one row per dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            column, numbers = batch.column(1), batch.column(0).to_numpy(zero_copy_only=False)
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            values = column.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for start in range(0, len(numbers), block_rows):
                part = slice(start, start + block_rows)
                matrix = np.zeros((len(numbers[part]), int(lengths[part].max(initial=0))), dtype=np.int64)
                inside = np.arange(matrix.shape[1]) < lengths[part, None]
                matrix[inside] = values[starts[part][0]:starts[part][-1] + lengths[part][-1]]
                if held and held + len(matrix) > block_rows:
                    yield _pack(side, ids, vectors)
                    ids, vectors, held = [], [], 0
                ids.append(numbers[part].astype(np.int64))
                vectors.append(matrix)
                held += len(matrix)
        if held:
            yield _pack(side, ids, vectors)

    return pack


def search_block(query: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray, own_id: int,
                 count: int, floor: float, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` best candidates of one block that reach at least ``floor``.

    ``columns`` has a row per dimension; ``rest`` has, for every step, the length of what each candidate has
    left from that step on.
    """
    alive = np.flatnonzero(ids != own_id)
    scores = np.zeros(len(alive), dtype=columns.dtype)
    for number, start in enumerate(range(0, len(columns), step)):
        block = columns[start:start + step]
        scores = scores + query[start:start + step] @ (block if len(alive) == columns.shape[1] else block[:, alive])
        if len(alive) > count and start + step < len(columns):
            left = query[start + step:].astype(np.float64)
            reach = np.sqrt(left @ left) * rest[number + 1, alive] * (1 + 1e-9) + 1e-6
            if len(alive) >= count:
                sure = scores - reach
                floor = max(floor, np.partition(sure, len(sure) - count)[len(sure) - count])
            keep = scores + reach >= floor
            alive, scores = alive[keep], scores[keep]
    if len(alive) > count:
        keep = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
        alive, scores = alive[keep], scores[keep]
    order = np.lexsort((ids[alive], -scores))[:count]
    return ids[alive][order], scores[order]


def _unpack(ids: bytes, columns: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, dtype=np.int64)
    return numbers, np.frombuffer(columns, dtype=np.int64).reshape(-1, len(numbers))


def top_matches(vectors: DataFrame, queries: DataFrame, count: int = 5, id_column: str = "vec_id",
                vector_column: str = "embedding", scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` highest inner products of every query: ``query_id``, ``rank`` (from 1), id, ``score``."""

    def whole_numbers(frame: DataFrame) -> DataFrame:
        vector = F.transform(vector_column, lambda x: x.cast("double"))
        finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (frame.filter(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
                .select(F.col(id_column).cast("long").alias("id"),
                        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kth: dict[bytes, np.ndarray] = {}  # per block of queries, the best scores so far, the lowest first
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                asked, questions = _unpack(row["q_ids"], row["q_columns"])
                best_so_far = kth.setdefault(row["q_ids"], np.full((len(asked), count), -np.inf))
                ids, columns = _unpack(row["ids"], row["columns"])
                width = min(len(questions), len(columns))
                questions, columns = questions[:width], columns[:width]
                peak = max(np.abs(columns).max(initial=0), np.abs(questions).max(initial=0))
                if float(peak) ** 2 * max(width, 1) < EXACT_FLOAT:  # then sums in floating point are exact
                    questions, columns = questions.astype(np.float64), columns.astype(np.float64)
                squares = np.square(columns, dtype=np.float64)
                rest = np.sqrt([squares[start:].sum(axis=0) for start in range(0, max(width, 1), STEP)])
                found = [search_block(np.ascontiguousarray(questions[:, i]), columns, rest, ids, own, count,
                                      best_so_far[i, 0], STEP) for i, own in enumerate(asked)]
                for i, (_, scores) in enumerate(found):
                    best_so_far[i] = np.sort(np.concatenate((best_so_far[i], scores)))[-count:]
                yield pa.record_batch([
                    pa.array(np.repeat(asked, [len(best) for best, _ in found]), pa.int64()),
                    pa.array(np.concatenate([best for best, _ in found]), pa.int64()),
                    pa.array(np.concatenate([scores for _, scores in found]).astype(np.int64), pa.int64()),
                ], names=["query_id", "id", "score"])

    spark = vectors.sparkSession
    rows = whole_numbers(vectors)
    blocks = max(1, -(-vectors.count() // block_rows))
    tasks = max(-(-blocks // TASK_BLOCKS), min(blocks, spark.sparkContext.defaultParallelism))
    candidates = rows.repartition(tasks).mapInArrow(_packed(0, block_rows), _BLOCK).select("ids", "columns")
    asked = (whole_numbers(queries).groupBy("id").agg(F.min("vector").alias("vector"))
             .repartition(max(1, -(-queries.count() // block_rows)))
             .mapInArrow(_packed(1, block_rows), _BLOCK)
             .select(F.col("ids").alias("q_ids"), F.col("columns").alias("q_columns")))
    # Blocks, not rows, are paired: one pair for every block_rows queries and block_rows candidates.
    found = candidates.crossJoin(asked).mapInArrow(meet, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, its five highest inner products among all other embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_matches(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
