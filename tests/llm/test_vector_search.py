"""Top matches equal a brute-force search."""

import math

import numpy as np

from rowforge.llm import vector_search
from rowforge.llm.vector_search import nearest_embeddings, top_matches


def _expected(rows, queries, count):
    usable = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query, vector in usable:
        if query in queries:
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, other in usable if i != query)
            out |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scored[:count])}
    return out


def test_odd_vectors(spark):
    chance = np.random.default_rng(3)
    rows = [(i, [float(x) for x in chance.normal(size=40)]) for i in range(120)]
    rows += [(200, None), (201, [None] + [1.0] * 39), (202, [float("nan")] * 40), (203, [float("inf")] * 40),
             (204, []), (205, [1.0]), (206, [3e6] * 40), (None, [1.0] * 40)]
    rows += [(300 + i, rows[0][1]) for i in range(9)]
    frame = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, score int")
    queries = {0, 7, 202, 204, 206, 301}
    got = top_matches(frame, frame.filter(frame.vec_id.isin(*queries)), block_rows=32)
    assert {tuple(r) for r in got.collect()} == _expected(rows, queries, 5)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(frame, frame.filter("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_matches(frame.limit(0), frame.limit(0)).count() == 0


def test_embeddings(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    got = {tuple(r) for r in nearest_embeddings(spark, sf001).collect()}
    assert got == _expected(rows, {i for i, _ in rows if i % 50 == 0}, 5)


def test_many_blocks_per_task(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TASK_BLOCKS", 100)
    chance = np.random.default_rng(4)
    rows = [(i, [float(x) for x in chance.integers(-2, 3, 24)]) for i in range(400)]  # few values, so many ties
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = frame.filter("vec_id % 9 = 0")
    got = top_matches(frame, asked, block_rows=16)
    assert {tuple(r) for r in got.collect()} == _expected(rows, {i for i, _ in rows if i % 9 == 0}, 5)
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Repartition" not in plan[:plan.index("Join Cross")]  # pairs of blocks aren't shuffled
