"""Mined negatives equal those of scoring every pair."""

import math
import random

import numpy as np
import pytest

from rowforge.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, id int"


def _expected(rows, is_anchor, positives=5, negatives=3):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, *_ in rows
              if i is not None and v is not None and label is not None
              and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, vector, label in usable:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in usable if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out |= {(anchor, positive_id, rank, i, -positive, -score)
                    for rank, (score, i, _) in enumerate(fitting[:negatives], 1)}
    return out


@pytest.mark.parametrize("portion_bytes", [32 << 20, 2000])
def test_equal_scoring_every_pair(spark, monkeypatch, portion_bytes):
    monkeypatch.setattr(hard_negatives, "PORTION_BYTES", portion_bytes)
    chance = random.Random(4)
    rows = [(i, [chance.gauss(0.3, 0.5) for _ in range(5)], chance.randrange(4), "x", 0) for i in range(700)]
    rows += [(700 + i, [0.5, 0.25, 0.5, 0.0, 0.5], i % 3, "x", 0) for i in range(60)]  # ties
    rows += [(800, None, 1, "x", 0), (801, [1.0, None], 1, "x", 0), (802, [float("nan")], 1, "x", 0), (803, [1.0], None, "x", 0),
             (804, [float("inf")], 1, "x", 0), (805, [], 1, "x", 0), (810, [2.0, 1.0], 1, "x", 0), (None, [1.0], 1, "x", 0),
             (820, [3e6] * 5, 2, "x", 0), (821, [2e6] * 6, 1, "x", 0)]  # short, long and huge ones
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), hard_negatives.F.col("vec_id") % 10 == 0).collect()
    expected = _expected(rows, lambda i: i % 10 == 0)
    assert len(got) == len(expected) > 500 and {tuple(r) for r in got} == expected


def test_boxes_hold_their_vectors_and_bound_their_scores():
    random_state = np.random.default_rng(1)
    labels, vectors = random_state.integers(0, 5, 5000), random_state.integers(-50, 50, (5000, 7))
    tree = hard_negatives.pack(np.arange(5000), labels, vectors)
    assert sorted(tree.ids) == list(range(5000)) and (tree.vectors == vectors[tree.ids]).all()
    anchors = random_state.integers(-50, 50, (20, 7))
    scores, size = anchors @ tree.vectors.T, hard_negatives.LEAF
    for (lowest, highest), (_, _, least, most) in zip(hard_negatives.score_intervals(anchors, tree), tree.boxes):
        for box in range(len(least)):
            part = slice(box * size, (box + 1) * size)
            assert (lowest[:, box, None] <= scores[:, part]).all() and (scores[:, part] <= highest[:, box, None]).all()
            assert (least[box], most[box]) == (tree.labels[part].min(), tree.labels[part].max())
        size *= hard_negatives.FAN_OUT
    assert len(tree.boxes[-1][0]) == 1


def test_without_rows_anchors_or_partners(spark):
    frame = spark.createDataFrame([(10, [1.0], 1, "x", 0), (11, [1.0], 2, "x", 0)], SCHEMA)
    assert hard_negatives.mine(frame, hard_negatives.F.lit(True)).collect() == []
    assert hard_negatives.mine(frame, hard_negatives.F.lit(False)).collect() == []
    assert hard_negatives.mine(frame.limit(0), hard_negatives.F.lit(True)).collect() == []
