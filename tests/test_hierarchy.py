"""Totals below each row equal a walk over the tree, with cycles, shared branches and long chains."""

from __future__ import annotations

import random

import pytest

from rowforge.operators.hierarchy import descendant_totals


def _expected(rows):
    value = {i: v for i, _, v in rows}
    parent = {i: p for i, p, _ in rows}
    below = {i: set() for i in parent}
    for start in parent:
        above, seen = parent[start], set()
        while above in parent and above not in seen:
            seen.add(above)
            if above != start:
                below[above].add(start)
            above = parent[above]
    out = {}
    for i, members in below.items():
        values = [value[m] for m in members if value[m] is not None]
        out[i] = (len(members), len(values), sum(values) if values else None)
    return out


def _tree(kind):
    chance = random.Random(kind)
    if kind == "chain":
        return [(i, i - 1, i) for i in range(300)]
    if kind == "cycles":  # 1-2-3, 10 alone, 20-21, with branches and a long tail leading into them
        return [(1, 2, 5), (2, 3, None), (3, 1, 7), (10, 10, 1), (11, 10, 2), (20, 21, None), (21, 20, None), (4, 1, 9), (5, 4, 1),
                *[(100 + i, 99 + i if i else 21, i) for i in range(40)], (90, None, 3), (91, 90, None), (92, 999, 4)]
    return [(i, chance.choice([None, 999, *range(60)]), chance.choice([None, 1, 2, 30])) for i in range(60)]


@pytest.mark.parametrize("kind", ["chain", "cycles", "random"])
def test_descendant_totals_equal_a_walk(spark, kind):
    rows = _tree(kind)
    frame = spark.createDataFrame(rows, "id long, boss long, pay long")
    got = {r["id"]: (r["descendants"], r["with_value"], r["total"]) for r in descendant_totals(frame, "id", "boss", "pay").collect()}
    assert got == _expected(rows)


def test_no_rows(spark):
    assert descendant_totals(spark.createDataFrame([], "id long, boss long, pay long"), "id", "boss", "pay").collect() == []
