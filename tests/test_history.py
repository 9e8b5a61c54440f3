"""Versions of rows that arrive as full extracts (made-up people)."""

from __future__ import annotations

import datetime as dt

import pytest

from rowforge.operators.history import apply_extract, read_history

FIRST, SECOND, THIRD = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def test_versions_begin_and_end(spark, scratch):
    def extract(*rows):
        return spark.createDataFrame(rows, "id long, name string, pay long, other int")

    def versions():
        return sorted((tuple(r) for r in read_history(spark, scratch).collect()), key=lambda r: (r[0], r[3]))

    apply_extract(extract((1, "a", 5, 0), (1, "a", 5, 0), (2, None, None, 0), (3, "c", 1, 0)), scratch, "id", ["name", "pay"], FIRST)
    assert versions() == [(1, "a", 5, FIRST, None, True), (2, None, None, FIRST, None, True), (3, "c", 1, FIRST, None, True)]
    second = extract((1, "a ", 5, 0), (2, None, None, 9), (4, "d", 1, 0))
    for _ in range(2):
        apply_extract(second, scratch, "id", ["name", "pay"], SECOND)
        assert versions() == [(1, "a", 5, FIRST, SECOND, False), (1, "a ", 5, SECOND, None, True), (2, None, None, FIRST, None, True),
                              (3, "c", 1, FIRST, SECOND, False), (4, "d", 1, SECOND, None, True)]
    apply_extract(extract((3, "c", 1, 0), (2, None, 1, 0)), scratch, "id", ["name", "pay"], THIRD)
    after = versions()
    assert [r for r in after if r[0] == 3] == [(3, "c", 1, FIRST, SECOND, False), (3, "c", 1, THIRD, None, True)]
    assert [r[5] for r in after].count(True) == 2
    apply_extract(second, scratch, "id", ["name", "pay"], SECOND)  # was applied long ago
    assert versions() == after
    with pytest.raises(ValueError):
        apply_extract(second, scratch, "id", ["name", "pay"], dt.date(2024, 2, 15))
