"""Approximate jobs checked against exact answers computed with DuckDB on the same tables."""

from __future__ import annotations

import math

import pytest

from rowforge.plans import game, hr
from tests.oracle import duckdb_tables


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_active_players_within_tolerance(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    exact = dict(duckdb_tables(tables_dir).sql(
        "SELECT event_date, count(DISTINCT player_id) FROM game_activity GROUP BY 1").fetchall())
    got = {r["event_date"]: r["players_est"] for r in game.approx_daily_active_players(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for day, true_count in exact.items():
        allowed = 0.05 * true_count if true_count >= 1000 else max(0.05 * true_count, 2)
        assert abs(got[day] - true_count) <= allowed, (day, got[day], true_count)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_salary_quantiles_are_actual_salaries_near_the_exact_rank(spark, data_root, dataset):
    tables_dir = f"{data_root}/{dataset}"
    rows = duckdb_tables(tables_dir).sql(
        "SELECT dept_id, list_sort(list(salary)) FROM (SELECT DISTINCT emp_id, dept_id, salary FROM employees) "
        "WHERE salary IS NOT NULL GROUP BY dept_id").fetchall()
    exact = {dept: salaries for dept, salaries in rows}
    got = {r["dept_id"]: (r["p50"], r["p90"]) for r in hr.approx_salary_quantiles_by_dept(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for dept, salaries in exact.items():
        n = len(salaries)
        slack = max(1, math.floor(0.01 * n))
        for q, value in zip((0.5, 0.9), got[dept]):
            rank = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(salaries) if s == value]
            assert ranks, (dept, value)
            assert min(abs(r - rank) for r in ranks) <= slack, (dept, q, value)
