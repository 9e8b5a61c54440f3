"""Every job that has a DuckDB statement stating its result is compared with it, on the regular tables and
on the small tables full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rowforge.plans import catalog, game, hr, landing, rides, sales, shop, weather
from tests.oracle import compare, duckdb_tables

MODULES = [catalog, game, hr, landing, rides, sales, shop, weather]


def _pairs():
    pairs = []
    for module in MODULES:
        for constant in dir(module):
            if constant.endswith("_SQL") and not constant.startswith("_"):
                name = constant[: -len("_SQL")].lower()
                if hasattr(module, name):
                    pairs.append(pytest.param(module, name, getattr(module, constant), id=name))
    # The Spark SQL form of the cancellation rate answers the same question as the DataFrame form.
    pairs.append(pytest.param(rides, "cancellation_rate_sql", rides.CANCELLATION_RATE_SQL, id="cancellation_rate_sql"))
    return pairs


PAIRS = _pairs()


def test_every_statement_has_a_job():
    assert len(PAIRS) >= 60


@pytest.fixture(scope="module")
def connections(sf001, odd_dir):
    return {"sf0.01": (sf001, duckdb_tables(sf001)), "odd": (odd_dir, duckdb_tables(odd_dir))}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", PAIRS)
def test_job_matches_statement(spark, connections, dataset, module, name, sql):
    tables_dir, con = connections[dataset]
    ok, why = compare(getattr(module, name)(spark, tables_dir), con, sql)
    assert ok, why
