"""Each query with reference SQL returns the same rows as DuckDB running it."""

import duckdb
import pytest

from helpers import same_rows
from tabforge.plans import features, jobs, modeling, preprocessing, profiling
from tabforge.plans.reference_sql import reference_sql

MODULES = [profiling, preprocessing, modeling, features, jobs]
TABLES = ["observations", "new_observations", "predictions", "csv_lines", "preprocess_state"]


def query_function(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf01):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, sf01, duck, name):
    got = query_function(name)(spark, sf01).collect()
    want = duck.execute(reference_sql()[name]).fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want)
