"""Jobs whose result a DuckDB statement can state, compared on the small and the odd tables."""

import duckdb
import pytest

from starlens import jobs
from starlens.oracles import oracle_statements
from starlens.schemas import INPUT_SCHEMAS
from tests.compare import assert_same_rows

NAMES = sorted(oracle_statements())


def _duck(tables_dir: str):
    con = duckdb.connect()
    for t in INPUT_SCHEMAS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    expected = _duck(tables_dir).execute(oracle_statements()[name]).df()
    got = getattr(jobs, name)(spark, tables_dir).toPandas()
    assert_same_rows(expected, got)
