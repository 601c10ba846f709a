"""Each job with stating SQL returns exactly what the SQL returns.

The SQL (DuckDB, over the raw Parquet tables) states each result
independently of the Spark plan; comparison ignores row order. Where the
input breaks a rule that must stop the job (an indicator row with neither
year nor month has no period), the SQL fails and so must the job.
"""

from __future__ import annotations

import duckdb
import pytest

from celltally import jobs
from celltally.sql import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    try:
        names, expected = duckdb_rows(source, ORACLES[name])
    except duckdb.ConversionException:
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, source).collect()
        return
    result = getattr(jobs, name)(spark, source)
    assert_same_rows(result, names, expected)
