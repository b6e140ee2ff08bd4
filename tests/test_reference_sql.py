"""Every report with a reference SQL returns the same rows as DuckDB on the same tables.

Runs on the small scale and on the odd tables (nulls, repeated rows and
repeated keys). Columns are compared by name and position; rows as multisets,
floats to six decimals.
"""

from __future__ import annotations

import pytest

from tests.oracle import diff, duckdb_rows, normalise, reference_names, reference_sql, spark_rows
from tillroll import jobs


REPORTS = [name for name in reference_names() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_dir

    source = data_dir(folder)
    exp_cols, exp_rows = duckdb_rows(reference_sql(name), source)
    got_cols, got_rows = spark_rows(getattr(jobs, name)(spark, source))
    assert got_cols == exp_cols
    expected, actual = normalise(exp_rows), normalise(got_rows)
    assert expected == actual, diff(expected, actual)
