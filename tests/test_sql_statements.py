"""Each job with a stated result against its DuckDB statement, on the small
tables and on the odd ones (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from shiftlens import jobs
from shiftlens.plans import sql_statement, sql_statement_names


@pytest.mark.parametrize("name", sql_statement_names())
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_job_matches_sql_statement(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql_statement(name))
