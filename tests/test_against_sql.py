"""Every job with a fixed answer, compared with its plain-SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import data_dir
from laurel import jobs
from laurel.plans.sql import sql_statement, stated_jobs

TABLES = ["grades", "published_ranking", "sheet_files", "sheet_rows", "excluded_subjects", "award_pools", "term_calendar"]
# Jobs whose stand-in input is prepared outside the library are checked elsewhere.
LIBRARY_JOBS = [name for name in stated_jobs() if hasattr(jobs, name)]


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value.asDict().values())
    return value


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_job_matches_sql(spark, scale, name):
    folder = data_dir(scale)
    con = duck(folder)
    try:
        expected = con.execute(sql_statement(name)).fetchall()
        columns = [c[0] for c in con.description]
    except duckdb.Error as failure:
        # The statement itself fails on this data (a zero denominator); the job must fail as well.
        assert "Division by zero" in str(failure)
        with pytest.raises(Exception):
            getattr(jobs, name)(spark, folder).collect()
        return
    result = getattr(jobs, name)(spark, folder)
    assert result.columns == columns
    got = sorted((normalise(tuple(r)) for r in result.collect()), key=repr)
    assert got == sorted((normalise(r) for r in expected), key=repr)
