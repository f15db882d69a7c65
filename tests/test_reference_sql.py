"""Jobs return what their SQL states."""

from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from helpers import norm, rounded
from orderlake.plans import jobs, reference_sql
from orderlake.streaming import jobs as stream_jobs

FRAGMENTS = {"MANDATORY_OK", "STAGED", "STAGING_COLS", "NUMBER", "TOKENS", "FEED_COLS", "TOKENS_NULLED", "RUNS", "FIRST_COPY"}
STATED = sorted(name for name in vars(reference_sql) if name.isupper() and name not in FRAGMENTS)


@pytest.mark.parametrize("name", STATED)
def test_job_returns_what_its_sql_states(spark, name):
    tables, con = data_dir("sf0.001"), duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("feed_rows", "landed_files", "upload_events", "lookup_requests"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables}/{table}.parquet')")
    job = getattr(jobs, name.lower(), None) or getattr(stream_jobs, name.lower())
    bag = lambda rows: Counter(rounded(tuple(norm(v) for v in row)) for row in rows)
    assert bag(job(spark, tables).collect()) == bag(con.execute(getattr(reference_sql, name)).fetchall())
