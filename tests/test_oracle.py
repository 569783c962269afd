"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from delaycast.plans import jobs
from delaycast.plans.oracle import ORACLE_SQL

TABLES = ["flight_records", "feed_responses", "flight_requests", "flight_scores", "delay_matrix"]


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = os.path.join(tables, "sf0.01")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con, folder


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, duck, name):
    con, folder = duck
    want = [tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall()]
    got_df = getattr(jobs, name)(spark, folder)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert len(g) == len(w)
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
