"""Track records of scheduled flights against SQL, and on odd rows made up for the test."""

import os

import duckdb
import pytest

from delaycast.operators import reliability
from delaycast.operators.reliability import TRACK_RECORD_SQL, track_record
from delaycast.plans import jobs
from delaycast.schemas import RAW_FLIGHT_SCHEMA


def test_records_match_sql(spark, tables):
    folder = os.path.join(tables, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_records AS SELECT * FROM read_parquet('{folder}/flight_records.parquet')")
    want = {r[:4]: r[4:] for r in con.execute(TRACK_RECORD_SQL).fetchall()}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.flight_track_record(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, values in got.items():
        assert values == pytest.approx(want[key], abs=1e-9), key


def test_unknown_delays_and_spellings(spark):
    nan = float("nan")
    rows = [{"AIRLINE_CODE": code, "FL_NUMBER": n, "ORIGIN": "A", "DEST": "B", "CANCELLED": c, "ARR_DELAY": d}
            for code, n, c, d in [(" nv", 1, 0.0, 10.0), ("NV", 1, 0.0, 10.0), ("NV", 1, 0.0, 20.0), ("NV", 1, 1.0, None), ("NV", 1, 0.0, nan), ("NV", 2, 1.0, None)]]
    got = {r.fl_number: tuple(r)[4:] for r in track_record(spark.createDataFrame([tuple(r.get(f.name) for f in RAW_FLIGHT_SCHEMA) for r in rows], RAW_FLIGHT_SCHEMA)).collect()}
    assert got == {1: (4, 0.25, 0.0, 2, 0.5, 15.0, 19.0), 2: (1, 1.0, 0.0, 0, None, None, None)}


def test_tasks_grow_with_the_history(spark, tables, monkeypatch):
    """More rows are dealt to more tasks, and repeated rows still count once."""
    monkeypatch.setattr(reliability, "ROWS_PER_TASK", 1000)
    raw = jobs.raw_flights(spark, os.path.join(tables, "sf0.001"))
    twice = track_record(raw.unionByName(raw))
    plan = twice._jdf.queryExecution().executedPlan().toString()
    assert f", {2 * raw.count() // 1000 + 1}), REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 2
    assert sorted(map(str, twice.collect())) == sorted(map(str, track_record(raw).collect()))
