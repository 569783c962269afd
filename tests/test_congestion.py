"""Delays at the origin before departure, against SQL and on odd rows made up for the test."""

import os
from datetime import date

import duckdb

from delaycast.operators.congestion import RECENT_DELAYS_SQL, recent_airport_delays
from delaycast.plans import jobs
from delaycast.schemas import RAW_FLIGHT_SCHEMA


def in_order(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=str)


def test_figures_match_sql(spark, tables):
    folder = os.path.join(tables, "sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW flight_records AS SELECT * FROM read_parquet('{folder}/flight_records.parquet')")
    want, got = con.execute(RECENT_DELAYS_SQL).fetchall(), jobs.recent_airport_delays(spark, folder).collect()
    assert in_order(got) == in_order(want)
    assert any(r.recent_departures for r in got)


def test_edges_of_the_window(spark):
    nan, day, eve = float("nan"), date(2023, 5, 2), date(2023, 5, 1)
    flights = [  # number, origin, date, scheduled, delay
        (1, "A", day, 100, 500.0),   # due at 1:00, left much later
        (2, "A", eve, 2300, 0.0),    # exactly two hours before flight 1
        (3, " a", eve, 2400, 15.0),  # midnight, left at 0:15
        (3, "A", eve, 2400, 15.0),   # the same row in another spelling
        (4, "A", day, 105, -5.0),    # left at 1:00: not before flight 1, and within its own window
        (5, "A", eve, 2259, 0.0),    # a minute too early for flight 1
        (6, "B", day, 30, 0.0),      # another airport
        (7, "A", day, 30, nan), (8, "A", day, 30, None), (9, "A", None, 30, 0.0),
    ]
    rows = [{"AIRLINE_CODE": "X", "FL_NUMBER": n, "ORIGIN": o, "DEST": "C", "FL_DATE": d, "CRS_DEP_TIME": t, "DEP_DELAY": m} for n, o, d, t, m in flights]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in RAW_FLIGHT_SCHEMA) for r in rows], RAW_FLIGHT_SCHEMA)
    got = {r.fl_number: tuple(r)[6:] for r in recent_airport_delays(raw).collect()}
    assert got[1] == (2, 7.5, 0.5) and got[4] == (1, 15.0, 1.0)
    assert got[6] == (0, None, None) and got[9] == (None, None, None)
    assert got[7] == got[8] == (3, 5.0, 1 / 3)
