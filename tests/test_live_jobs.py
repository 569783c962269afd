"""Requests, outcomes, alerts, drift and replayed runs (rows written out below are made up for the tests)."""

import datetime as dt
import os

import duckdb
import pytest

from delaycast.operators import live
from delaycast.operators.drift import feature_drift
from delaycast.schemas import SILVER_SCHEMA
from delaycast.sources import runs

NOW = dt.datetime(2026, 3, 4)
REQUESTS = ("request_id bigint, requested_at timestamp, flight_iata string, airline_iata string, flight_date string, "
            "origin_airport string, dest_airport string, dep_time string, arr_time string, dep_delay string")


@pytest.fixture(scope="module")
def folder(tables):
    return os.path.join(tables, "sf0.001")


@pytest.fixture(scope="module")
def lookups(spark):
    routes = spark.createDataFrame([("HBF", "PLX", 900.0, 150.0, 4)], "origin_airport_code string, destination_airport_code string, "
                                   "avg_distance double, avg_elapsed_time double, sample_size bigint")
    return routes, spark.createDataFrame([("NV", "Novair Lines Inc.")], "airline_code string, history_name string")


def _request(number, flight="NV 12", airline="NV", date="2026-03-05", origin="HBF", dep_delay=None):
    return number, NOW, flight, airline, date, origin, "PLX", "0900", "1130", dep_delay


def test_requests_become_silver_rows(spark, lookups):
    rows = [_request(1, date="2020-12-25"), _request(1, date="2020-12-25"), _request(2, date="2031-07-02"), _request(3, date="soon")]
    silver = live.requests_to_silver(spark, spark.createDataFrame(rows, REQUESTS), *lookups)
    assert [(f.name, f.dataType) for f in silver.drop("request_id").schema] == [(f.name, f.dataType) for f in SILVER_SCHEMA]
    first, again, late = silver.orderBy("request_id").collect()
    assert first == again and (first.flight_year, first.is_holiday, first.season) == (2020, True, "Winter")
    assert (late.is_holiday, late.is_near_holiday, late.is_holiday_period) == (False, True, True)
    assert late.arrival_delay is None and late.distance == 900.0


def _score(batch, number, in_flight, arrival=None, day=dt.date(2026, 3, 5), hour=0):
    return (batch, NOW + dt.timedelta(hours=hour), "Air", "NV", number, "HBF", "PLX", day, 900, 0.0, 60.0, 300.0, arrival, 0.1, 0.1, in_flight, in_flight)


SCORES = ("batch_id long, scored_at timestamp, airline_name string, airline_code string, fl_number int, origin_airport_code string, "
          "destination_airport_code string, flight_date date, crs_dep_time int, dep_delay double, crs_elapsed_time double, distance double, "
          "arrival_delay double, rf_pre double, gbt_pre double, rf_in double, gbt_in double")


def test_drift_of_small_tables(spark):
    schema = "name string, flag boolean, minutes int"
    history = spark.createDataFrame([("a", True, 1), ("a", True, 2), ("b", False, 3), ("B", False, 4)], schema)
    now = spark.createDataFrame([("a", True, 3), ("c", True, 9)], schema)
    got = {r.feature: tuple(r)[1:] for r in feature_drift(history, now, ["name", "flag", "minutes"]).collect()}
    assert got == {"name": (4, 2, 0.5, 0.5), "flag": (4, 2, 0.5, None), "minutes": (4, 2, 0.5, None)}
    nothing = feature_drift(history, now.limit(0), ["name", "minutes"]).collect()
    assert {tuple(r)[1:] for r in nothing} == {(4, 0, None, None)}
