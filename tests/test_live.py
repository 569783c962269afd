"""Edge rows of the live feed and typed requests (all rows below are made up for the tests)."""

import datetime as dt

from delaycast.operators import live
from delaycast.schemas import FEED_SCHEMA

ROUTES_DDL = "origin_airport_code string, destination_airport_code string, avg_distance double, avg_elapsed_time double, sample_size bigint"
NAMES_DDL = "airline_code string, history_name string"


def _feed(spark, elements, error=None):
    row = (1, dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 1, 10, 1), None, None, None, error, elements)
    return spark.createDataFrame([row], FEED_SCHEMA)


def _element(number, iata, airline_iata, dep="2026-03-05T10:00:00+00:00", zone="America/New_York", arr="2026-03-05T12:30:00+00:00"):
    return ("2026-03-05", "scheduled", ("Some Air", airline_iata), (number, iata),
            (" hbf ", zone, dep, None, None, None), ("PLX", "America/Chicago", arr, None))


def test_flight_number_and_code_fallbacks(spark):
    feed = _feed(spark, [_element(None, "B6123", None), _element("77", "XX77", " xx "), _element(None, None, None, dep="nan")])
    routes = spark.createDataFrame([("HBF", "PLX", 900.0, 150.0, 4)], ROUTES_DDL)
    names = spark.createDataFrame([("B6", "Bluebird Air Inc.")], NAMES_DDL)
    rows = live.feed_to_silver_rows(live.feed_flights(feed), routes, names).collect()
    first, second, third = rows
    assert (first.airline_code, first.fl_number, first.airline_name) == ("B6", 123, "Bluebird Air Inc.")
    assert (second.airline_code, second.fl_number, second.airline_name) == ("XX", 77, "XX")
    assert first.origin_airport_code == "HBF" and first.crs_dep_time == 1000 and first.crs_arr_time == 1230
    assert first.crs_elapsed_time == 210.0  # 10:00 New York to 12:30 Chicago is 3.5 hours
    assert first.distance == 900.0
    assert (third.airline_code, third.fl_number, third.crs_dep_time) == ("UNKNOWN", 0, None)
    assert third.crs_elapsed_time == 150.0  # no computable time: the route mean


def test_error_and_empty_payloads_give_no_rows(spark):
    assert live.feed_flights(_feed(spark, None, error=("104", "usage_limit_reached"))).count() == 0
    assert live.feed_flights(_feed(spark, [])).count() == 0


def test_request_matching_is_exact(spark):
    feed = _feed(spark, [_element("100", "AA100", "AA"), _element("100", "AA100", "AA")])
    reqs = spark.createDataFrame([(1, "AA10", "2026-03-05"), (2, " aa 100 ", "2026-03-05"), (3, "AA100", "2026-03-06"),
                                  (4, "AA", "2026-03-05"), (5, "AA100", "2026-02-30")],
                                 "request_id bigint, flight_iata string, flight_date string")
    got = {r.request_id: (r.found, r.matches) for r in live.match_requests(reqs, live.feed_flights(feed)).collect()}
    assert got == {1: (False, 0), 2: (True, 2), 3: (False, 0), 4: (None, None), 5: (None, None)}


def test_manual_requests_reject_and_parse(spark):
    cols = ("request_id bigint, requested_at timestamp, flight_iata string, airline_iata string, flight_date string, "
            "origin_airport string, dest_airport string, dep_time string, arr_time string, dep_delay string")
    now = dt.datetime(2026, 3, 1)
    reqs = spark.createDataFrame([
        (1, now, " NV 123 ", "nv", "2026-03-05", " hbf", "plx ", "2330", "115", "n/a"),
        (2, now, "NV1", "NV", "03/05/2026", "HBF", "PLX", None, None, None),
        (3, now, "NV1", " ", "2026-02-30", "HBF", "PLX", None, None, None),
        (4, now, "abc", "NV", "2026-03-05", "HBF", "PLX", "25:99", "2400", "7"),
    ], cols)
    routes = spark.createDataFrame([("HBF", "PLX", 900.0, 150.0, 4)], ROUTES_DDL)
    names = spark.createDataFrame([("NV", "Novair Lines Inc.")], NAMES_DDL)
    got = {r.request_id: r for r in live.manual_flights(reqs, routes, names).collect()}
    a = got[1]
    assert a.accepted and (a.airline_code, a.fl_number, a.origin_airport_code, a.destination_airport_code) == ("NV", 123, "HBF", "PLX")
    assert (a.crs_dep_time, a.crs_arr_time, a.crs_elapsed_time, a.dep_delay, a.airline_name) == (2330, 115, 105.0, 0.0, "Novair Lines Inc.")
    assert (got[2].accepted, got[2].reason, got[2].airline_code) == (False, "bad_date", None)
    assert got[3].reason == "missing_field"
    d = got[4]
    assert d.accepted and d.fl_number == 0 and d.crs_dep_time is None and d.crs_arr_time == 2400 and d.crs_elapsed_time == 150.0
