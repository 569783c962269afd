"""Connections equal a search over all pairs of legs, on flights and responses made up for the test."""

import datetime as dt
import os
import random
from decimal import Decimal

from delaycast.operators.connections import one_stop_alternatives
from delaycast.plans import jobs
from delaycast.schemas import FEED_SCHEMA

DAY = dt.datetime(2026, 3, 4)
KEY = "airline_code string, fl_number int, origin_airport_code string, destination_airport_code string, flight_date date"


def _flights(rng):
    for number in range(260):
        origin, destination = rng.sample(["AAA", "BBB", "CCC", "DDD"], 2)
        leaves = DAY + dt.timedelta(minutes=5 * rng.randrange(500))
        times = (leaves, leaves + dt.timedelta(minutes=5 * rng.randrange(10, 40))) if rng.random() < 0.9 else None
        yield ("NV", number, origin, destination, leaves.date()), rng.choice([None, *[Decimal(p) for p in range(5, 96, 5)]]), times


def _response(number, flights, moved=0):
    def text(time):
        return f"{time + dt.timedelta(minutes=moved):%Y-%m-%dT%H:%M:%S}+05:00"

    data = [{"flight_date": str(key[4]), "airline": {"iata": key[0]}, "flight": {"number": str(key[1])},
             "departure": {"iata": key[2], "scheduled": times and text(times[0])}, "arrival": {"iata": key[3], "scheduled": times and text(times[1])}}
            for key, _, times in flights]
    return {"response_id": number, "fetched_at": DAY + dt.timedelta(hours=number), "landed_at": DAY, "data": data}


def _best(original, flights):
    (_, _, origin, destination, day), prob = original
    legs = [(key, p, times) for key, p, times in flights if p is not None and times and p < prob - 10]
    found = [(max(p, q), int((next_times[0] - times[1]).total_seconds() // 60), a[3], a[0], a[1], b[0], b[1])
             for a, p, times in legs if a[2] == origin and times[0].date() == day and a[3] != destination
             for b, q, next_times in legs if b[2:4] == (a[3], destination) and 45 <= (next_times[0] - times[1]).total_seconds() / 60 <= 240]
    return min(found, default=(None,) * 7)


def test_best_connections_equal_search_over_all_pairs(spark):
    jobs.use_utc(spark)
    flights = list(_flights(random.Random(8)))
    feed = spark.createDataFrame([_response(2, flights), _response(1, flights, moved=35)], FEED_SCHEMA)
    wide = spark.createDataFrame([(*key, p) for key, p, _ in flights], f"{KEY}, probability_delay_in_pct decimal(5,2)")
    originals = [(key, p) for key, p, _ in flights if p and p >= 20][:120]
    wanted = spark.createDataFrame([(*key, p) for key, p in originals], "original_airline string, original_flight int, origin string, destination string, "
                                   "flight_date date, original_delay_prob decimal(5,2)")
    rows = one_stop_alternatives(wanted, wide, feed).collect()
    found = {r.original_flight: (r.connection_prob, r.layover_minutes, r.via_airport, r.first_airline, r.first_flight, r.second_airline, r.second_flight) for r in rows}
    assert len(rows) == len(originals) and found == {key[1]: _best((key, p), flights) for key, p in originals}
    assert {r[0] is None for r in found.values()} == {True, False}
    assert one_stop_alternatives(wanted, wide, feed.limit(0)).where("via_airport is null").count() == len(originals)
