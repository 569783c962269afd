"""Recommendations against a brute-force pairing of every flight on a route-day."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from delaycast.operators.recommend import nearby_alternatives, recommend_alternatives
from delaycast.operators.scoring import predictions_wide
from delaycast.plans import reports

AS_OF = dt.datetime(2026, 3, 30)


def _scores(rows):
    out = []
    for i, (code, num, o, d, day, p_in) in enumerate(rows):
        out.append((1, dt.datetime(2026, 3, 1, 10, 0, i % 60), f"{code} Air", code, num, o, d, dt.date(2026, 3, day),
                    1200, 5.0, 120.0, 800.0, None, 0.2, 0.2, p_in, p_in))
    return out


SCHEMA = ("batch_id bigint, scored_at timestamp, airline_name string, airline_code string, fl_number int, "
          "origin_airport_code string, destination_airport_code string, flight_date date, crs_dep_time int, "
          "dep_delay double, crs_elapsed_time double, distance double, arrival_delay double, rf_pre double, "
          "gbt_pre double, rf_in double, gbt_in double")


def _brute(flights, min_gain=10, k=5):
    out = []
    for f in flights:
        code, num, o, d, day, p = f
        pct = Decimal(str(round(p * 100, 2)))
        if p < 0.7:
            continue
        cands = []
        for g in flights:
            if g is f or (g[2], g[3], g[4]) != (o, d, day):
                continue
            gp = Decimal(str(round(g[5] * 100, 2)))
            if gp < pct - min_gain:
                bonus = 20 if g[5] < 0.5 else 10 if g[5] < 0.7 else 0
                cands.append((-(pct - gp + bonus), g[0], g[1]))
        for rank, c in enumerate(sorted(cands)[:k], start=1):
            out.append((code, num, day, c[1], c[2], rank))
    return sorted(out)


def test_edge_threshold_and_ties(spark):
    rows = [("AA", 1, "X", "Y", 5, 0.80), ("BB", 2, "X", "Y", 5, 0.70), ("CC", 3, "X", "Y", 5, 0.6999)]
    rec = recommend_alternatives(predictions_wide(spark.createDataFrame(_scores(rows), SCHEMA)), AS_OF).collect()
    assert [(r.original_airline, r.alternative_airline_code) for r in rec] == [("AA", "CC")]
    assert rec[0].recommendation_score == Decimal("20.01")  # 80.00 - 69.99 plus 10 for a Medium alternative


def test_matches_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice(["AA", "BB", "CC"]), n, rnd.choice(["X", "Z"]), "Y", rnd.choice([1, 2]),
             round(rnd.random(), 4)) for n in range(120)]
    rec = recommend_alternatives(predictions_wide(spark.createDataFrame(_scores(rows), SCHEMA)), AS_OF).collect()
    got = sorted((r.original_airline, r.original_flight, r.flight_date.day, r.alternative_airline_code,
                  r.alternative_flight, r.recommendation_rank) for r in rec)
    assert got == _brute(rows)


def test_no_high_flight_gives_no_rows(spark):
    rows = [("AA", 1, "X", "Y", 5, 0.3), ("BB", 2, "X", "Y", 5, 0.1)]
    rec = recommend_alternatives(predictions_wide(spark.createDataFrame(_scores(rows), SCHEMA)), AS_OF)
    assert rec.count() == 0 and len(rec.columns) == 17


def test_a_gain_of_exactly_ten_is_not_enough(spark):
    rows = [("AA", i, "X", "Y", i % 28 + 1, (7000 + i) / 10000) for i in range(28)]
    rows += [("BB", i, "X", "Y", i % 28 + 1, (6000 + i) / 10000) for i in range(28)]
    rec = recommend_alternatives(predictions_wide(spark.createDataFrame(_scores(rows), SCHEMA)), AS_OF)
    assert rec.count() == 0


def _wide(spark, flights):
    """Wide predictions of flights (code, number, day, HHMM departure, probability) on one route."""
    rows = [(1, dt.datetime(2026, 3, 1, 10), f"{c} Air", c, n, "X", "Y", dt.date(2026, 3, d), at, 5.0, 120.0, 800.0, None, 0.2, 0.2, p, p)
            for c, n, d, at, p in flights]
    return predictions_wide(spark.createDataFrame(rows, SCHEMA))


@pytest.mark.parametrize("hours, k", [(0, 5), (0.5, 2), (3, 5), (3, 1), (11, 3), (23.9, 5), (24, 5), (None, 5)])
def test_alternatives_in_a_window_match_brute_force(spark, hours, k):
    draw = random.Random(7)
    clocks = [0, 1, 2359, 2400, 900, 1200, 1201] + [100 * draw.randrange(24) + draw.randrange(60) for _ in range(153)]
    flights = [(draw.choice("ABC") * 2, i, 1 + i % 2, at, round(draw.random(), 2)) for i, at in enumerate(clocks)]
    minutes = lambda at: at // 100 * 60 + at % 100
    expected = set()
    for code, number, day, at, p in flights:
        near = [(g, minutes(g[3]) - minutes(at)) for g in flights if p >= 0.7 and g[2] == day and round(100 * (p - g[4])) > 10]
        near = [(g, apart) for g, apart in near if hours is None or abs(apart) <= hours * 60]
        bonus = lambda g: 20 if g[4] < 0.5 else 10 if g[4] < 0.7 else 0
        near.sort(key=lambda pair: (round(100 * pair[0][4]) - bonus(pair[0]), pair[0][0], pair[0][1]))
        expected |= {(code, number, day, g[0], g[1], apart, rank) for rank, (g, apart) in enumerate(near[:k], start=1)}
    got = nearby_alternatives(_wide(spark, flights), hours, k=k).collect()
    assert expected and len(got) == len(expected)
    assert {(r.original_airline, r.original_flight, r.flight_date.day, r.alternative_airline_code, r.alternative_flight, r.minutes_apart,
             r.recommendation_rank) for r in got} == expected


def test_window_edge_and_better_flights_outside(spark):
    flights = [("AA", 1, 5, 1200, 0.9), ("BB", 2, 5, 1500, 0.3), ("CC", 3, 5, 1501, 0.1), ("DD", 4, 5, 859, 0.1), ("EE", 5, 5, 900, 0.4)]
    got = nearby_alternatives(_wide(spark, flights), 3, k=2).orderBy("recommendation_rank").collect()
    assert [(r.alternative_flight, r.minutes_apart) for r in got] == [(2, 180), (5, -180)]


def test_reports_take_tied_flights_as_recommendations_do(spark):
    """Of two rows with the same time and batch the riskier one counts, everywhere."""
    wide = _wide(spark, [("AA", 1, 5, 1200, 0.9), ("AA", 1, 5, 1300, 0.2), ("BB", 2, 5, 1500, 0.3), ("AA", 9, 6, 800, 0.95), ("AA", 9, 6, 900, 0.1)])
    found = recommend_alternatives(wide, AS_OF)
    status = {r.flight: r for r in reports.flight_status(wide, found).collect()}
    assert (status["AA1"].risk, status["AA1"].num_alternatives, status["BB2"].has_alternatives) == ("High", 1, "No")
    assert [(r.original_flight, float(r.original_delay_prob)) for r in reports.flights_without_alternatives(wide, found).collect()] == [(9, 95.0)]
