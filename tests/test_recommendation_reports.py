"""The reports over recommendations, on flights made up for the tests."""

import datetime as dt

import pytest

from delaycast.operators.recommend import recommend_alternatives
from delaycast.plans import reports
from test_recommend import _wide

AS_OF = dt.datetime(2026, 3, 1, 12)


@pytest.fixture(scope="module")
def found(spark):
    """AA1 (90 %) may go with BB2 (30 %) or CC3 (60 %), AA4 (80 %) with BB5 (75 %) at no gain."""
    flights = [("AA", 1, 5, 900, 0.9), ("BB", 2, 5, 1000, 0.3), ("CC", 3, 5, 1100, 0.6), ("AA", 4, 6, 900, 0.8), ("BB", 5, 6, 900, 0.75), ("AA", 6, 7, 900, 0.75), ("BB", 7, 7, 900, 0.4)]
    return recommend_alternatives(_wide(spark, flights), AS_OF).persist()


def test_best_recommendations_first(found):
    rows = reports.top_alternatives(found).orderBy("rank").collect()
    assert [(r.rank, r.delayed_flight, r.recommended_flight, float(r.improvement_percentage), r.recommendation_rank) for r in rows] == [
        (1, "AA1", "BB Air 2", 60, 1), (2, "AA6", "BB Air 7", 35, 1), (3, "AA1", "CC Air 3", 30, 2)]


def test_by_route_and_airline_and_in_all(found):
    route = reports.alternatives_by_route(found).first()
    assert (route.delayed_flights, route.total_alternatives, float(route.avg_improvement_pct)) == (2, 3, 41.7)
    airlines = reports.best_alternative_airlines(found).collect()
    assert [(r.alternative_airline, r.times_recommended, float(r.avg_improvement), float(r.avg_delay_prob)) for r in airlines] == [("BB Air", 2, 47.5, 35.0)]
    total = reports.recommendation_summary(found).first()
    assert (total.total_recommendations, total.flights_covered, float(total.avg_improvement)) == (3, 2, 41.67)


def test_details_of_the_last_day(found):
    rows = reports.recommendation_details(found, AS_OF + dt.timedelta(hours=24)).collect()
    assert {(r.your_flight, r.option_number, r.alternative, r.recommendation_level) for r in rows} == {
        ("AA1", 1, "BB Air Flight 2", "Highly Recommended"), ("AA1", 2, "CC Air Flight 3", "Highly Recommended"), ("AA6", 1, "BB Air Flight 7", "Highly Recommended")}
    assert reports.recommendation_details(found, AS_OF + dt.timedelta(hours=25)).count() == 0
