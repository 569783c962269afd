"""Calibrated probabilities against a fit by its min-max formula, on scores made up for the test."""

import random

import pytest

from delaycast.operators.calibration import fit_steps, on_steps


def best_fit(points):
    """The closest rising function at each fitted value: the highest of the lowest means around it."""
    places = sorted({p for p, _ in points})
    own = {p: [label for q, label in points if q == p] for p in places}

    def mean(a, b):
        labels = [v for p in places[a:b + 1] for v in own[p]]
        return sum(labels) / len(labels)

    return {p: max(min(mean(a, b) for b in range(i, len(places))) for a in range(i + 1)) for i, p in enumerate(places)}


def test_steps_equal_the_closest_rising_function(spark):
    rng = random.Random(4)
    points = [(p, float(rng.random() < p)) for p in (rng.randrange(40) / 40 + 0.01 for _ in range(300))]
    want = best_fit(points)
    others = [-1.0, 0.0, 0.013, 0.4999, 2.0]
    for p in others:
        below = [q for q in want if q <= p]
        want = want | {p: want[max(below) if below else min(q for q in want if q not in others)]}
    rows = [(p, label) for p, label in points] + [(p, None) for p in others] + [(None, 1.0), (None, None)]
    df = spark.createDataFrame(rows, "p double, label double").repartition(5)
    got = on_steps(df, "p", fit_steps(df, "p"), "c").collect()
    assert len(got) == len(rows)
    assert all(r.c is None if r.p is None else r.c == pytest.approx(want[r.p], abs=1e-9) for r in got)
    fitted = [r.c for r in got if r.label is not None and r.p is not None]
    assert sum(fitted) == pytest.approx(sum(label for _, label in points))


def test_single_values_and_no_outcomes(spark):
    df = spark.createDataFrame([(0.5, 1.0), (0.5, 0.0), (0.1, None)], "p double, label double")
    assert {r.c for r in on_steps(df, "p", fit_steps(df, "p"), "c").collect()} == {0.5}
    unknown = df.where("label is null")
    assert fit_steps(unknown, "p") == [] and on_steps(unknown, "p", [], "c").first().c is None
