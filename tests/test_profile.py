"""Profiles of the raw file and reports over single flights, on rows made up for the tests."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from delaycast.operators import profile
from delaycast.plans import jobs, reports
from delaycast.schemas import RAW_FLIGHT_SCHEMA


def _flights(spark, rows):
    """Raw flights with the given columns; all others are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_FLIGHT_SCHEMA) for r in rows], RAW_FLIGHT_SCHEMA)


def test_correlations_use_rows_that_have_both_columns(spark):
    draw = np.random.default_rng(3).normal(size=(60, 2))
    rows = [{"DEP_DELAY": float(a), "ARR_DELAY": float(a + b) if i % 3 else None, "DISTANCE": 5.0} for i, (a, b) in enumerate(draw)]
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(_flights(spark, rows)).collect()}
    both = np.array([(r["DEP_DELAY"], r["ARR_DELAY"]) for r in rows if r["ARR_DELAY"] is not None])
    assert got["DEP_DELAY", "ARR_DELAY"] == pytest.approx(np.corrcoef(both.T)[0, 1])
    assert got["DEP_DELAY", "DISTANCE"] is None


def test_histogram_counts_every_delay_in_range(spark):
    delays = [-50.0, -49.9, 0.0, 4.9, 249.9, 250.0, 251.0, -51.0, None, math.nan]
    got = profile.delay_histogram(_flights(spark, [{"DEP_DELAY": d, "ARR_DELAY": d} for d in delays]))
    assert got.count() == 120
    assert got.groupBy().sum(got.columns[-1]).first()[0] == 12


def test_density_is_a_density(spark):
    rows = profile.delay_density(_flights(spark, [{"ARR_DELAY": float(d)} for d in range(40, 160, 3)])).collect()
    assert len(rows) == 301 and sum(r[-1] for r in rows) == pytest.approx(1, abs=0.02)


def test_schema_gate_names_missing_extra_and_mistyped_columns(spark):
    table = _flights(spark, [{"FL_NUMBER": 1}]).drop("DEST").withColumnRenamed("ORIGIN", "START").selectExpr("* except (FL_NUMBER)", "'x' as FL_NUMBER")
    report = {r[0]: tuple(r)[1:] for r in profile.schema_report(table, RAW_FLIGHT_SCHEMA).collect()}
    fine = report["AIRLINE"]
    assert all(report[c] != fine for c in ("DEST", "ORIGIN", "START", "FL_NUMBER"))


def test_flight_lookup_and_latest_predictions(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    wide = jobs.wide(spark, folder)
    code, number = reports.busiest_flight(wide)
    found = jobs.flight_lookup(spark, folder).collect()
    assert 0 < len(found) == min(10, wide.where(f"airline_code = '{code}' and fl_number = {number}").count())
    latest = [r.prediction_timestamp for r in jobs.latest_predictions(spark, folder).collect()]
    newest = sorted((r[0] for r in jobs.long(spark, folder).select("prediction_timestamp").collect()), reverse=True)[:100]
    assert sorted(latest, reverse=True) == newest and isinstance(newest[0], dt.datetime)


def test_layer_counts_agree_with_the_layers(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    got = {r.layer: r.n_rows for r in jobs.layer_counts(spark, folder).collect()}
    n = jobs.live_silver_frame(spark, folder).count()
    assert got == {"raw": n, "silver": n, "gold": n}
    ready = jobs.feature_readiness(spark, folder).collect()
    assert len(ready) == 20 and all(r.present for r in ready)


def test_leaderboard_agrees_with_metrics(spark, tables):
    folder = os.path.join(tables, "sf0.001")
    board = {r.model: r for r in jobs.model_leaderboard(spark, folder).collect()}
    positive = {r.model: r for r in jobs.classification_metrics(spark, folder).where("class_label = 1").collect()}
    assert set(board) == set(positive) and sorted(r["rank"] for r in board.values()) == list(range(1, len(board) + 1))
    assert all((board[m].accuracy, board[m].f1_1) == (positive[m].accuracy, positive[m].f1) for m in board)


def test_correlations_of_large_values_with_little_spread(spark):
    draw = np.random.default_rng(2)
    a = draw.normal(size=4000)
    b = 0.3 * a + draw.normal(size=4000)
    rows = spark.createDataFrame([(None, float(1e8 + x), float(-1e8 + y)) for x, y in zip(a, b, strict=True)], "FL_DATE date, a double, b double")
    want = np.corrcoef(1e8 + a, -1e8 + b)[0, 1]
    got = {(r.col_a, r.col_b): r.r for r in profile.correlation_matrix(rows, ["a", "b"]).collect()}
    assert abs(got["a", "b"] - want) < 1e-9 and abs(got["a", "a"] - 1) < 1e-9
