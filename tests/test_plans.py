"""Physical plans: no Python evaluation, no Cartesian products, bounded broadcasts, limits before shuffles."""

import os

from delaycast.plans import jobs

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_silver_broadcasts_the_calendar_and_prunes(spark, tables, capsys):
    plan = _plan(jobs.silver_frame(spark, os.path.join(tables, "sf0.001")), capsys)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert not any(b in plan for b in BAD)
    assert "PushedFilters: [IsNotNull(FL_DATE)" in plan


def test_recommendations_limit_each_route_day_before_the_shuffle(spark, tables, capsys):
    plan = _plan(jobs.recommendations(spark, os.path.join(tables, "sf0.001")), capsys)
    assert plan.count("WindowGroupLimit") >= 2
    assert not any(b in plan for b in BAD)


def test_reports_and_evaluation_stay_in_the_jvm(spark, tables, capsys):
    folder = os.path.join(tables, "sf0.001")
    for name in ("airline_ranking", "top_routes", "phase_shift", "request_lookup_match", "live_feed_to_silver"):
        plan = _plan(getattr(jobs, name)(spark, folder), capsys)
        assert not any(b in plan for b in BAD), name
