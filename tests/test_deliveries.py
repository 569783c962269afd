"""Flights and matrices read from text files that the tests write (all records are made up)."""

import json
import math

import pytest

from delaycast.plans import jobs
from delaycast.schemas import RAW_FLIGHT_SCHEMA
from delaycast.sources import runs
from delaycast.sources.deliveries import matrix_report, read_training_matrix
from delaycast.sources.files import SourceMissing

NAMES = RAW_FLIGHT_SCHEMA.names


def _line(**values):
    return ",".join(values.get(n, "") for n in NAMES)


def _deliver(folder, name, text):
    (folder / f"delivery={name}").mkdir(parents=True, exist_ok=True)
    (folder / f"delivery={name}" / "flights.txt").write_text(text, newline="")


def _held(rows):
    return sorted((r.delivery, r.AIRLINE, r.FL_NUMBER, r.ARR_DELAY) for r in rows.collect())


def test_months_replace_themselves_and_broken_records_are_set_aside(spark, tmp_path):
    csv, jsons, table = tmp_path / "csv", tmp_path / "json", str(tmp_path / "bronze")
    folders = {"csv": str(csv), "json": str(jsons)}
    odd = 'Air ""A"", é\nLines '
    _deliver(csv, "2021-01", "\n".join([",".join(NAMES), _line(AIRLINE=f'"{odd}"', FL_NUMBER="7", ARR_DELAY="0.1"), _line(AIRLINE='""', FL_NUMBER="8"), _line(FL_NUMBER="many")]) + "\n")
    _deliver(jsons, "2022-02", "\n".join([json.dumps({"AIRLINE": "B", "FL_NUMBER": 9, "ARR_DELAY": "NaN"}), '{"AIRLINE": ']) + "\n")
    for _ in range(2):
        rows = {r.FL_NUMBER: r for r in jobs.load_flight_texts(spark, folders, table).collect()}
        assert set(rows) == {7, 8, 9} and rows[7].AIRLINE == odd.replace('""', '"') and rows[7].ARR_DELAY == 0.1
        assert rows[8].AIRLINE == "" and rows[8].ORIGIN is None and math.isnan(rows[9].ARR_DELAY) and rows[9].delivery == "2022-02"
        broken = {(r.record.strip(), r.delivery) for r in runs.read_runs(spark, f"{table}-quarantine").collect()}
        assert broken == {(_line(FL_NUMBER="many"), "2021-01"), ('{"AIRLINE":', "2022-02")}
    _deliver(csv, "2021-01", ",".join(NAMES) + "\n" + _line(FL_NUMBER="5") + "\n")
    assert {r.FL_NUMBER for r in jobs.load_flight_texts(spark, {"csv": str(csv)}, table).collect()} == {5, 9}
    with pytest.raises(SourceMissing):
        jobs.load_flight_texts(spark, {"csv": str(tmp_path / "none")}, table)
    assert runs.read_runs(spark, table).count() == 2


def test_matrices_of_any_width(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y.z,target\n0.1,,1\n0.1,,1\n3e-320,-7,\n")
    (tmp_path / "b.csv").write_text("only,target\n5,0\n")
    rows = jobs.text_matrices(spark, {"a": str(tmp_path / "a.csv"), "b": str(tmp_path / "b.csv")})
    assert sorted(str((r.split, r.features, r.label)) for r in rows.collect()) == [
        "('a', [0.1, nan], 1.0)", "('a', [0.1, nan], 1.0)", "('a', [3e-320, -7.0], nan)", "('b', [5.0], 0.0)"]
    assert {tuple(r) for r in matrix_report(rows).collect()} == {("a", 3, 3, 3), ("b", 1, 2, 0)}
    assert read_training_matrix(spark, str(tmp_path / "b.csv")).count() == 1


def test_loading_moves_no_record_between_tasks(spark, tmp_path, monkeypatch):
    _deliver(tmp_path / "csv", "2021-01", ",".join(NAMES) + "\n" + _line(FL_NUMBER="5") + "\n")
    plans, replace = [], runs.replace_runs
    monkeypatch.setattr(runs, "replace_runs", lambda df, *rest: (plans.append(df._jdf.queryExecution().executedPlan().toString()), replace(df, *rest)))
    assert jobs.load_flight_texts(spark, {"csv": str(tmp_path / "csv")}, str(tmp_path / "bronze")).count() == 1
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)
