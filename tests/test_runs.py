"""Lasting tables: repeated, failed and simultaneous runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from delaycast.sources import runs

DAYS = [dt.date(2026, 3, d) for d in (1, 2, 3)]


def _held(spark, path):
    return sorted(map(tuple, runs.read_runs(spark, path).select("id", "run").collect()))


def test_a_failed_run_leaves_its_former_rows(spark, tmp_path):
    path = str(tmp_path)
    first = runs.append_run(spark.range(2), path, "a")
    runs.append_run(spark.range(5, 6), path, "b")
    with pytest.raises(Exception, match="broken"):
        runs.append_run(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")).alias("id")), path, "a")
    assert _held(spark, path) == [(0, "a"), (1, "a"), (5, "b")]
    runs.append_run(spark.range(7, 8), path, "a")
    assert _held(spark, path) == [(5, "b"), (7, "a")]
    assert first.count() == 2  # a result read earlier can still be read
    runs.append_run(spark.range(0), path, "a")
    assert _held(spark, path) == [(5, "b")]


def test_a_list_that_was_cut_off_does_not_count(spark, tmp_path):
    path = str(tmp_path)
    runs.append_run(spark.range(1), path, "a")
    (tmp_path / "lists" / "00000002.json").write_text('{"a": ')
    assert _held(spark, path) == [(0, "a")]
    runs.append_run(spark.range(3, 4), path, "b")
    assert _held(spark, path) == [(0, "a"), (3, "b")]


def test_replaced_days_keep_no_old_rows_and_read_by_name(spark, tmp_path):
    path = str(tmp_path)
    rows = spark.createDataFrame([(i, day) for i, day in enumerate(DAYS)], "id int, run_date date")
    for kept, want in ((rows, 3), (rows.where("id <> 1"), 2), (rows.limit(0), 1)):
        runs.replace_runs(kept, path, "run_date", DAYS if want > 1 else DAYS[:2])
        runs.register_runs(spark, "some_days", path, rows.schema, "run_date")
        assert spark.table("some_days").count() == want
        assert runs.read_runs(spark, path).count() == want
    assert [tuple(r) for r in spark.table("some_days").collect()] == [(2, DAYS[2])]
    spark.sql("DROP TABLE some_days")


def test_a_table_without_runs(spark, tmp_path):
    assert runs.read_runs(spark, f"{tmp_path}/none", spark.range(1).schema).count() == 0
