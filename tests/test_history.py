"""Publishing, sampling and lookups over the flight history, and the numeric training matrix."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delaycast.functions.clock import known_zones, local_to_utc
from delaycast.operators import layers, profile
from delaycast.sources import files


def test_partitioned_layer_is_readable_by_name(spark, tmp_path):
    files.write_layer(spark.range(10).withColumn("part", F.col("id") % 3), f"{tmp_path}/layer", partition_by=["part"])
    files.register_table(spark, "some_layer", f"{tmp_path}/layer")
    assert spark.table("some_layer").count() == 10
    spark.sql("DROP TABLE some_layer")


def test_sample_depends_on_seed_and_rows_only(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 7 > 0, F.col("id") * 0.5).alias("x"))
    draw = lambda df, seed: sorted(r.id for r in profile.sample_rows(df, 100, seed).collect())
    first = draw(rows.repartition(1), 1)
    assert len(first) == 100 and first == draw(rows.repartition(7), 1) != draw(rows, 2)
    assert len(draw(spark.range(30), 1)) == 30


def test_any_region_zone_is_read(spark):
    zones = ["US/Eastern", "Etc/UTC", "Arctic/Longyearbyen", "+05:00", "Mars/Olympus", "", None]
    rows = spark.createDataFrame([(i, z) for i, z in enumerate(zones)], "i int, zone string")
    utc = rows.select(local_to_utc(F.lit("2026-03-02T12:00:00+00:00"), F.col("zone"), known_zones(spark)).alias("t")).collect()
    assert [r.t and r.t.hour for r in utc] == [17, 12, 11, None, None, None, None]


def test_year_filter_and_airline_names_suit_large_histories(spark, tmp_path):
    rows = [(dt.date(2019, 12, 31), "B", " x1"), (dt.date(2020, 1, 1), "C", "X1"), (dt.date(2021, 1, 1), "A", "X1"), (None, None, "X2")]
    spark.createDataFrame(rows, "FL_DATE date, AIRLINE string, AIRLINE_CODE string").write.parquet(f"{tmp_path}/h")
    history = spark.read.parquet(f"{tmp_path}/h")
    kept, names = layers.exclude_years(history), layers.airline_names(history)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 2 and "LessThan(FL_DATE,2020-01-01)" in plan(kept)
    assert [tuple(r) for r in names.collect()] == [("X1", "A")] and "SortAggregate" not in plan(names)
