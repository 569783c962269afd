"""Edge rows of the column functions and the holiday calendar."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from delaycast.functions import calendar as cal
from delaycast.functions import clock, risk


def test_hhmm_and_elapsed(spark):
    df = spark.createDataFrame([(5, 2330, 115), (1459, 0, 130), (2400, 2400, 2400)], "a int, d int, e int")
    rows = df.select(clock.hhmm_to_hour(F.col("a")).alias("h"), clock.elapsed_minutes(F.col("d"), F.col("e")).alias("m")).collect()
    assert [r.h for r in rows] == [0, 14, 24]
    assert [r.m for r in rows] == [105, 90, 0]


def test_risk_bands_on_unrounded_value(spark):
    df = spark.createDataFrame([(0.4999,), (0.5,), (0.69996,), (0.7,), (None,)], "p double")
    rows = df.select(risk.risk_band3(F.col("p")).alias("b"), risk.as_percent(F.col("p")).alias("pct")).collect()
    assert [r.b for r in rows] == ["Low", "Medium", "Medium", "High", None]
    assert rows[2].pct == Decimal("70.00")


def test_long_decision_and_bands(spark):
    df = spark.createDataFrame([(0.5,), (0.5001,), (0.25,), (0.75,), (0.1,)], "p double")
    rows = df.select(risk.long_decision(F.col("p")).alias("d"), risk.risk_band4(F.col("p")).alias("b")).collect()
    assert [r.d for r in rows] == ["On-Time", "Delayed", "On-Time", "Delayed", "On-Time"]
    assert [r.b for r in rows] == ["Medium Risk", "Medium Risk", "Low Risk", "High Risk", "Very Low Risk"]


def test_labels(spark):
    df = spark.createDataFrame([(14.0,), (15.0,), (None,), (float("nan"),)], "d double")
    assert [r.l for r in df.select(risk.delay_label(F.col("d")).alias("l")).collect()] == [0.0, 1.0, None, None]


def test_date_parts(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2021, 1, 1),)], "flight_date date")
    rows = df.select(*[c.alias(n) for n, c in cal.date_parts(F.col("flight_date")).items()]).collect()
    assert rows[0].day_of_week == 1 and rows[0].is_weekend and rows[0].season == "Winter"
    assert rows[1].week_of_year == 53 and rows[1].flight_year == 2021 and rows[1].quarter == 1


def test_holiday_calendar_examples(spark):
    c = {r.flight_date: r for r in cal.holiday_calendar(spark, 2019, 2024).collect()}
    assert c[dt.date(2021, 12, 31)].is_holiday  # Saturday Christmas of 2022 is observed the Friday before
    assert not c[dt.date(2019, 6, 19)].is_holiday
    assert c[dt.date(2024, 7, 4)].is_holiday
    assert c[dt.date(2024, 7, 7)].is_near_holiday and not c[dt.date(2024, 7, 7)].is_holiday
    assert c[dt.date(2024, 7, 11)].is_holiday_period and not c[dt.date(2024, 7, 11)].is_near_holiday
    assert not c[dt.date(2024, 7, 12)].is_holiday_period
    assert c[dt.date(2024, 11, 28)].is_holiday  # fourth Thursday of November
    assert c[dt.date(2024, 5, 27)].is_holiday  # last Monday of May
    assert len(c) == sum(366 if y % 4 == 0 else 365 for y in range(2019, 2025))


def test_local_to_utc_ignores_offset_and_rejects_bad_zones(spark):
    df = spark.createDataFrame([("2024-07-01T10:00:00+00:00", "America/New_York"),
                                ("2024-07-01T10:00:00+00:00", "Mars/Olympus"),
                                ("nan", "America/New_York"), ("2024-07-01T10:00:00+00:00", "+05:00")], "t string, z string")
    rows = df.select(clock.local_to_utc(F.col("t"), F.col("z")).alias("u")).collect()
    assert rows[0].u == dt.datetime(2024, 7, 1, 14, 0)
    assert rows[1].u is None and rows[2].u is None and rows[3].u is None


def test_valid_hhmm(spark):
    df = spark.createDataFrame([("2400",), ("25:99",), ("930",), ("abc",), ("2460",), (" 0000 ",), (None,)], "t string")
    assert [r.v for r in df.select(clock.valid_hhmm(F.col("t")).alias("v")).collect()] == [2400, None, 930, None, None, 0, None]
