"""Calendar features and the US federal holiday calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed-date federal holidays as (month, day, first year observed).
FIXED_HOLIDAYS = [(1, 1, None), (6, 19, 2021), (7, 4, None), (11, 11, None), (12, 25, None)]
# Floating holidays as (month, weekday, nth); nth -1 means the last one of the month.
# Third Monday of January and February, last Monday of May, first Monday of September,
# second Monday of October, fourth Thursday of November.
FLOATING_HOLIDAYS = [(1, "Mon", 3), (2, "Mon", 3), (5, "Mon", -1), (9, "Mon", 1), (10, "Mon", 2), (11, "Thu", 4)]

NEAR_DAYS = 3
PERIOD_DAYS = 7


def season(month: Column) -> Column:
    """Winter (Dec-Feb), Spring (Mar-May), Summer (Jun-Aug), Fall (Sep-Nov), else Unknown."""
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isin(9, 10, 11), "Fall")
        .otherwise("Unknown")
    )


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday; false for a NULL date."""
    return F.coalesce(F.dayofweek(date).isin(1, 7), F.lit(False))


def date_parts(date: Column) -> dict[str, Column]:
    """Calendar columns of a date: day of week 1 = Sunday, ISO week of year."""
    month = F.month(date)
    return {
        "flight_month": month,
        "flight_year": F.year(date),
        "day_of_week": F.dayofweek(date),
        "week_of_year": F.weekofyear(date),
        "day_of_month": F.dayofmonth(date),
        "quarter": F.quarter(date),
        "season": season(month),
        "is_weekend": is_weekend(date),
    }


def holiday_dates(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per federal holiday date (observed days included) in the years given."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("y"))
    parts = []
    for month, day, since in FIXED_HOLIDAYS:
        base = F.make_date(F.col("y"), F.lit(month), F.lit(day))
        dow = F.dayofweek(base)
        observed = F.when(dow == 7, F.date_sub(base, 1)).when(dow == 1, F.date_add(base, 1))
        keep = F.lit(True) if since is None else F.col("y") >= since
        parts.append(years.where(keep).select(F.explode(F.array(base, observed)).alias("holiday")))
    for month, weekday, nth in FLOATING_HOLIDAYS:
        if nth > 0:
            first = F.next_day(F.date_sub(F.make_date(F.col("y"), F.lit(month), F.lit(1)), 1), weekday)
            day = F.date_add(first, 7 * (nth - 1))
        else:
            day = F.next_day(F.date_sub(F.last_day(F.make_date(F.col("y"), F.lit(month), F.lit(1))), 7), weekday)
        parts.append(years.select(day.alias("holiday")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("holiday").isNotNull()).distinct()


def holiday_calendar(spark: SparkSession, first_year: int, last_year: int,
                     near_days: int = NEAR_DAYS, period_days: int = PERIOD_DAYS) -> DataFrame:
    """One row per date of ``first_year``-01-01 .. ``last_year``-12-31 with three holiday flags.

    ``is_near_holiday`` and ``is_holiday_period`` mark dates within ``near_days`` and
    ``period_days`` of a holiday, inclusive; holidays of the neighbouring years count.
    The table holds at most 366 rows per year, so it is safe to broadcast.
    """
    reach = max(near_days, period_days)
    holidays = holiday_dates(spark, first_year - 1, last_year + 1)
    offsets = F.sequence(F.lit(-reach), F.lit(reach))
    distance = (
        holidays.select(F.explode(offsets).alias("offset"), "holiday")
        .select(F.date_add("holiday", F.col("offset")).alias("flight_date"), F.abs("offset").alias("gap"))
        .groupBy("flight_date").agg(F.min("gap").alias("gap"))
    )
    dates = spark.range(1).select(
        F.explode(F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
                             F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))).alias("flight_date"))
    gap = F.col("gap")
    return dates.join(distance, "flight_date", "left").select(
        "flight_date",
        F.coalesce(gap == 0, F.lit(False)).alias("is_holiday"),
        F.coalesce(gap <= near_days, F.lit(False)).alias("is_near_holiday"),
        F.coalesce(gap <= period_days, F.lit(False)).alias("is_holiday_period"),
    )


def year_span(df: DataFrame, date_col: str) -> tuple[int, int] | None:
    """Smallest and largest year of a date column (one aggregate row), or None when empty."""
    row = df.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def add_holiday_flags(df: DataFrame, calendar: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Left-join the broadcast calendar; flags are false for dates outside it or NULL."""
    cal = F.broadcast(calendar.withColumnRenamed("flight_date", "_cal_date"))
    joined = df.join(cal, F.col(date_col) == F.col("_cal_date"), "left").drop("_cal_date")
    for flag in ("is_holiday", "is_near_holiday", "is_holiday_period"):
        joined = joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return joined
