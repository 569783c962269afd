"""How late an airport has been running when a flight is due to leave."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.clock import hhmm_to_minutes
from delaycast.operators.layers import clean_code, nan_to_null
from delaycast.operators.reliability import CODES, LATE
from delaycast.schemas import RAW_FLIGHT_COLUMNS

MINUTE = 60_000  # in milliseconds, so that parts of a minute stay whole numbers

# Each flight against all others that left its origin in the two hours before its scheduled departure.
RECENT_DELAYS_SQL = f"""
WITH flights AS (SELECT DISTINCT * REPLACE ({', '.join(f'upper(trim({c})) AS {c}' for c in CODES)}) FROM flight_records),
due AS (SELECT *, row_number() OVER () AS id, CASE WHEN isnan(DEP_DELAY) THEN NULL ELSE DEP_DELAY END AS delay,
  (FL_DATE::DATE - DATE '1970-01-01') * 1440 + CRS_DEP_TIME // 100 * 60 + CRS_DEP_TIME % 100 AS leaves FROM flights)
SELECT f.FL_DATE::DATE AS flight_date, f.AIRLINE_CODE AS airline_code, f.FL_NUMBER AS fl_number, f.ORIGIN AS origin_airport_code,
  f.DEST AS destination_airport_code, f.CRS_DEP_TIME AS crs_dep_time, CASE WHEN f.leaves IS NOT NULL THEN count(o.id) END AS recent_departures,
  avg(o.delay) AS recent_mean_delay, avg((o.delay >= {LATE})::INT) AS recent_late_share
FROM due f LEFT JOIN due o ON o.ORIGIN = f.ORIGIN AND o.id <> f.id AND o.leaves + o.delay >= f.leaves - 120 AND o.leaves + o.delay < f.leaves
GROUP BY 1, 2, 3, 4, 5, 6, f.id, f.leaves
"""


def recent_airport_delays(raw: DataFrame, minutes: int = 120) -> DataFrame:
    """Number, mean delay and late share of the departures at each flight's origin shortly before it is due.

    Departures count at the time they really left, from ``minutes`` before the
    scheduled time up to it; the flight itself never counts.  Rows that are equal once
    their codes are in one spelling count once.  A flight without a date has no
    figures, one without earlier departures no mean and no share.

    Departures are summed per airport and moment first.  Each moment is then
    compared within two stretches of ``minutes``, so a window holds the moments of
    two stretches at most, however busy the airport or long the history.
    """
    span = minutes * MINUTE
    flights = raw.select(*RAW_FLIGHT_COLUMNS).withColumns({c: clean_code(F.col(c)) for c in CODES}).distinct()
    delay = nan_to_null(F.col("DEP_DELAY"))
    leaves = F.unix_date(F.col("FL_DATE").cast("date")).cast("long") * (24 * 60 * MINUTE) + hhmm_to_minutes(F.col("CRS_DEP_TIME")) * MINUTE
    flights = flights.select(
        F.col("FL_DATE").cast("date").alias("flight_date"), F.col("AIRLINE_CODE").alias("airline_code"), F.col("FL_NUMBER").alias("fl_number"),
        F.col("ORIGIN").alias("origin_airport_code"), F.col("DEST").alias("destination_airport_code"), F.col("CRS_DEP_TIME").alias("crs_dep_time"),
        delay.alias("delay"), leaves.alias("leaves"), (leaves + F.round(delay * MINUTE).cast("long")).alias("left_at"))

    def stretch(moment: str) -> Column:
        return F.floor(F.col(moment) / span)

    airport = "origin_airport_code"
    left = flights.where("left_at is not null").groupBy(airport, F.col("left_at").alias("moment")).agg(
        F.count("*").alias("n"), F.sum("delay").alias("total"), F.count_if(F.col("delay") >= LATE).alias("late"))
    left = left.select(airport, "moment", "n", "total", "late", F.lit(False).alias("due"), F.explode(F.array(stretch("moment"), stretch("moment") + 1)).alias("stretch"))
    due = flights.where("leaves is not null").select(airport, F.col("leaves").alias("moment")).distinct()
    due = due.select(airport, "moment", *[F.lit(0).cast(t).alias(c) for c, t in (("n", "long"), ("total", "double"), ("late", "long"))],
                     F.lit(True).alias("due"), stretch("moment").alias("stretch"))
    before = Window.partitionBy(airport, "stretch").orderBy("moment").rangeBetween(-span, -1)
    sums = left.unionByName(due).select(airport, F.col("moment").alias("leaves"), "due", *[F.sum(c).over(before).alias(c) for c in ("n", "total", "late")])

    own = F.coalesce(F.col("left_at").between(F.col("leaves") - span, F.col("leaves") - 1), F.lit(False))
    others = {c: F.coalesce(c, F.lit(0)) - F.when(own, mine).otherwise(0)
              for c, mine in (("n", F.lit(1)), ("total", F.col("delay")), ("late", (F.col("delay") >= LATE).cast("int")))}
    found = flights.join(sums.where("due").drop("due"), [airport, "leaves"], "left").withColumns(others)
    return found.select(
        "flight_date", "airline_code", "fl_number", airport, "destination_airport_code", "crs_dep_time",
        F.when(F.col("leaves").isNotNull(), F.col("n")).cast("long").alias("recent_departures"),
        F.try_divide("total", "n").alias("recent_mean_delay"), F.try_divide("late", "n").alias("recent_late_share"))
