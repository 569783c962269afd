"""How reliable each scheduled flight has been."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.layers import clean_code, nan_to_null
from delaycast.schemas import RAW_FLIGHT_COLUMNS

CODES = {"AIRLINE_CODE": "airline_code", "ORIGIN": "origin_airport_code", "DEST": "destination_airport_code"}
LATE = 15  # minutes
ROWS_PER_TASK = 200_000

# Shares and exact percentiles per scheduled flight, with codes in one spelling and repeated rows once.
TRACK_RECORD_SQL = f"""
WITH flights AS (SELECT DISTINCT * REPLACE ({', '.join(f'upper(trim({c})) AS {c}' for c in CODES)}) FROM flight_records),
known AS (SELECT *, CASE WHEN isnan(ARR_DELAY) THEN NULL ELSE ARR_DELAY END AS delay FROM flights)
SELECT AIRLINE_CODE AS airline_code, FL_NUMBER AS fl_number, ORIGIN AS origin_airport_code, DEST AS destination_airport_code,
  count(*) AS n_flights, count(*) FILTER (CANCELLED = 1) / count(*) AS cancelled_share, count(*) FILTER (DIVERTED = 1) / count(*) AS diverted_share,
  count(delay) AS n_arrived, count(*) FILTER (delay < {LATE}) / nullif(count(delay), 0) AS on_time_share,
  quantile_cont(delay, 0.5) AS median_delay, quantile_cont(delay, 0.9) AS p90_delay
FROM known GROUP BY ALL
"""


def track_record(raw: DataFrame) -> DataFrame:
    """Cancellations, diversions, punctuality, and the median and 90th percentile delay per scheduled flight.

    Codes that differ in case or padding are one; rows that are then equal count
    once.  Flights without a known arrival delay have no punctuality.
    """
    flights = raw.select(*RAW_FLIGHT_COLUMNS).withColumns({c: clean_code(F.col(c)) for c in CODES})
    # Repeated rows meet in tasks whose number grows with the history, so that none holds more rows as it grows.
    flights = flights.repartition(raw.count() // ROWS_PER_TASK + 1, "FL_DATE", "FL_NUMBER", *CODES).distinct()
    delay = nan_to_null(F.col("ARR_DELAY"))
    n, arrived = F.count("*"), F.count(delay)
    keys = [F.col("AIRLINE_CODE").alias("airline_code"), F.col("FL_NUMBER").alias("fl_number"), F.col("ORIGIN").alias("origin_airport_code"),
            F.col("DEST").alias("destination_airport_code")]
    return flights.groupBy(*keys).agg(
        n.alias("n_flights"), (F.count_if(F.col("CANCELLED") == 1) / n).alias("cancelled_share"), (F.count_if(F.col("DIVERTED") == 1) / n).alias("diverted_share"),
        arrived.alias("n_arrived"), F.try_divide(F.count_if(delay < LATE), arrived).alias("on_time_share"),
        F.percentile(delay, 0.5).alias("median_delay"), F.percentile(delay, 0.9).alias("p90_delay"))
