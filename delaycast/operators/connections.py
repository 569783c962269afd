"""One-stop connections for High-risk flights that no direct flight can replace.

Which connection is best depends only on the route and the day, not on the flight
to be replaced: a flight takes it if it is enough of an improvement, and no worse
connection would be.  So each wanted route-day looks for its best connection once.
First legs go out to the wanted destinations of their day, and meet second legs
of the same route that leave within the same stretch of four hours or the next.
Both sides are first cut to legs that can improve on the riskiest flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.clock import wall_clock
from delaycast.operators.live import feed_flights, flight_key
from delaycast.schemas import FLIGHT_KEY

SHORTEST, LONGEST = 45, 240  # minutes to change planes
BEST = ["connection_prob", "layover_minutes", "via_airport", "first_airline", "first_flight", "second_airline", "second_flight"]
ROUTE_DAY = ["origin", "destination", "flight_date"]


def scheduled_times(feed: DataFrame) -> DataFrame:
    """Scheduled departure and arrival of each feed flight, as minutes on the clock of the airport.

    The latest response in which both can be read counts.
    """
    def minutes(text):
        return F.floor(F.unix_seconds(wall_clock(text)) / 60)

    f = F.col("f")
    times = feed_flights(feed).select(*flight_key(f), "fetched_at", "response_id", minutes(f["departure"]["scheduled"]).alias("leaves"),
                                      minutes(f["arrival"]["scheduled"]).alias("arrives")).where("leaves is not null and arrives is not null")
    latest = F.max(F.struct("fetched_at", "response_id", (-F.col("leaves")).alias("early"), (-F.col("arrives")).alias("earlier"))).alias("latest")
    return times.groupBy(*FLIGHT_KEY).agg(latest).select(*FLIGHT_KEY, (-F.col("latest.early")).alias("leaves"), (-F.col("latest.earlier")).alias("arrives"))


def one_stop_alternatives(originals: DataFrame, flights: DataFrame, feed: DataFrame, min_gain: float = 10.0) -> DataFrame:
    """Each original flight with its best connection, or nulls without any.

    ``originals`` has original_airline, original_flight, origin, destination,
    flight_date and original_delay_prob; ``flights`` has one row per flight with
    its probability_delay_in_pct.  Both legs must be more than ``min_gain`` points
    below the original.  The riskier leg decides, then the shorter stop.
    """
    wanted = originals.groupBy(*ROUTE_DAY).agg((F.max("original_delay_prob") - min_gain).alias("below"))
    legs = flights.where("probability_delay_in_pct is not null").select(*FLIGHT_KEY, F.col("probability_delay_in_pct").alias("prob")).join(
        scheduled_times(feed), FLIGHT_KEY)
    first = legs.select(
        F.col("origin_airport_code").alias("origin"), F.date_from_unix_date(F.floor(F.col("leaves") / 1440).cast("int")).alias("flight_date"),
        F.col("destination_airport_code").alias("via_airport"), F.col("airline_code").alias("first_airline"), F.col("fl_number").alias("first_flight"),
        F.col("prob").alias("first_prob"), "arrives")
    earliest, latest = (F.floor((F.col("arrives") + wait) / LONGEST) for wait in (SHORTEST, LONGEST))
    first = first.join(wanted, ["origin", "flight_date"]).where("first_prob < below and via_airport <> destination").withColumn(
        "stretch", F.explode(F.sequence(earliest, latest)))
    second = legs.select(
        F.col("origin_airport_code").alias("via_airport"), F.col("destination_airport_code").alias("destination"), F.col("airline_code").alias("second_airline"),
        F.col("fl_number").alias("second_flight"), F.col("prob").alias("second_prob"), "leaves", F.floor(F.col("leaves") / LONGEST).alias("stretch"))
    connections = first.join(second, ["via_airport", "destination", "stretch"]).where("second_prob < below").withColumns({
        "layover_minutes": (F.col("leaves") - F.col("arrives")).cast("int"), "connection_prob": F.greatest("first_prob", "second_prob")})
    best = connections.where(F.col("layover_minutes").between(SHORTEST, LONGEST)).groupBy(*ROUTE_DAY).agg(F.min(F.struct(*BEST)).alias("best"))
    improves = F.col("best.connection_prob") < F.col("original_delay_prob") - min_gain
    found = originals.join(best, ROUTE_DAY, "left").withColumn("best", F.when(improves, F.col("best")))
    columns = ["via_airport", "first_airline", "first_flight", "second_airline", "second_flight", "layover_minutes", "connection_prob"]
    return found.select("original_airline", "original_flight", *ROUTE_DAY, "original_delay_prob", *[F.col(f"best.{name}") for name in columns])
