"""Alternative-flight recommendations for in-flight High-risk flights.

For one original flight, an alternative's score is
``original_pct - alt_pct + bonus(alt band)``.  The original's part is a constant,
so every original on a route-day ranks the candidates in the same order
(``bonus - alt_pct`` descending, then airline code and flight number), and the
eligible ones (``original_pct - alt_pct > min_gain``) form a prefix of that order:
a lower band never has a higher percentage.  The k best alternatives of any
original are therefore the eligible ones among the route-day's k leaders.  The
job ranks each route-day once (a per-group top-k that Spark limits before the
shuffle) and joins originals to at most k leaders, so no route-day is ever
expanded into all its pairs.

Alternatives may have to leave within some hours of the original.  The leaders
are then kept for stretches of the day: of one minute, two, four and so on, each
aligned to its length.  A few stretches make up any window, so an original meets
at most k leaders of each, and again no flights are paired within a route-day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.clock import hhmm_to_minutes
from delaycast.operators.scoring import latest_per_flight
from delaycast.schemas import FLIGHT_KEY, RECOMMENDATION_COLUMNS

ROUTE_DAY = ["origin_airport_code", "destination_airport_code", "flight_date"]
BAND_BONUS = {"Low": 20, "Medium": 10}
NEARBY_COLUMNS = [
    "original_airline", "original_flight", "origin", "destination", "flight_date", "original_delay_prob", "alternative_airline_code",
    "alternative_flight", "alternative_delay_prob", "alternative_risk_level", "minutes_apart", "improvement_percentage",
    "recommendation_score", "recommendation_rank",
]
DAY = 24 * 60  # the last minute of a day, 24:00


def _bonus(band) -> F.Column:
    return F.when(band == "Low", BAND_BONUS["Low"]).when(band == "Medium", BAND_BONUS["Medium"]).otherwise(0)


def current_flights(wide: DataFrame, by: tuple = ()) -> DataFrame:
    """Each flight at its latest prediction, of several at the riskiest, then at the earliest departure."""
    ties = F.struct("probability_delay_in_pct", (-F.col("crs_dep_time")).alias("early"))
    return latest_per_flight(wide, [*FLIGHT_KEY, *by], ties=ties)


def _stretches(minute: Column, longest: int) -> Column:
    """The stretches of 1, 2, 4, ... minutes that a minute lies in, as (level, stretch)."""
    return F.array(*[F.struct(F.lit(i).alias("level"), F.floor(minute / 2 ** i).cast("int").alias("stretch")) for i in range(longest + 1)])


def _cover(first: Column, last: Column, longest: int) -> Column:
    """The fewest stretches that make up the minutes from first to last: at most two of a length."""
    parts = []
    for i in range(longest + 1):
        begin, end = F.ceil(first / 2 ** i).cast("int"), F.floor((last + 1) / 2 ** i).cast("int")
        for odd, stretch in ((begin % 2 == 1, begin), (end % 2 == 1, end - 1)):
            parts.append(F.when((begin < end) & odd, F.struct(F.lit(i).alias("level"), stretch.alias("stretch"))))
    return F.array_compact(F.array(*parts))


def _pairs(wide: DataFrame, min_gain: float, k: int, window_hours: float | None, by: tuple) -> DataFrame:
    """Originals with their ranked alternatives, without a timestamp."""
    route_day = [*ROUTE_DAY, *by]
    pct, leaves = F.col("probability_delay_in_pct"), hhmm_to_minutes(F.col("crs_dep_time"))
    flights = current_flights(wide, by).where(pct.isNotNull())
    candidates = flights.select(
        *route_day,
        F.col("airline_name").alias("alternative_airline"),
        F.col("airline_code").alias("alternative_airline_code"),
        F.col("fl_number").alias("alternative_flight"),
        pct.alias("alternative_delay_prob"),
        F.col("delay_risk_in_flight").alias("alternative_risk_level"),
        F.col("dep_delay").alias("alternative_dep_delay"),
        leaves.alias("_alt_leaves"),
        (_bonus(F.col("delay_risk_in_flight")) - pct).alias("_alt_key"),
    )
    originals = flights.where(F.col("delay_risk_in_flight") == "High").select(
        *route_day,
        F.col("airline_code").alias("original_airline"),
        F.col("fl_number").alias("original_flight"),
        pct.alias("original_delay_prob"),
        F.col("dep_delay").alias("original_dep_delay"),
        leaves.alias("_leaves"),
    )
    order = [F.col("_alt_key").desc(), F.col("alternative_airline_code").asc(), F.col("alternative_flight").asc()]
    # Percentages are decimals; in floating point a gain of exactly min_gain could pass.
    eligible = F.col("original_delay_prob") - F.col("alternative_delay_prob") > F.lit(min_gain).cast("decimal(7,4)")

    def best(rows: DataFrame, *group: str) -> DataFrame:
        ranked = rows.withColumn("recommendation_rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
        return ranked.where(F.col("recommendation_rank") <= k)

    if window_hours is None or window_hours * 60 >= DAY:
        return originals.join(best(candidates, *route_day), route_day, "inner").where(eligible)
    reach = int(window_hours * 60)
    longest = min(DAY, 2 * reach + 1).bit_length() - 1
    place = ["level", "stretch"]
    candidates = candidates.where("_alt_leaves is not null").select("*", F.inline(_stretches(F.col("_alt_leaves"), longest)))
    window = _cover(F.greatest(F.lit(0), F.col("_leaves") - reach), F.least(F.lit(DAY), F.col("_leaves") + reach), longest)
    leaders = best(candidates, *route_day, *place).drop("recommendation_rank")
    pairs = originals.where("_leaves is not null").select("*", F.inline(window)).join(leaders, [*route_day, *place]).where(eligible)
    return best(pairs, *route_day, "original_airline", "original_flight").drop(*place)


def _recommended(wide: DataFrame, min_gain: float, k: int, window_hours: float | None, by: tuple) -> DataFrame:
    improvement = (F.col("original_delay_prob") - F.col("alternative_delay_prob")).cast("decimal(6,2)")
    return _pairs(wide, min_gain, k, window_hours, by).withColumnsRenamed({ROUTE_DAY[0]: "origin", ROUTE_DAY[1]: "destination"}).withColumns({
        "improvement_percentage": improvement,
        "recommendation_score": (improvement + _bonus(F.col("alternative_risk_level"))).cast("decimal(7,2)"),
        "recommendation_rank": F.col("recommendation_rank").cast("int"),
        "minutes_apart": F.col("_alt_leaves") - F.col("_leaves"),
    })


def recommend_alternatives(wide: DataFrame, as_of, min_gain: float = 10.0, k: int = 5, by: tuple = (),
                           window_hours: float | None = None) -> DataFrame:
    """Up to ``k`` lower-risk flights on the same route and day for each High flight.

    ``wide`` holds wide predictions; each flight is taken at its latest row, of
    several at the riskiest.  With ``window_hours``, alternatives leave at most that
    long before or after the original.  Rows that differ in the columns of ``by``
    never meet; the result carries these columns last.
    """
    out = _recommended(wide, min_gain, k, window_hours, by).withColumn("recommendation_timestamp", F.lit(as_of).cast("timestamp"))
    return out.select(*RECOMMENDATION_COLUMNS, *by)


def nearby_alternatives(wide: DataFrame, window_hours: float | None = 3, min_gain: float = 10.0, k: int = 5) -> DataFrame:
    """The best alternatives that leave within ``window_hours`` of each High flight, with the minutes between both."""
    return _recommended(wide, min_gain, k, window_hours, ()).select(*NEARBY_COLUMNS)
