"""Live flights: landed feed responses and typed requests into Silver and Gold rows.

Route means and airline names come from history as two aggregates joined once,
never a lookup per row.  Clock texts are parsed by JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions.calendar import add_holiday_flags, date_parts
from delaycast.functions.clock import elapsed_minutes, known_zones, local_to_utc, to_hhmm, valid_hhmm, wall_clock
from delaycast.operators.layers import (calendar_for, clean_code, gold_rows, resolve_airline_name, with_calendar)
from delaycast.schemas import SILVER_COLUMNS, SILVER_SCHEMA, conform

UNKNOWN = "UNKNOWN"


def feed_flights(feed: DataFrame) -> DataFrame:
    """One row per flight element of each response, with its 0-based position.

    Error responses carry no data and empty arrays explode to nothing.
    """
    return (feed.select("response_id", "fetched_at", "landed_at", F.posexplode("data").alias("position", "f"))
            .where(F.col("f").isNotNull()))


def _blank_to_null(c: F.Column) -> F.Column:
    t = F.trim(c)
    return F.when(t != "", t)


def _code(c: F.Column) -> F.Column:
    return F.upper(_blank_to_null(c))


def _digits(c: F.Column) -> F.Column:
    return F.when(c.rlike(r"^\d+$"), c).try_cast("int")


def _date_of(text: F.Column) -> F.Column:
    return F.to_date(wall_clock(text))


def _airline_code(f: F.Column) -> F.Column:
    """airline.iata, else the first two characters of flight.iata, else UNKNOWN."""
    prefix = _code(F.substring(F.trim(f["flight"]["iata"]), 1, 2))
    return F.coalesce(_code(f["airline"]["iata"]), prefix, F.lit(UNKNOWN))


def feed_airline_codes(flights: DataFrame) -> DataFrame:
    return flights.select(_airline_code(F.col("f")).alias("airline_code"))


def flight_key(f: F.Column) -> list[F.Column]:
    """The cleaned key of a feed flight: airline code, number, route and date."""
    iata = F.trim(f["flight"]["iata"])
    number = F.coalesce(_digits(F.trim(f["flight"]["number"])), _digits(F.substring(iata, 3, 1 << 16)), F.lit(0))
    return [
        _airline_code(f).alias("airline_code"),
        number.cast("int").alias("fl_number"),
        F.coalesce(_code(f["departure"]["iata"]), F.lit(UNKNOWN)).alias("origin_airport_code"),
        F.coalesce(_code(f["arrival"]["iata"]), F.lit(UNKNOWN)).alias("destination_airport_code"),
        F.coalesce(F.try_to_date(F.trim(f["flight_date"]), "yyyy-MM-dd"),
                   _date_of(f["departure"]["scheduled"])).alias("flight_date"),
    ]


def feed_to_silver_rows(flights: DataFrame, routes: DataFrame, names: DataFrame, zones: list[str] | None = None,
                        keep: tuple = ()) -> DataFrame:
    """Feed flight elements mapped onto the Silver columns (calendar not yet added), with the columns of ``keep``."""
    f = F.col("f")
    dep_text, arr_text = f["departure"]["scheduled"], f["arrival"]["scheduled"]
    dep_wall, arr_wall = wall_clock(dep_text), wall_clock(arr_text)
    dep_utc = local_to_utc(dep_text, f["departure"]["timezone"], zones)
    arr_utc = local_to_utc(arr_text, f["arrival"]["timezone"], zones)
    minutes = (F.unix_seconds(arr_utc) - F.unix_seconds(dep_utc)) / 60.0
    elapsed = F.when(minutes < 0, minutes + 1440).otherwise(minutes)
    rows = flights.select(
        *keep, *flight_key(f),
        to_hhmm(dep_wall).alias("crs_dep_time"),
        to_hhmm(arr_wall).alias("crs_arr_time"),
        elapsed.cast("double").alias("_elapsed"),
        F.coalesce(f["departure"]["delay"], F.lit(0.0)).cast("double").alias("dep_delay"),
        F.when(~F.isnan(f["arrival"]["delay"]), f["arrival"]["delay"]).cast("double").alias("arrival_delay"),
    )
    return impute_route(rows, routes).transform(lambda d: resolve_airline_name(d, names))


def impute_route(df: DataFrame, routes: DataFrame, elapsed_col: str = "_elapsed") -> DataFrame:
    """Distance and elapsed time: a computed value first, else the route mean, else 0.

    The route table is joined with a plain equi-join; AQE broadcasts it when its
    measured size is small and shuffles otherwise.
    """
    r = routes.select(F.col("origin_airport_code").alias("_ro"), F.col("destination_airport_code").alias("_rd"),
                      "avg_distance", "avg_elapsed_time")
    joined = df.join(r, (F.col("origin_airport_code") == F.col("_ro")) & (F.col("destination_airport_code") == F.col("_rd")), "left")
    return joined.withColumns({
        "crs_elapsed_time": F.coalesce(F.col(elapsed_col), F.col("avg_elapsed_time"), F.lit(0.0)).cast("double"),
        "distance": F.coalesce(F.col("avg_distance"), F.lit(0.0)).cast("double"),
    }).drop("_ro", "_rd", "avg_distance", "avg_elapsed_time", elapsed_col)


#: Outcomes of finished flights: the flight and its arrival delay.
OUTCOMES = ("airline_code string, fl_number int, origin_airport_code string, destination_airport_code string, flight_date date, "
            "feed_delay double, run string")


def feed_calendar(spark: SparkSession, feed: DataFrame) -> DataFrame:
    """The holiday calendar over the years of the feed's flights."""
    return calendar_for(spark, feed_flights(feed).select(*flight_key(F.col("f"))), "flight_date")


def flights_to_silver(spark: SparkSession, flights: DataFrame, routes: DataFrame, names: DataFrame, calendar: DataFrame, keep: tuple = ()) -> DataFrame:
    """Feed flights (``feed_flights``) as Silver rows with the history's 23 columns, then the columns of ``keep``."""
    return with_calendar(feed_to_silver_rows(flights, routes, names, known_zones(spark), keep), calendar).select(*SILVER_COLUMNS, *keep)


def feed_to_silver(spark: SparkSession, feed: DataFrame, routes: DataFrame, names: DataFrame,
                   calendar: DataFrame | None = None, keep: tuple = ()) -> DataFrame:
    """Landed responses to live Silver rows with the history's 23 columns, then the response columns of ``keep``."""
    calendar = feed_calendar(spark, feed) if calendar is None else calendar
    return flights_to_silver(spark, feed_flights(feed), routes, names, calendar, keep)


def live_gold(silver: DataFrame, keep: tuple = ()) -> DataFrame:
    """Both phases of live Gold; unknown outcomes stay with a NULL label; the row key is kept."""
    return gold_rows(silver, keep_unlabeled=True, keep=("flight_date", "crs_dep_time", *keep))


def gold_before_defaults(silver: DataFrame) -> DataFrame:
    """In-flight live Gold features before defaults are filled (for readiness checks)."""
    from delaycast.functions.clock import hhmm_to_hour
    return silver.withColumns({"dep_hour": hhmm_to_hour(F.col("crs_dep_time")),
                               "arr_hour": hhmm_to_hour(F.col("crs_arr_time"))})


REQUIRED_REQUEST_FIELDS = ["airline_iata", "flight_date", "origin_airport", "dest_airport"]


def manual_flights(requests: DataFrame, routes: DataFrame, names: DataFrame) -> DataFrame:
    """Typed requests to live flight rows; incomplete or badly dated requests are kept as rejects."""
    missing = None
    for c in REQUIRED_REQUEST_FIELDS:
        m = _blank_to_null(F.col(c)).isNull()
        missing = m if missing is None else (missing | m)
    date_text = F.trim(F.col("flight_date"))
    parsed = F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    reason = F.when(missing, "missing_field").when(parsed.isNull(), "bad_date")
    code = _code(F.col("airline_iata"))
    compact = F.upper(F.regexp_replace(F.coalesce(F.col("flight_iata"), F.lit("")), r"\s", ""))
    rest = F.when(F.startswith(compact, code), F.substring(compact, F.length(code) + 1, 1 << 16)).otherwise(compact)
    dep, arr = valid_hhmm(F.col("dep_time")), valid_hhmm(F.col("arr_time"))
    base = requests.select(
        "request_id", reason.alias("reason"),
        code.alias("airline_code"),
        F.coalesce(_digits(rest), F.lit(0)).cast("int").alias("fl_number"),
        _code(F.col("origin_airport")).alias("origin_airport_code"),
        _code(F.col("dest_airport")).alias("destination_airport_code"),
        parsed.alias("flight_date"), dep.alias("crs_dep_time"), arr.alias("crs_arr_time"),
        F.coalesce(F.trim(F.col("dep_delay")).try_cast("double"), F.lit(0.0)).alias("dep_delay"),
        F.lit("scheduled").alias("flight_status"),
        elapsed_minutes(dep, arr).cast("double").alias("_elapsed"),
    )
    enriched = impute_route(base, routes).transform(lambda d: resolve_airline_name(d, names))
    ok = F.col("reason").isNull()
    derived = ["airline_code", "fl_number", "origin_airport_code", "destination_airport_code", "flight_date",
               "crs_dep_time", "crs_arr_time", "dep_delay", "flight_status", "crs_elapsed_time", "distance", "airline_name"]
    return enriched.select("request_id", ok.alias("accepted"), "reason",
                           *[F.when(ok, F.col(c)).alias(c) for c in derived])


def requests_to_silver(spark: SparkSession, requests: DataFrame, routes: DataFrame, names: DataFrame) -> DataFrame:
    """Accepted flight requests as live Silver rows, with their ``request_id`` as the last column.

    The outcome and whatever else a request lacks is NULL.  Typed dates may lie
    centuries apart, so only calendar days that a request names are sent along.
    """
    flights = manual_flights(requests, routes, names).where("accepted")
    named = flights.select("flight_date").distinct()
    calendar = calendar_for(spark, named, "flight_date").join(named, "flight_date", "left_semi")
    flagged = add_holiday_flags(flights.withColumns(date_parts(F.col("flight_date"))), calendar)
    return conform(flagged, SILVER_SCHEMA, keep=("request_id",))


def _request_key(requests: DataFrame) -> DataFrame:
    q = F.upper(F.regexp_replace(F.trim(F.col("flight_iata")), r"\s", ""))
    text = F.trim(F.col("flight_date"))
    d = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return requests.select("request_id", q.alias("q"), d.alias("d"))


def match_requests(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Whether each request's flight appears on its date in any landed response, and how often.

    Each element is exploded into its distinct (id, date) candidates and counted
    per candidate (a partial aggregate), then joined to the requests: exact
    matching only, so AA10 never matches AA100.
    """
    f = F.col("f")
    ids = F.array_distinct(F.filter(F.array(F.upper(F.trim(f["flight"]["iata"])), F.trim(f["flight"]["number"])),
                                    lambda x: x.isNotNull() & (x != "")))
    dates = F.array_distinct(F.filter(F.array(
        F.try_to_date(F.trim(f["flight_date"]), "yyyy-MM-dd"), _date_of(f["departure"]["scheduled"]),
        _date_of(f["departure"]["estimated"]), _date_of(f["departure"]["actual"])), lambda x: x.isNotNull()))
    cand = (flights.select(F.explode(ids).alias("id"), dates.alias("dates"))
            .select("id", F.explode("dates").alias("date"))
            .groupBy("id", "date").agg(F.count(F.lit(1)).alias("n")))
    req = _request_key(requests)
    valid = (F.length("q") >= 3) & F.col("d").isNotNull()
    joined = req.join(cand, (F.col("q") == F.col("id")) & (F.col("d") == F.col("date")), "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return joined.select("request_id", F.when(valid, n > 0).alias("found"), F.when(valid, n).alias("matches"))


def filter_feed(flights: DataFrame, airline: str | None = None, origin: str | None = None,
                dest: str | None = None, limit: int | None = 100) -> DataFrame:
    """Feed flights by optional airline, origin and destination, first by fetch time, up to ``limit``."""
    f = F.col("f")
    rows = flights.select(
        "response_id", F.col("position").cast("int").alias("position"), "fetched_at",
        f["flight_date"].alias("flight_date"), f["flight"]["iata"].alias("flight_iata"),
        clean_code(f["airline"]["iata"]).alias("airline_code"), clean_code(f["departure"]["iata"]).alias("origin"),
        clean_code(f["arrival"]["iata"]).alias("dest"), f["departure"]["scheduled"].alias("scheduled"))
    for col, value in (("airline_code", airline), ("origin", origin), ("dest", dest)):
        if value is not None:
            rows = rows.where(F.col(col) == value.strip().upper())
    ordered = rows.orderBy("fetched_at", "response_id", "position")
    if limit is not None:
        ordered = ordered.limit(limit)
    return ordered.drop("fetched_at")
