"""Dashboard reports over wide predictions (``w``), long predictions (``l``) and
recommendations (``r``).  Each is one declarative plan: filters, hash aggregates
with partial combining, and top-k sorts.  ``as_of`` replaces the wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions.risk import (ARROW, LONG_BAND_ORDER, flight_label, round_half_up, severity)
from delaycast.operators.ordered import positions, top_k
from delaycast.operators.recommend import current_flights

IN, PRE = "probability_delay_in_pct", "probability_delay_pre_pct"


def _row_ties():
    """Tie-breaks that make an order over prediction rows total."""
    return [F.col("airline_code").asc(), F.col("fl_number").asc(), F.col("flight_date").asc(), F.col("batch_id").asc()]


def _high():
    return F.col("delay_risk_in_flight") == "High"


def _ts(as_of):
    return F.lit(as_of).cast("timestamp")


def _utc_date(as_of):
    return F.to_date(_ts(as_of))


def _mean(c, digits):
    return round_half_up(F.avg(c), digits)


def _pct(part, whole, digits):
    return F.when(whole > 0, round_half_up(part * 100.0 / whole, digits))


def _flight_number():
    return flight_label(F.col("airline_code"), F.col("fl_number")).alias("flight_number")


def overview(w: DataFrame, as_of) -> DataFrame:
    today = w.where(F.to_date("prediction_timestamp") == _utc_date(as_of))
    return today.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(_high()).alias("high_risk_flights"),
        _mean(IN, 2).alias("avg_delay_probability"),
        F.count_distinct("airline_code").alias("total_airlines"),
        F.count_distinct("route").alias("total_routes"),
    )


def high_risk_in_flight(w: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col(IN).desc(), F.col("prediction_timestamp").desc(), *_row_ties()]
    return top_k(w.where(_high()), order, k).select(
        "rank", "airline_name", _flight_number(), "route", "flight_date",
        F.col(IN).alias("delay_probability"), F.lit("High").alias("risk_level"),
        F.col("dep_delay").alias("departure_delay_mins"), "prediction_timestamp")


def high_risk_pre_departure(w: DataFrame, as_of, k: int = 20) -> DataFrame:
    rows = w.where((F.col("delay_risk_pre_dep") == "High") & (F.col("flight_date") >= _utc_date(as_of)))
    order = [F.col(PRE).desc(), F.col("prediction_timestamp").desc(), *_row_ties()]
    return top_k(rows, order, k).select(
        "rank", "airline_name", _flight_number(), "route", "flight_date",
        F.col(PRE).alias("delay_probability"), F.lit("High").alias("risk_level"), "prediction_timestamp")


def airline_ranking(w: DataFrame, min_flights: int = 3) -> DataFrame:
    g = w.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("total_flights"),
        _mean(PRE, 2).alias("avg_pre_delay_prob"), _mean(IN, 2).alias("avg_in_delay_prob"),
        F.count_if(_high()).alias("high_risk_count"))
    return g.where(F.col("total_flights") >= min_flights).select(
        "airline_name", "total_flights", "avg_pre_delay_prob", "avg_in_delay_prob", "high_risk_count",
        _pct(F.col("high_risk_count"), F.col("total_flights"), 1).alias("high_risk_pct"))


def airline_risk_counts(w: DataFrame) -> DataFrame:
    return w.groupBy("airline_name", F.col("delay_risk_in_flight").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("flight_count"))


def top_routes(w: DataFrame, k: int = 20, min_flights: int = 2) -> DataFrame:
    g = w.groupBy("route", "origin_airport_code", "destination_airport_code").agg(
        F.count(F.lit(1)).alias("flight_count"),
        _mean(PRE, 2).alias("avg_pre_delay_prob"), _mean(IN, 2).alias("avg_in_delay_prob"),
        _mean("dep_delay", 1).alias("avg_departure_delay_mins")).where(F.col("flight_count") >= min_flights)
    order = [F.col("avg_in_delay_prob").desc_nulls_last(), F.col("route").asc()]
    return top_k(g, order, k).select(
        "rank", "route", "origin_airport_code", "destination_airport_code", "flight_count",
        "avg_pre_delay_prob", "avg_in_delay_prob", "avg_departure_delay_mins")


def route_heatmap(w: DataFrame) -> DataFrame:
    return w.groupBy("origin_airport_code", "destination_airport_code").agg(
        F.count(F.lit(1)).alias("flight_count"), _mean(IN, 1).alias("avg_delay_prob"))


def daily_trend(w: DataFrame, as_of, days: int = 30) -> DataFrame:
    rows = w.where(F.col("flight_date") >= F.date_sub(_utc_date(as_of), days))
    return rows.groupBy(F.col("flight_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_flights"), _mean(IN, 2).alias("avg_delay_prob"),
        F.count_if(_high()).alias("high_risk_flights"))


def hourly_pattern(w: DataFrame) -> DataFrame:
    return w.groupBy(F.hour("prediction_timestamp").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("prediction_count"), _mean(IN, 2).alias("avg_delay_prob"))


def _band_counts(band_col, pct_col, prefix=""):
    b = F.col(band_col)
    return [_mean(pct_col, 2).alias(f"{prefix}avg"), F.count_if(b == "High").alias(f"{prefix}high"),
            F.count_if(b == "Medium").alias(f"{prefix}medium"), F.count_if(b == "Low").alias(f"{prefix}low")]


def phase_comparison(w: DataFrame) -> DataFrame:
    one = w.agg(*_band_counts("delay_risk_pre_dep", PRE, "pre_"), *_band_counts("delay_risk_in_flight", IN, "in_"))
    rows = F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(f"{p}avg").alias("avg_delay_prob"),
                 F.col(f"{p}high").alias("high_risk_count"), F.col(f"{p}medium").alias("medium_risk_count"),
                 F.col(f"{p}low").alias("low_risk_count"))
        for name, p in (("Pre-Departure", "pre_"), ("In-Flight", "in_"))])
    return one.select(F.inline(rows))


def risk_vs_actual(w: DataFrame) -> DataFrame:
    return (w.where(F.col("actual_delayed").isin("Yes", "No"))
            .groupBy(F.col("delay_risk_in_flight").alias("predicted_risk"), "actual_delayed")
            .agg(F.count(F.lit(1)).alias("count")))


DEPARTURE_BUCKETS = ["On Time / Early", "1-15 mins late", "16-30 mins late", "31-60 mins late", "60+ mins late"]


def departure_delay_impact(w: DataFrame) -> DataFrame:
    d = F.col("dep_delay")
    order = F.when(d <= 0, 1).when(d <= 15, 2).when(d <= 30, 3).when(d <= 60, 4).otherwise(5)
    names = F.array(*[F.lit(b) for b in DEPARTURE_BUCKETS])
    g = w.groupBy(order.alias("bucket_order")).agg(
        F.count(F.lit(1)).alias("flight_count"), _mean(IN, 2).alias("avg_arrival_delay_prob"),
        F.count_if(_high()).alias("high_risk_arrivals"))
    return g.select(F.element_at(names, F.col("bucket_order")).alias("departure_status"), "flight_count",
                    "avg_arrival_delay_prob", "high_risk_arrivals", F.col("bucket_order").cast("int"))


def risk_distribution(w: DataFrame) -> DataFrame:
    g = w.groupBy(F.col("delay_risk_in_flight").alias("risk_level")).agg(F.count(F.lit(1)).alias("flight_count"))
    total = F.sum("flight_count").over(Window.partitionBy())
    return g.select("risk_level", "flight_count", _pct(F.col("flight_count"), total, 1).alias("percentage"),
                    severity(F.col("risk_level")).alias("severity"))


def airline_risk_stack(w: DataFrame, min_flights: int = 3) -> DataFrame:
    g = airline_risk_counts(w)
    total = F.sum("flight_count").over(Window.partitionBy("airline_name"))
    return (g.withColumn("_total", total).where(F.col("_total") >= min_flights)
            .select("airline_name", "risk_level", F.col("flight_count").alias("count"),
                    severity(F.col("risk_level")).alias("severity")))


def busiest_flight(w: DataFrame) -> tuple:
    """The (airline_code, fl_number) pair with the most rows, ties by smaller code then number."""
    row = (w.groupBy("airline_code", "fl_number").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("airline_code").asc(), F.col("fl_number").asc()).first())
    return (row["airline_code"], row["fl_number"]) if row else (None, None)


def flight_lookup(w: DataFrame, airline_code: str, fl_number: int, k: int = 10) -> DataFrame:
    rows = w.where((F.col("airline_code") == airline_code) & (F.col("fl_number") == fl_number))
    order = [F.col("prediction_timestamp").desc(), *_row_ties()]
    return top_k(rows, order, k).select(
        "rank", "prediction_timestamp", "airline_name", _flight_number(), "route", "flight_date",
        F.col("dep_delay").alias("departure_delay_mins"), F.col(PRE).alias("pre_delay_prob"),
        F.col("delay_risk_pre_dep").alias("pre_risk"), F.col(IN).alias("in_delay_prob"),
        F.col("delay_risk_in_flight").alias("in_risk"), "actual_delayed")


def _within(w: DataFrame, as_of, hours: int) -> DataFrame:
    ts = F.col("prediction_timestamp")
    return w.where((ts >= _ts(as_of) - F.expr(f"INTERVAL {hours} HOURS")) & (ts <= _ts(as_of)))


def recent_predictions(w: DataFrame, as_of, k: int = 50) -> DataFrame:
    order = [F.col("prediction_timestamp").desc(), *_row_ties()]
    return top_k(_within(w, as_of, 1), order, k).select(
        "rank", "prediction_timestamp", "airline_name", _flight_number(), "route",
        F.col(IN).alias("delay_probability"), F.col("delay_risk_in_flight").alias("risk_level"))


def recent_by_risk(w: DataFrame, as_of) -> DataFrame:
    g = _within(w, as_of, 24).groupBy(F.col("delay_risk_in_flight").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("recent_predictions"), _mean(IN, 2).alias("avg_delay_prob"))
    return g.withColumn("severity", severity(F.col("risk_level")))


def model_agreement(w: DataFrame) -> DataFrame:
    g = w.groupBy(F.col("delay_risk_in_flight").alias("risk_level")).agg(
        F.count(F.lit(1)).alias("flight_count"),
        _mean("rf_in_pct", 2).alias("avg_rf_prediction"), _mean("gbt_in_pct", 2).alias("avg_gbt_prediction"),
        _mean(IN, 2).alias("avg_ensemble"),
        _mean(F.abs(F.col("rf_in_pct") - F.col("gbt_in_pct")), 2).alias("avg_model_disagreement"))
    return g.withColumn("severity", severity(F.col("risk_level")))


def model_disagreement(w: DataFrame, gap: float = 15.0, k: int = 20) -> DataFrame:
    diff = F.abs(F.col("rf_in_pct") - F.col("gbt_in_pct"))
    rows = w.withColumn("model_disagreement", diff.cast("decimal(6,2)")).where(diff > gap)
    order = [F.col("model_disagreement").desc(), F.col("prediction_timestamp").desc(), *_row_ties()]
    return top_k(rows, order, k).select(
        "rank", "airline_name", _flight_number(), "route", F.col("rf_in_pct").alias("rf_prediction"),
        F.col("gbt_in_pct").alias("gbt_prediction"), F.col(IN).alias("ensemble_prediction"),
        "model_disagreement", F.col("delay_risk_in_flight").alias("risk_level"))


def model_spread(w: DataFrame) -> DataFrame:
    cols = (("Random Forest", "rf_pre_pct"), ("GBT", "gbt_pre_pct"), ("Ensemble", PRE))
    one = w.agg(*[x for i, (_, c) in enumerate(cols) for x in (
        _mean(c, 2).alias(f"m{i}"), round_half_up(F.stddev_samp(F.col(c).cast("double")), 2).alias(f"s{i}"))])
    rows = F.array(*[F.struct(F.lit(name).alias("model"), F.col(f"m{i}").alias("avg_delay_prob"),
                              F.col(f"s{i}").alias("std_dev")) for i, (name, _) in enumerate(cols)])
    return one.select(F.inline(rows))


def _reco_route():
    return F.concat(F.col("origin"), F.lit(ARROW), F.col("destination")).alias("route")


def top_alternatives(r: DataFrame, k: int = 20) -> DataFrame:
    rows = r.where(F.col("recommendation_rank") <= 3)
    order = [F.col("improvement_percentage").desc(), F.col("original_airline").asc(), F.col("original_flight").asc(),
             F.col("flight_date").asc(), F.col("recommendation_rank").asc()]
    return top_k(rows, order, k).select(
        "rank", F.concat(F.col("original_airline"), F.col("original_flight").cast("string")).alias("delayed_flight"),
        _reco_route(), "original_delay_prob",
        F.concat(F.col("alternative_airline"), F.lit(" "), F.col("alternative_flight").cast("string")).alias("recommended_flight"),
        "alternative_delay_prob", "alternative_risk_level", "improvement_percentage", "recommendation_rank")


def alternatives_by_route(r: DataFrame) -> DataFrame:
    return r.groupBy("origin", "destination").agg(
        F.count_distinct(F.concat(F.col("original_airline"), F.col("original_flight").cast("string"))).alias("delayed_flights"),
        F.count(F.lit(1)).alias("total_alternatives"),
        _mean("improvement_percentage", 1).alias("avg_improvement_pct"),
        _mean("original_delay_prob", 1).alias("avg_original_delay"),
        _mean("alternative_delay_prob", 1).alias("avg_alternative_delay"),
    ).select(_reco_route(), "delayed_flights", "total_alternatives", "avg_improvement_pct",
             "avg_original_delay", "avg_alternative_delay")


def best_alternative_airlines(r: DataFrame, min_times: int = 2) -> DataFrame:
    return (r.where(F.col("recommendation_rank") == 1).groupBy("alternative_airline").agg(
        F.count(F.lit(1)).alias("times_recommended"), _mean("improvement_percentage", 1).alias("avg_improvement"),
        _mean("alternative_delay_prob", 1).alias("avg_delay_prob"))
        .where(F.col("times_recommended") >= min_times))


_RECO_KEY = ["original_airline", "original_flight", "origin", "destination", "flight_date"]


def _flights_as_originals(w: DataFrame) -> DataFrame:
    return current_flights(w).withColumns({
        "original_airline": F.col("airline_code"), "original_flight": F.col("fl_number"),
        "origin": F.col("origin_airport_code"), "destination": F.col("destination_airport_code")})


def stranded_flights(w: DataFrame, r: DataFrame) -> DataFrame:
    """High-risk flights that no recommendation covers, with all their columns."""
    return _flights_as_originals(w).where(_high()).join(r.select(*_RECO_KEY), _RECO_KEY, "left_anti").withColumn("original_delay_prob", F.col(IN))


def flights_without_alternatives(w: DataFrame, r: DataFrame) -> DataFrame:
    return stranded_flights(w, r).select("original_airline", "original_flight", "route", "original_delay_prob", "flight_date")


def flight_status(w: DataFrame, r: DataFrame) -> DataFrame:
    per = r.groupBy(*_RECO_KEY).agg(F.count(F.lit(1)).alias("num_alternatives"),
                                    F.min("alternative_delay_prob").alias("best_alternative_prob"))
    f = _flights_as_originals(w).join(per, _RECO_KEY, "left")
    n = F.coalesce(F.col("num_alternatives"), F.lit(0)).cast("long")
    return f.select("airline_name", flight_label(F.col("airline_code"), F.col("fl_number")).alias("flight"),
                    "route", "flight_date", F.col(IN).alias("delay_prob"), F.col("delay_risk_in_flight").alias("risk"),
                    F.when(n > 0, "Yes").otherwise("No").alias("has_alternatives"), n.alias("num_alternatives"),
                    "best_alternative_prob")


def recommendation_details(r: DataFrame, as_of) -> DataFrame:
    ts = F.col("recommendation_timestamp")
    rows = r.where((ts >= _ts(as_of) - F.expr("INTERVAL 24 HOURS")) & (ts <= _ts(as_of)))
    save = F.col("improvement_percentage")
    return rows.select(
        F.concat(F.col("original_airline"), F.col("original_flight").cast("string")).alias("your_flight"),
        "flight_date", _reco_route(), F.col("original_delay_prob").alias("your_delay_risk_pct"),
        F.col("recommendation_rank").alias("option_number"),
        F.concat(F.col("alternative_airline"), F.lit(" Flight "), F.col("alternative_flight").cast("string")).alias("alternative"),
        F.col("alternative_delay_prob").alias("alternative_delay_risk_pct"), "alternative_risk_level",
        save.alias("you_save_pct"),
        F.when(save >= 30, "Highly Recommended").when(save >= 20, "Recommended").otherwise("Consider").alias("recommendation_level"))


def recommendation_summary(r: DataFrame) -> DataFrame:
    return r.agg(F.count(F.lit(1)).alias("total_recommendations"),
                 F.count_distinct(*[F.col(c) for c in _RECO_KEY]).alias("flights_covered"),
                 _mean("improvement_percentage", 2).alias("avg_improvement"))


def batch_risk_summary(w: DataFrame) -> DataFrame:
    def part(band):
        b = F.col(band)
        return [F.count_if(b == "High"), F.count_if(b == "Medium"), F.count_if(b == "Low")]
    pre, inf = part("delay_risk_pre_dep"), part("delay_risk_in_flight")
    one = w.agg(F.count(F.lit(1)).alias("total"), *[c.alias(f"pre{i}") for i, c in enumerate(pre)],
                *[c.alias(f"in{i}") for i, c in enumerate(inf)])
    rows = F.array(*[F.struct(F.lit(name).alias("phase"), F.col("total").alias("total"), F.col(f"{p}0").alias("high"),
                              _pct(F.col(f"{p}0"), F.col("total"), 1).alias("high_pct"),
                              F.col(f"{p}1").alias("medium"), F.col(f"{p}2").alias("low"))
                     for name, p in (("pre_departure", "pre"), ("in_flight", "in"))])
    return one.select(F.inline(rows))


def top_routes_pre_departure(w: DataFrame, k: int = 10) -> DataFrame:
    g = w.groupBy("route").agg(F.avg(F.col(PRE).cast("double")).alias("avg_delay_prob"),
                               F.count(F.lit(1)).alias("flight_count"))
    order = [F.col("avg_delay_prob").desc_nulls_last(), F.col("route").asc()]
    return top_k(g, order, k).select("rank", "route", "avg_delay_prob", "flight_count")


def airline_mean_risk(w: DataFrame) -> DataFrame:
    return w.groupBy("airline_name").agg(
        F.avg(F.col(PRE).cast("double")).alias("avg_delay_prob_pre"),
        F.avg(F.col(IN).cast("double")).alias("avg_delay_prob_in"), F.count(F.lit(1)).alias("flight_count"))


def high_risk_breakdown(w: DataFrame) -> DataFrame:
    order = [F.col(IN).desc(), F.col("prediction_timestamp").desc(), *_row_ties()]
    ranked = positions(w.where(_high()), order, "rank")
    return ranked.select("rank", "airline_name", _flight_number(), "route", "flight_date", "rf_in_pct",
                         "gbt_in_pct", F.col(IN).alias("ensemble"), "dep_delay")


def _long_route():
    return F.concat(F.col("origin_airport_code"), F.lit(ARROW), F.col("destination_airport_code")).alias("route")


def latest_predictions(l: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("prediction_timestamp").desc(), *_row_ties(), F.col("flight_phase").asc()]
    return top_k(l, order, k).select(
        "rank", "prediction_timestamp", "fl_number", "airline_name", _long_route(), "flight_date",
        round_half_up(F.col("dep_delay"), 1).alias("departure_delay_min"),
        round_half_up(F.col("delay_probability") * 100, 1).alias("delay_probability_pct"),
        "predicted_delay", "risk_category", "flight_phase", "model_version")


def _delayed():
    return F.col("predicted_delay") == "Delayed"


def airline_summary(l: DataFrame) -> DataFrame:
    g = l.groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("total_predictions"), F.count_if(_delayed()).alias("predicted_delays"),
        round_half_up(F.avg(F.col("delay_probability") * 100), 1).alias("avg_delay_prob_pct"))
    return g.withColumn("delay_rate_pct", _pct(F.col("predicted_delays"), F.col("total_predictions"), 1))


def route_summary(l: DataFrame, k: int = 20, min_rows: int = 2) -> DataFrame:
    g = l.groupBy("origin_airport_code", "destination_airport_code").agg(
        F.count(F.lit(1)).alias("total_predictions"), F.avg(F.col("delay_probability") * 100).alias("_mean"),
        F.count_if(_delayed()).alias("predicted_delays")).where(F.col("total_predictions") >= min_rows)
    order = [F.col("_mean").desc_nulls_last(), F.col("origin_airport_code").asc(), F.col("destination_airport_code").asc()]
    return top_k(g, order, k).select("rank", _long_route(), "total_predictions",
                                     round_half_up(F.col("_mean"), 1).alias("avg_delay_prob_pct"), "predicted_delays")


def risk_by_phase(l: DataFrame) -> DataFrame:
    g = l.groupBy("risk_category", "flight_phase").agg(
        F.count(F.lit(1)).alias("prediction_count"),
        round_half_up(F.avg(F.col("delay_probability") * 100), 1).alias("avg_delay_prob_pct"))
    return g.withColumn("severity", severity(F.col("risk_category"), LONG_BAND_ORDER))


def phase_shift(l: DataFrame, k: int = 20) -> DataFrame:
    pct = F.round(F.col("delay_probability") * 100, 1)
    g = l.groupBy("fl_number", "airline_name").agg(
        F.max(F.when(F.col("flight_phase") == "pre", pct)).alias("pre_departure_prob"),
        F.max(F.when(F.col("flight_phase") == "in", pct)).alias("in_flight_prob"))
    both = g.where(F.col("pre_departure_prob").isNotNull() & F.col("in_flight_prob").isNotNull()).withColumn(
        "probability_change", F.col("in_flight_prob") - F.col("pre_departure_prob"))
    order = [F.abs(F.col("probability_change")).desc(), F.col("airline_name").asc(), F.col("fl_number").asc()]
    return top_k(both, order, k).select("rank", "fl_number", "airline_name", "pre_departure_prob",
                                        "in_flight_prob", "probability_change")


def prediction_summary(l: DataFrame) -> DataFrame:
    one = l.agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("flight_phase") == "pre").alias("pre_departure"),
                F.count_if(F.col("flight_phase") == "in").alias("in_flight"),
                F.count_if(_delayed()).alias("delayed"), F.count_if(~_delayed()).alias("on_time"),
                F.avg("delay_probability").alias("avg_probability"))
    return one.select("total", "pre_departure", "in_flight", "delayed", "on_time",
                      _pct(F.col("delayed"), F.col("total"), 1).alias("delayed_pct"),
                      _pct(F.col("on_time"), F.col("total"), 1).alias("on_time_pct"), "avg_probability")


def route_day_delay_outlook(w: DataFrame, min_gain: float = 10.0) -> DataFrame:
    """Per route and day: shares of the in-flight risk bands and the best flight to rebook to, by need for capacity.

    The best alternative is the flight with the lowest probability, if a High
    flight of the same day and route lies more than ``min_gain`` points above it.
    """
    route_day = ["origin_airport_code", "destination_airport_code", "flight_date"]
    band, pct = F.col("delay_risk_in_flight"), F.col("probability_delay_in_pct")
    flights = current_flights(w).where(band.isNotNull())
    share = lambda name: F.count_if(band == name) / F.count("*")
    days = flights.groupBy(*route_day).agg(
        F.count("*").alias("scored_flights"), share("High").alias("high_share"), share("Medium").alias("medium_share"), share("Low").alias("low_share"),
        F.min(F.struct(pct.alias("pct"), "airline_code", "fl_number")).alias("best"), F.max(F.when(band == "High", pct)).alias("worst"))
    helps = F.col("worst") - F.col("best.pct") > F.lit(min_gain).cast("decimal(7,4)")
    best = {"airline": "airline_code", "flight": "fl_number", "prob": "pct"}
    days = days.select(*route_day, "scored_flights", "high_share", "medium_share", "low_share",
                       *[F.when(helps, F.col(f"best.{field}")).alias(f"best_alternative_{name}") for name, field in best.items()])

    # Ranks follow from the numbers of rows per distinct need, so no task sorts all route-days.
    need = days.withColumn("alternative", F.coalesce("best_alternative_prob", F.lit(1000)))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("high_share"), F.desc("alternative")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = need.groupBy("high_share", "alternative").agg(F.count("*").alias("rows"))
    ranks = ranks.select("high_share", "alternative", (F.coalesce(F.sum("rows").over(order), F.lit(0)) + 1).cast("int").alias("capacity_rank"))
    return need.join(ranks, ["high_share", "alternative"]).select(*days.columns, "capacity_rank")
