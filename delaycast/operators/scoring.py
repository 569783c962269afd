"""Prediction tables built from model probabilities: wide (one row per flight) and long."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions import risk
from delaycast.schemas import FLIGHT_KEY, LONG_COLUMNS, WIDE_COLUMNS

PROB_COLUMNS = ["rf_pre", "gbt_pre", "rf_in", "gbt_in"]


def scored_wide(scores: DataFrame, dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Wide predictions that also keep the unrounded probabilities (for evaluation) and the columns of ``keep``.

    Input columns: the flight attributes, ``scored_at``, ``batch_id``, ``arrival_delay``
    and the four model probabilities.  Exact repeats count once unless ``dedupe`` is off
    (a live batch keeps one row per live flight row).
    """
    s = scores.distinct() if dedupe else scores
    pre = risk.ensemble(F.col("rf_pre"), F.col("gbt_pre"))
    inf = risk.ensemble(F.col("rf_in"), F.col("gbt_in"))
    label = risk.delay_label(F.col("arrival_delay"))
    return s.select(
        F.col("scored_at").alias("prediction_timestamp"),
        "airline_name", "airline_code", "fl_number",
        risk.route_label(F.col("origin_airport_code"), F.col("destination_airport_code")).alias("route"),
        "origin_airport_code", "destination_airport_code", "flight_date", "dep_delay",
        risk.as_percent(pre).alias("probability_delay_pre_pct"),
        risk.risk_band3(pre).alias("delay_risk_pre_dep"),
        risk.as_percent(inf).alias("probability_delay_in_pct"),
        risk.risk_band3(inf).alias("delay_risk_in_flight"),
        *[risk.as_percent(F.col(c)).alias(f"{c}_pct") for c in PROB_COLUMNS],
        risk.actual_delayed(label).alias("actual_delayed"),
        label.alias("label"),
        "batch_id", "crs_dep_time",
        *PROB_COLUMNS,
        pre.alias("ens_pre"), inf.alias("ens_in"), *keep,
    )


def predictions_wide(scores: DataFrame, dedupe: bool = True) -> DataFrame:
    """The wide dashboard table: percentages, three-level bands, route and outcome."""
    return scored_wide(scores, dedupe).select(*WIDE_COLUMNS)


def predictions_long(scores: DataFrame) -> DataFrame:
    """One row per distinct score row and phase ('pre', 'in'), four-level band and decision."""
    s = scores.distinct()
    phases = F.array(
        F.struct(F.lit("pre").alias("flight_phase"),
                 risk.ensemble_fallback(F.col("rf_pre"), F.col("gbt_pre")).alias("p")),
        F.struct(F.lit("in").alias("flight_phase"),
                 risk.ensemble_fallback(F.col("rf_in"), F.col("gbt_in")).alias("p")),
    )
    stacked = s.select("*", F.inline(phases))
    p = F.col("p")
    return stacked.select(
        "fl_number", "airline_name", "airline_code", "origin_airport_code", "destination_airport_code",
        "flight_date", "dep_delay", "crs_elapsed_time", "distance",
        F.array(1 - p, p).alias("probability"),
        p.alias("delay_probability"),
        risk.long_decision(p).alias("predicted_delay"),
        risk.risk_band4(p).alias("risk_category"),
        F.col("scored_at").alias("prediction_timestamp"),
        F.lit("ensemble_v1").alias("model_version"),
        "flight_phase", "batch_id", "crs_dep_time",
    ).select(*LONG_COLUMNS)


def latest_per_flight(wide: DataFrame, key=FLIGHT_KEY, ties=None) -> DataFrame:
    """Each flight at its latest prediction (greatest timestamp, then batch id, then ``ties``).

    A max over a struct is combined before the shuffle, so a flight
    scored very many times never gathers its rows in one task.
    """
    others = [c for c in wide.columns if c not in key and c not in ("prediction_timestamp", "batch_id")]
    latest = F.max(F.struct("prediction_timestamp", "batch_id", *([] if ties is None else [ties.alias("_tie")]), *others)).alias("_latest")
    return wide.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*wide.columns)
