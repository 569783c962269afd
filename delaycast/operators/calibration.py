"""Delay probabilities corrected to the share of flights that were really late."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions.risk import risk_band3
from delaycast.operators.layers import nan_to_null
from delaycast.operators.scoring import scored_wide

PHASE_ENSEMBLES = {"pre_departure": "ens_pre", "in_flight": "ens_in"}
NEAR = 1e-9  # means of a pool may miss a band's limit by rounding


def fit_steps(known: DataFrame, probability: str, label: str = "label") -> list[tuple[float, float]]:
    """The rising step function of ``probability`` closest to the labels: (from, value) of its steps.

    Equal probabilities are pooled before the fit.  What reaches the driver are the
    steps of the fit, which are few where labels are 0 or 1.  Empty without rows.
    """
    pooled = known.where(F.col(probability).isNotNull() & F.col(label).isNotNull()).groupBy(probability).agg(
        F.avg(label).alias("share"), F.count("*").cast("double").alias("weight")).persist()
    try:
        if pooled.isEmpty():
            return []
        model = IsotonicRegression(featuresCol=probability, labelCol="share", weightCol="weight").fit(pooled)
        return list(zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True))
    finally:
        pooled.unpersist()


def on_steps(df: DataFrame, probability: str, steps: list[tuple[float, float]], name: str) -> DataFrame:
    """Add the value of the step each probability stands on; those below the first step take the first."""
    if not steps:
        return df.withColumn(name, F.lit(None).cast("double"))
    splits = [-math.inf, *(start for start, _ in steps), math.inf]
    values = F.lit([steps[0][1], *(value for _, value in steps)])
    place = Bucketizer(splits=splits, inputCol=probability, outputCol="_step", handleInvalid="keep").transform(df)
    return place.withColumn(name, F.when(F.col(probability).isNotNull(), F.get(values, F.col("_step").cast("int")))).drop("_step")


def calibrated_predictions(scores: DataFrame) -> DataFrame:
    """Each prediction and phase with its calibrated probability and the risk bands before and after.

    Both phases are fitted apart, on all rows whose outcome is known.  Rows with an
    unknown probability keep nulls.
    """
    rows = scored_wide(scores)
    rows = rows.withColumns({c: nan_to_null(F.col(c)) for c in PHASE_ENSEMBLES.values()})
    for phase, column in PHASE_ENSEMBLES.items():
        rows = on_steps(rows, column, fit_steps(rows, column), f"{phase}_calibrated")
    phases = F.array(*[F.struct(F.lit(phase).alias("phase"), F.col(column).alias("probability"), F.col(f"{phase}_calibrated").alias("calibrated_probability"))
                       for phase, column in PHASE_ENSEMBLES.items()])
    return rows.select("batch_id", "prediction_timestamp", "airline_code", "fl_number", "origin_airport_code", "destination_airport_code", "flight_date",
                       F.inline(phases)).withColumns({
        "risk": risk_band3(F.col("probability")), "calibrated_risk": risk_band3(F.col("calibrated_probability") + NEAR)})
