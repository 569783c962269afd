"""Probability presentation: percentages, risk bands, decisions and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARROW = " → "
BAND_ORDER = ["High", "Medium", "Low"]
LONG_BAND_ORDER = ["High Risk", "Medium Risk", "Low Risk"]


def as_percent(p: Column) -> Column:
    """``p * 100`` as decimal(5,2), rounded half up."""
    return (p * 100).cast("decimal(5,2)")


def risk_band3(p: Column) -> Column:
    """High at >= 0.7, Medium at >= 0.5, else Low, judged on the unrounded value."""
    return F.when(p >= 0.7, "High").when(p >= 0.5, "Medium").when(p.isNotNull(), "Low")


def risk_band4(p: Column) -> Column:
    """Four-level band of the long form."""
    return (F.when(p >= 0.75, "High Risk").when(p >= 0.5, "Medium Risk")
            .when(p >= 0.25, "Low Risk").otherwise("Very Low Risk"))


def long_decision(p: Column) -> Column:
    """'Delayed' above 0.5 (exclusive), else 'On-Time'."""
    return F.when(p > 0.5, "Delayed").otherwise("On-Time")


def delay_label(arrival_delay: Column, threshold: float = 15.0) -> Column:
    """1.0 for a delay of ``threshold`` minutes or more, 0.0 below, NULL when unknown or NaN."""
    known = arrival_delay.isNotNull() & ~F.isnan(arrival_delay)
    return F.when(known, F.when(arrival_delay >= threshold, 1.0).otherwise(0.0))


def actual_delayed(label: Column) -> Column:
    return F.when(label == 1.0, "Yes").when(label == 0.0, "No")


def route_label(origin: Column, dest: Column) -> Column:
    """``ORIGIN → DEST``; NULL when a part is NULL."""
    return F.concat(origin, F.lit(ARROW), dest)


def flight_label(code: Column, number: Column) -> Column:
    """``DL1234``; NULL when a part is NULL."""
    return F.concat(code, number.cast("string"))


def severity(band: Column, order=BAND_ORDER) -> Column:
    """1-based position of a band in ``order``; bands outside it come last."""
    pos = F.array_position(F.array(*[F.lit(b) for b in order]), band)
    return F.when(band.isNull() | (pos == 0), len(order) + 1).otherwise(pos).cast("int")


def ensemble(a: Column, b: Column) -> Column:
    """Plain mean, NULL when a member is NULL."""
    return (a + b) / 2


def ensemble_fallback(a: Column, b: Column) -> Column:
    """Mean of the non-NULL members, 0.0 when both are NULL."""
    return F.coalesce((a + b) / 2, a, b, F.lit(0.0))


def round_half_up(x: Column, digits: int) -> Column:
    """Half-up rounding to a double."""
    return F.round(x, digits).cast("double")
