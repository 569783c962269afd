"""delaycast: flight-delay analytics as Spark DataFrame jobs.

Layers (Bronze, Silver, Gold), live-feed flattening, model training and
scoring, recommendations and dashboard reports, each written as a plain
function over DataFrames so that Catalyst plans the whole job.
"""

__all__ = ["session", "schemas"]
