"""One alert per flight, when its in-flight risk first turns High.

Each micro-batch keeps the earliest High prediction of each of its flights as
its own partition of the alert table; a retried batch replaces that partition.
The alerts are the earliest entry per flight over all batches, so neither the
order of arrival nor the size of the batches matters, however late a row comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators.scoring import predictions_wide
from delaycast.schemas import FLIGHT_KEY
from delaycast.sources import runs
from delaycast.streaming.feed_stream import landed_files

ALERTS = ("airline_code string, fl_number int, origin_airport_code string, destination_airport_code string, flight_date date, "
          "alerted_at timestamp, alert_probability decimal(5,2)")


def first_alerts(alerts: DataFrame) -> DataFrame:
    """The earliest alert per flight, of several at the same time the one with the greatest probability."""
    first = F.min(F.struct("alerted_at", (-F.col("alert_probability")).alias("least"))).alias("first")
    return alerts.groupBy(*FLIGHT_KEY).agg(first).select(
        *FLIGHT_KEY, "first.alerted_at", (-F.col("first.least")).cast("decimal(5,2)").alias("alert_probability"))


def write_alerts(batch: DataFrame, alerts: str, batch_id: int) -> None:
    """Keep the alerts that one batch of model scores raises."""
    high = predictions_wide(batch, dedupe=False).where("delay_risk_in_flight = 'High'").select(
        *FLIGHT_KEY, F.col("prediction_timestamp").alias("alerted_at"), F.col("probability_delay_in_pct").alias("alert_probability"))
    runs.append_run(first_alerts(high), alerts, f"batch-{batch_id}")


def stream_alerts(spark: SparkSession, source: str, alerts: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch all scores that landed since the last call, then return the alerts raised so far."""
    schema = spark.read.parquet(source).schema
    (landed_files(spark, source, schema, max_files_per_trigger).writeStream
     .foreachBatch(lambda batch, batch_id: write_alerts(batch, alerts, batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return first_alerts(runs.read_runs(spark, alerts, T.StructType.fromDDL(ALERTS)))
