"""The latest known state of every live flight, kept by flight date.

Each micro-batch shrinks to one row per flight: its newest state, when it was
first seen and how often.  Such rows merge in any order, so responses may land
late and batches may have any size.  A batch reads and rewrites only the flight
dates it touches, and all of them switch at the same moment.  Rows tell which
batch wrote them last, so one that is retried after the switch isn't counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators import live
from delaycast.schemas import FEED_SCHEMA, FLIGHT_KEY
from delaycast.sources import runs
from delaycast.streaming.feed_stream import landed_files

STATE = (
    "airline_code string, fl_number int, origin_airport_code string, destination_airport_code string, flight_date date, "
    "newest struct<fetched_at: timestamp, response_id: bigint, position: int, flight_status: string, dep_delay: double, arrival_delay: double>, "
    "first_seen timestamp, n_seen bigint, batch_id bigint")
FILES_PER_DATE = 16  # a busy date is written by several tasks


def merge_states(states: DataFrame) -> DataFrame:
    """One row per flight from any number of partial states."""
    return states.groupBy(*FLIGHT_KEY).agg(F.max("newest").alias("newest"), F.min("first_seen").alias("first_seen"), F.sum("n_seen").alias("n_seen"))


def flight_states(feed: DataFrame) -> DataFrame:
    """What the responses tell about each flight; elements without a date name no flight."""
    f = F.col("f")
    newest = F.struct("fetched_at", "response_id", "position", f["flight_status"].alias("flight_status"),
                      f["departure"]["delay"].cast("double").alias("dep_delay"), f["arrival"]["delay"].cast("double").alias("arrival_delay"))
    seen = live.feed_flights(feed).select(*live.flight_key(f), newest.alias("newest"), F.col("fetched_at").alias("first_seen"), F.lit(1).cast("long").alias("n_seen"))
    return merge_states(seen.where("flight_date is not null"))


def update_board(batch: DataFrame, board: str, batch_id: int) -> None:
    """Merge one batch of responses into the board at the path ``board``, once."""
    changes = flight_states(batch).persist()
    try:
        dates = [r.flight_date for r in changes.select("flight_date").distinct().collect()]
        former = runs.read_runs(batch.sparkSession, board, T.StructType.fromDDL(STATE)).where(F.col("flight_date").isin(dates))
        if not dates or former.where(F.col("batch_id") == batch_id).take(1):
            return
        merged = merge_states(former.select(*changes.columns).unionByName(changes)).withColumn("batch_id", F.lit(batch_id).cast("long"))
        spread = F.pmod(F.xxhash64(*FLIGHT_KEY), F.lit(FILES_PER_DATE))
        runs.replace_runs(merged.repartition("flight_date", spread), board, "flight_date", dates)
    finally:
        changes.unpersist()


def read_board(spark: SparkSession, board: str) -> DataFrame:
    """The board as it stands: one row per flight."""
    return runs.read_runs(spark, board, T.StructType.fromDDL(STATE)).select(
        *FLIGHT_KEY, "newest.flight_status", "newest.dep_delay", "newest.arrival_delay", "first_seen", F.col("newest.fetched_at").alias("last_seen"), "n_seen")


def stream_board(spark: SparkSession, source: str, board: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the board up to date with all responses that landed since the last call, and return it."""
    (landed_files(spark, source, FEED_SCHEMA, max_files_per_trigger).writeStream
     .foreachBatch(lambda batch, batch_id: update_board(batch, board, batch_id))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    return read_board(spark, board)
