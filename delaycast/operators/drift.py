"""How far live feature values have moved away from those the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.operators.ordered import running_sums
from delaycast.session import checkpoint_root


def _value_counts(history: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """Rows per feature and value on both sides; numbers in ``number``, text and flags in ``text``."""
    kinds = {f.name: f.dataType for f in history.schema.fields}

    def value(name: str):
        number = isinstance(kinds[name], T.NumericType)
        return F.struct(
            F.lit(name).alias("feature"),
            (F.lit(None) if number else F.col(name)).cast("string").alias("text"),
            (F.col(name) if number else F.lit(None)).cast("double").alias("number"),
            F.lit(isinstance(kinds[name], T.StringType)).alias("named"))

    values = F.inline(F.array(*[value(name) for name in features]))
    rows = history.select(F.lit(1).alias("h"), F.lit(0).alias("l"), values).unionAll(
        live.select(F.lit(0).alias("h"), F.lit(1).alias("l"), values))
    return rows.groupBy("feature", "text", "number", "named").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))


def feature_drift(history: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: row counts, distance of the two distributions and share of unseen values.

    Both tables have the columns ``features`` without NULLs.  For text and flags
    the distance is half the summed difference of shares, for numbers the
    greatest difference of the cumulative shares.  Both are NULL if a side is
    empty; the unseen share is also NULL for numbers and flags.
    """
    spark = history.sparkSession
    checkpoint_root(spark)
    counts = _value_counts(history, live, features).checkpoint()
    totals = counts.groupBy("feature").agg(F.sum("h").alias("n_h"), F.sum("l").alias("n_l"), F.first("named").alias("named"))
    both = F.broadcast(totals.where("n_h > 0 and n_l > 0"))  # a row per feature
    apart = F.abs(F.col("h") / F.col("n_h") - F.col("l") / F.col("n_l"))
    texts = counts.where("text is not null").join(both.drop("named"), "feature").groupBy("feature").agg(
        (F.sum(apart) / 2).alias("drift"),
        F.when(F.first("named"), F.sum(F.when(F.col("h") == 0, F.col("l")).otherwise(0)) / F.first("n_l")).alias("unseen_share"))
    upto = running_sums(counts.where("number is not null").select("feature", "number", "h", "l"), ["feature"], [F.col("number")],
                        {"up_h": F.col("h"), "up_l": F.col("l")})
    gap = F.abs(F.col("up_h") / F.col("n_h") - F.col("up_l") / F.col("n_l"))
    numbers = upto.join(both, "feature").groupBy("feature").agg(
        F.max(gap).alias("drift"), F.lit(None).cast("double").alias("unseen_share"))
    names = spark.createDataFrame([(name,) for name in features], "feature string")
    return names.join(totals, "feature", "left").join(texts.unionByName(numbers), "feature", "left").select(
        "feature", F.coalesce("n_h", F.lit(0)).alias("n_history"), F.coalesce("n_l", F.lit(0)).alias("n_live"),
        F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"), "unseen_share")
