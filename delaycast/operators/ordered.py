"""Ordered operations that scale: top-k with ranks, global positions, running sums.

A window ordered over a whole table (or over one huge group) runs in a single
task.  ``running_sums`` instead range-partitions the rows on the sort key, sums
each partition, turns those few per-partition totals into offsets, and adds
each row's in-partition running sum to its partition's offset.  The ranged rows
are checkpointed so both uses see the very same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based ranks (a limited sort, then k rows numbered)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_sums(df: DataFrame, group: list[str], order: list[Column], sums: dict[str, Column],
                 partitions: int | None = None) -> DataFrame:
    """Add ``name`` = running sum of each ``sums`` expression within ``group`` in ``order``.

    Sums are inclusive of the current row.  Rows that tie on the order keys are
    summed in an arbitrary but fixed order, so callers aggregate ties first.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or _partitions(df)
    keys = [F.col(g) for g in group] + list(order)
    base = df.select("*", *[expr.alias(f"_v_{name}") for name, expr in sums.items()])
    ranged = (base.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())).checkpoint(eager=True)
    totals = ranged.groupBy("_pid", *group).agg(*[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, *[
        F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums])
    upto = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(f"_v_{name}").over(upto).alias(f"_l_{name}") for name in sums])
    joined = local.join(F.broadcast(offsets), ["_pid", *group], "inner")
    out = joined.select("*", *[(F.col(f"_o_{name}") + F.col(f"_l_{name}")).alias(name) for name in sums])
    helper = [c for c in out.columns if c.startswith(("_v_", "_t_", "_o_", "_l_")) or c == "_pid"]
    return out.drop(*helper)


def positions(df: DataFrame, order: list[Column], col: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in the global ``order``, computed without one big task."""
    out = running_sums(df, [], order, {col: F.lit(1)}, partitions)
    return out.withColumn(col, F.col(col).cast("long"))
