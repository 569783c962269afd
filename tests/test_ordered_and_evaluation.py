"""Scalable ordered operations and exact evaluation checked against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from delaycast.operators.ordered import positions, running_sums


def _scores(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(rnd.random() < 0.3)
        p = round(min(1.0, max(0.0, rnd.gauss(0.35 + 0.3 * label, 0.2))), 2)  # rounding makes ties
        rows.append((rnd.choice(["a", "b"]), label, p))
    return rows


def test_running_sums_match_window(spark):
    rows = [(g, i, float(i % 7)) for g in ("x", "y") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    got = {(r.g, r.k): r.c for r in running_sums(df, ["g"], [F.col("k").desc()], {"c": F.col("v")}, partitions=5).collect()}
    w = Window.partitionBy("g").orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.g, r.k): r.c for r in df.withColumn("c", F.sum("v").over(w)).collect()}
    assert got == want


def test_positions_are_a_permutation(spark):
    df = spark.range(1000).withColumn("v", F.rand(3))
    ranked = positions(df, [F.col("v").desc(), F.col("id")], partitions=7).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 1001))
    assert all(a.v >= b.v for a, b in zip(by_rank, by_rank[1:]))
