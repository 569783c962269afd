"""Mix sources of documents to target weights by systematic sampling.

All steps are DataFrame operations.  Each document of a source is expected to
be taken target / size times.  In the order of size, these expectations are
summed up, one random offset per source is added, and a document is taken once
for each whole number its sum passes.  Neighbours in that order are of like
size, so the words taken stay near the target.

The order is found without sorting a source in one task: documents are counted
per source, size and one of 1024 hash cells, the counts are summed up over
sizes and over cells, and only the documents of one cell are ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.storage import apart, stored

CELLS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words to take of each source: columns source, source_size, target.

    ``sizes`` has one row per source: source (may be null) and source_size.
    Sources in the order of their names, null last, get ``weights`` in turn and
    share the sum of all sizes by them.  No target exceeds ``most`` times its
    source's size; what is cut off goes to the other sources by weight.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("limit", most * F.col("source_size"))
    # With the tightest limits first, the right share per weight is that of the first source that stays under its limit, which is the largest of those that do.
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rows = rows.withColumn("share", left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
    fits = F.max(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share"))).over(everything)
    return rows.select("source", "source_size", F.least("limit", F.coalesce(fits * F.col("weight"), "limit")).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  A size is a number of
    words, 0 for null texts.  ``copies`` is at most ``most``, rounded up, and the
    same on every run.  A null source is a source of its own; a source without
    words has target 0 and no copies.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int")), "sizes")

    cells = sized.groupBy("source", "size", "cell").agg(F.count("*").alias("n"))
    sizes = cells.groupBy("source", "size").agg(F.sum("n").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    smaller = sizes.select(F.col("source").alias("s"), F.col("size").alias("z"), F.coalesce(F.sum("n").over(before("source", "size")), F.lit(0)).alias("smaller"))
    cells = cells.withColumn("earlier", F.coalesce(F.sum("n").over(before("source", "size", "cell")), F.lit(0)))
    cells = cells.join(apart(smaller), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    cells = stored(cells.select("s", "z", F.col("cell").alias("c"), (F.col("smaller") + F.col("earlier")).alias("ahead")), "cells")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")

    ranked = sized.withColumn("place", F.row_number().over(Window.partitionBy("source", "size", "cell").orderBy("doc_id")))
    ranked = ranked.join(cells, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("cell") == F.col("c")))
    ranked = ranked.select("doc_id", "source", "size", (F.col("place") + F.col("ahead")).alias("place"))
    ranked = ranked.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    passed = lambda place: F.floor(rate * place + offset)
    copies = passed(F.col("place")) - passed(F.col("place") - 1)
    return ranked.select("doc_id", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as ``mix`` takes it, with all its columns.

    Rows that share a doc_id are taken alike.
    """
    taken = mix(docs, **options).groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies")).where("copies > 0")
    taken = taken.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc_id")
    return docs.join(taken, "doc_id").select(*[docs[c] for c in docs.columns])
