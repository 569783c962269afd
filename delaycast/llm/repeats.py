"""Passages of at least 50 words that occur more than once, by sparse suffix arrays.

Of each 50 words in a row, the ten-word run with the smallest hash is kept as the
beginning of a suffix, so equal passages keep suffixes at the same words.  The
suffixes are sorted by the words that follow, read as runs of ten, and the runs in
common with a neighbour tell how far a match can reach to the right: no other
suffix has more of them in common.  Those with a match are sorted by the words
before them in the same way, to reach out to the left.  Only passages within both
reaches are compared as a whole.  Passages found twice are repeated.  Texts that
are equal as a whole take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from delaycast.llm.storage import apart, stored
from delaycast.llm.words import BETWEEN_SPACES, Words, chain, find_words, slices

PASSAGE, RUN = 50, 10
RUNS = PASSAGE // RUN
AFTER, BEFORE = ([f"{side}_{i}" for i in range(1, RUNS)] for side in ("after", "before"))
PLACE = np.uint64((1 << 28) - 1)


def chosen_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words of all passages, and for each the run with the smallest hash, the leftmost of equals."""
    runs, owner = chain(words.hashes, RUN), words.documents()
    if len(owner) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = runs & ~PLACE | np.arange(len(runs), dtype=np.uint64)
    size, wanted = 1, PASSAGE - RUN + 1
    while size < wanted:  # minima of twice as many runs, or as many as are wanted
        step = min(size, wanted - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    begins = np.flatnonzero(owner[:len(least)] == owner[PASSAGE - 1:])
    return begins, (least[begins] & PLACE).astype(np.int64)


def _suffixes(docs: DataFrame) -> DataFrame:
    """doc_id, the word a kept suffix begins at, the hash of its first run and of the runs after and before that.

    A run that the text has no room for counts as 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), BETWEEN_SPACES)
                kept = np.unique(chosen_runs(words)[1])
                owner, runs = words.documents()[kept], chain(words.hashes, RUN)
                columns = [part.column("doc_id").take(pa.array(owner)), pa.array((kept - words.bounds[owner]).astype(np.int32)), pa.array(runs[kept].view(np.int64))]
                for step in [RUN * i for i in range(1, RUNS)] + [-RUN * i for i in range(1, RUNS)]:
                    at = kept + step
                    inside = (at >= words.bounds[owner]) & (at + RUN <= words.bounds[owner + 1])
                    found = np.zeros(len(kept), np.uint32)
                    found[inside] = runs[at[inside]] >> np.uint64(32)
                    columns.append(pa.array(found.view(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "beginning", *AFTER, *BEFORE])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, at int, beginning long, " + ", ".join(f"{name} int" for name in AFTER + BEFORE))


def _reach(suffixes: DataFrame, side: list[str], name: str) -> DataFrame:
    """Sort suffixes by their first run and those of one side; ``name`` is how many runs they share with a neighbour.

    Suffixes that share none are left out.  The first and last of each task count
    as sharing all, as their neighbours are elsewhere; the comparison of whole
    passages decides on them.
    """
    letters = ["beginning", *side]
    kept = [f for f in suffixes.schema if f.name not in side]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: pa.RecordBatch, common: np.ndarray) -> pa.RecordBatch:
            columns = [rows.column(f.name) for f in kept] + [pa.array(common.astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + [name]).filter(pa.array(common > 0))

        last, held = None, len(letters)  # the row whose neighbour is still to come, and what it shares with the one before
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            alike, shared = np.ones(len(rows) - 1, bool), np.zeros(len(rows) - 1, int)
            for letter in letters:
                values = rows.column(letter).to_numpy()
                alike &= values[1:] == values[:-1]
                shared += alike
            before = np.concatenate([[held], shared])
            yield result(rows.slice(0, len(rows) - 1), np.maximum(before[:-1], shared))
            last, held = rows.slice(len(rows) - 1), before[-1]
        if last is not None:
            yield result(last, np.array([len(letters)]))

    order = [*letters, "doc_id", "at"]
    ordered = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(run, StructType([*kept, StructField(name, IntegerType())]))


def _passages(docs: DataFrame) -> DataFrame:
    """All passages that chose one of the given suffixes (``places``) and lie in its reach: doc_id, begin, passage (a hash)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), BETWEEN_SPACES)
                begins, chosen = chosen_runs(words)
                places = part.column("places")
                at, right, left = (places.flatten().field(f).to_numpy() for f in ("at", "right", "left"))
                at = at + np.repeat(words.bounds[:-1], np.diff(places.offsets))
                # Fewer than a run's words may be shared beyond the runs in common.
                most_left, most_right = np.full((2, len(words.hashes) + 1), -1)
                most_left[at], most_right[at] = RUN * left - 1, RUN * right + RUN - 1
                before = chosen - begins
                begins = begins[(before <= most_left[chosen]) & (PASSAGE - before <= most_right[chosen])]
                owner = words.documents()[begins]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array(owner)), pa.array((begins - words.bounds[owner]).astype(np.int32)),
                    pa.array(chain(words.hashes, PASSAGE)[begins].view(np.int64))], ["doc_id", "begin", "passage"])

    return docs.select("doc_id", "text", "places").mapInArrow(run, "doc_id long, begin int, passage long")


def _word_counts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "digest", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_words"))


def repeats(docs: DataFrame) -> DataFrame:
    """Repeated passages of each document: doc_id, n_words, n_repeated, spans, first_doc_id.

    ``docs`` has ``doc_id`` (unique) and ``text``.  Words are parted by white space
    and A-Z count as a-z.  ``spans`` are (begin, end) in words, end exclusive, by
    begin; each word in them lies in 50 words that occur elsewhere too, in
    another document or the same.  ``first_doc_id`` is the smallest doc_id among
    the documents that hold one of these passages, null without any.  Null texts
    and texts of fewer than 50 words have none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("digest", F.md5("text"))
    counts = stored(_word_counts(docs), "word-counts")
    same = stored(counts.where(f"n_words >= {PASSAGE}").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "equal-texts")
    distinct = docs.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    suffixes = stored(_suffixes(distinct), "suffixes")
    matched = stored(_reach(suffixes, AFTER, "right"), "matched-suffixes")
    likely = _reach(matched, BEFORE, "left").groupBy("doc_id").agg(F.collect_list(F.struct("at", "right", "left")).alias("places"))
    passages = stored(_passages(distinct.join(apart(likely), "doc_id")), "passages")
    twice = passages.groupBy("passage").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    found = passages.join(apart(twice), "passage")

    order = Window.partitionBy("doc_id").orderBy("begin")
    fresh = F.col("begin") > F.coalesce(F.lag("begin").over(order), F.lit(-PASSAGE - 1)) + PASSAGE
    found = found.withColumn("fresh", fresh.cast("int")).withColumn("part", F.sum("fresh").over(order))
    found = found.groupBy("doc_id", "part").agg(F.min("begin").alias("begin"), (F.max("begin") + PASSAGE).alias("end"), F.min("first").alias("first"))
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"), F.min("first").alias("lowest"))

    # Texts that equal another one are repeated from the first word to the last.
    out = counts.join(apart(same), "digest", "left").join(found, "doc_id", "left")
    others = stored(found.join(same.where("n > 1").select(F.col("first").alias("doc_id"), "digest"), "doc_id").select("digest", F.col("lowest").alias("elsewhere")), "lowest")
    out = out.join(others, "digest", "left")
    whole, none = F.col("n") > 1, F.array().cast("array<struct<begin:int,end:int>>")
    spans = F.when(whole, F.array(F.struct(F.lit(0).alias("begin"), F.col("n_words").cast("int").alias("end")))).otherwise(F.coalesce("spans", none))
    return out.select("doc_id", "n_words", F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]).alias("n_repeated"), spans.alias("spans"),
                      F.when(whole, F.least("first", "elsewhere")).otherwise(F.col("lowest")).alias("first_doc_id"))
