"""Languages of texts by string kernels.

Two texts are as similar as the sets of letter runs (two to four bytes long,
words parted by one space) that occur in them: the number of shared runs over
the root of the product of both numbers.  A sample of labelled texts is compared
with some of its own as landmarks (Nyström's approximation of the kernel) and a
ridge regression per language learns from these similarities.  As the kernel is
a product of presence vectors, landmarks and regression fold into one matrix,
and texts are scored by one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.words import text_bytes

RUNS = (2, 3, 4)
SLOTS = 1 << 15
LANDMARKS, SAMPLE = 256, 3000
RIDGE = 1e-3
UNKNOWN = "und"

_CODES = np.full(256, 32, dtype=np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(97, 123)
_CODES[128:] = np.arange(128, 256)


def run_presence(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Blocks of rows: the first row's number and which hashed letter runs occur in each whole text."""
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = min(len(column), first + 64)
        out = np.zeros((last - first, SLOTS), dtype=bool)
        for row in range(first, last):
            for begin in range(int(offsets[row]), int(offsets[row + 1]), 1 << 20):  # long texts in pieces that overlap by a run
                codes = _CODES[data[begin:min(begin + (1 << 20) + max(RUNS) - 1, offsets[row + 1])]]
                spaces = codes == 32
                codes = codes[~(spaces & np.concatenate([[False], spaces[:-1]]))]
                for n in RUNS:
                    runs = codes[:max(0, len(codes) - n + 1)].copy()
                    for i in range(1, n):
                        runs = runs * np.uint32(0x01000193) + codes[i:len(codes) - n + 1 + i]
                    out[row - first, (runs * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(17)] = True
        yield first, out
        first = last


def _unit(presence: np.ndarray) -> np.ndarray:
    """Presence vectors of length 1, so that products are similarities."""
    return presence.astype(np.float32) / np.sqrt(np.maximum(presence.sum(1, keepdims=True), 1)).astype(np.float32)


def fit(packed: np.ndarray, languages: np.ndarray, names: list[str]) -> np.ndarray:
    """Weights of each hashed run for each language, from packed presence vectors; the first ones serve as landmarks."""
    def blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
        for first in range(0, len(rows), 64):
            yield _unit(np.unpackbits(rows[first:first + 64], axis=1))

    marks = np.vstack(list(blocks(packed[:LANDMARKS])))
    similar = np.vstack([block @ marks.T for block in blocks(packed)]).astype(np.float64)
    among = similar[:len(marks)]
    wanted = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
    weights = np.linalg.solve(similar.T @ similar + RIDGE * len(similar) * among + 1e-6 * np.eye(len(marks)), similar.T @ wanted)
    return marks.T @ weights.astype(np.float32)


def _sample(docs: DataFrame, size: int) -> DataFrame:
    """lang and packed presence vector of labelled texts, as many of each language, in an order that a hash gives.

    Only ids whose hash lies under a bound are ranked.  The bound follows from the
    number of texts in the language and lets about twice as many pass as are wanted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [row.tobytes() for _, presence in run_presence(batch.column("text")) for row in np.packbits(presence, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("place"), batch.column("lang"), pa.array(packed, pa.binary())], ["place", "lang", "presence"])

    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("drawn"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n"))
    each = max(1, size // max(1, counts.count()))
    position = F.col("drawn") / F.lit(2.0 ** 64) + 0.5  # where the hash lies between the least and the greatest, 0 to 1
    # As few rows as there are languages; joined in place, so that only ids under the bound are shuffled.
    known = known.join(F.broadcast(counts), "lang").where(position * F.col("n") <= 2 * each + 100)
    known = known.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "doc_id"))).where(F.col("place") <= each)
    known = known.groupBy("doc_id").agg(F.min("lang").alias("lang"), F.min("place").alias("place"))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(known, "doc_id").select("place", "lang", "text")
    return texts.mapInArrow(run, "place int, lang string, presence binary").orderBy("place", "lang").limit(size).select("lang", "presence")


def languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Predict the language of each whole text: doc_id, lang_pred, score (0 to 1).

    ``docs`` has doc_id and text; ``labelled`` has doc_id, text and lang, of
    which at most ``sample`` texts are learned from.  Texts that are null or have
    no letter get "und" and score 0, as do all if nothing is labelled.
    """
    rows = _sample(labelled, sample).toArrow().combine_chunks()
    names = sorted(set(rows.column("lang").to_pylist()))
    packed = np.frombuffer(b"".join(rows.column("presence").to_pylist()), np.uint8).reshape(-1, SLOTS // 8)
    weights = fit(packed, np.array(rows.column("lang").to_pylist(), dtype=object), names) if names else None
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lettered = np.array(batch.column("lettered").to_pylist(), dtype=bool)
            best, score = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
            if names:
                for first, presence in run_presence(texts):
                    found = _unit(presence) @ shared.value
                    part = slice(first, first + len(found))
                    best[part], score[part] = found.argmax(1), np.clip((found.max(1) + 1) / 2, 0, 1)
            known = lettered & bool(names)
            predicted = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(predicted, pa.string()), pa.array(np.where(known, score, 0.0))], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.rlike("text", F.lit(r"\p{L}")), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
