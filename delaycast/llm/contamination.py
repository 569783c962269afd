"""Words of training documents that also stand in benchmark items, found by winnowing.

A shared span counts from ten words on.  Of each ten words in a row, the
smallest hash of a five-word run is a fingerprint, so documents and items that
share ten words share a fingerprint.  Documents meet the items' fingerprints in
a join and each hit is extended to all ten-word windows around it.  An item of
fewer words is one window of its own length; documents keep all runs of that
length for it.

Most fingerprints of documents match nothing.  A bitmap of the items'
fingerprints, of fixed size whatever the benchmark's, drops them before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.llm.storage import stored
from delaycast.llm.words import LETTERS_AND_DIGITS, Words, chain, find_words, slices

SPAN, RUN = 10, 5
BITMAP_BITS = 1 << 25
PART_BITS = 1 << 15  # what bitmap_construct_agg holds

FINGERPRINTS = "array<struct<words: int, at: int, hash: long, windows: array<long>>>"


def _inside(owner: np.ndarray, length: int) -> np.ndarray:
    """By first word: whether so many words in a row belong to one document."""
    return owner[:len(owner) - length + 1] == owner[length - 1:] if len(owner) >= length else np.zeros(0, bool)


def winnow(words: Words) -> np.ndarray:
    """Positions of the runs that have the smallest hash in some span."""
    runs, whole = chain(words.hashes, RUN), _inside(words.documents(), SPAN)
    chosen = np.zeros(len(runs), dtype=bool)
    if len(whole):
        n = len(whole)
        least = runs[:n].copy()
        for i in range(1, SPAN - RUN + 1):
            np.minimum(least, runs[i:i + n], out=least)
        for i in range(SPAN - RUN + 1):
            chosen[i:i + n] |= whole & (runs[i:i + n] == least)
    return np.flatnonzero(chosen)


def _fingerprints(words: Words, lengths: list[int], bitmap: np.ndarray | None) -> pa.Array:
    """Fingerprints of each document, of spans and of runs of the given shorter lengths."""
    owner, parts = words.documents(), []
    spans, whole = chain(words.hashes, SPAN), _inside(words.documents(), SPAN)
    for length in [SPAN, *lengths]:
        if length == SPAN:
            at, hashes = winnow(words), chain(words.hashes, RUN)
        else:
            at, hashes = np.flatnonzero(_inside(owner, length)), chain(words.hashes, length)
        values = hashes[at]
        if bitmap is not None:
            slots = values & np.uint64(BITMAP_BITS - 1)
            known = (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at, values = at[known], values[known]
        if length == SPAN:  # the windows that begin 0 to 5 words before the run; null where they leave the document
            begins = at[:, None] - np.arange(SPAN - RUN + 1)
            usable = (begins >= 0) & (begins < len(spans))
            begins = np.where(usable, begins, 0)
            windows = spans[begins] if len(spans) else np.zeros(begins.shape, np.uint64)
            usable &= whole[begins] if len(spans) else False
        else:
            windows, usable = values[:, None], np.ones((len(at), 1), bool)
        lists = pa.ListArray.from_arrays(
            np.arange(len(at) + 1, dtype=np.int32) * windows.shape[1], pa.array(windows.view(np.int64).ravel(), mask=~usable.ravel()))
        parts.append((owner[at], length, at - words.bounds[owner[at]], values, lists))
    owners = np.concatenate([p[0] for p in parts])
    order = np.argsort(owners, kind="stable")
    rows = pa.StructArray.from_arrays([
        pa.array(np.concatenate([np.full(len(p[0]), p[1], np.int32) for p in parts])),
        pa.array(np.concatenate([p[2] for p in parts]).astype(np.int32)),
        pa.array(np.concatenate([p[3] for p in parts]).view(np.int64)),
        pa.concat_arrays([p[4] for p in parts]),
    ], ["words", "at", "hash", "windows"]).take(pa.array(order))
    return pa.ListArray.from_arrays(np.searchsorted(owners[order], np.arange(len(words.bounds))).astype(np.int32), rows)


def _describe(texts: DataFrame, key: str, lengths: list[int], bitmap=None) -> DataFrame:
    """key, n_words and the fingerprints of each text; with a bitmap, only those that may match.

    Without a bitmap, texts shorter than a span get one fingerprint: all their words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.frombuffer(bitmap.value, np.uint8)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS_AND_DIGITS)
                n_words = pa.array(np.diff(words.bounds), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(key), n_words, _fingerprints(words, lengths, known)], [key, "n_words", "fingerprints"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, F.col("text").cast("string")).mapInArrow(run, f"{key} {kind}, n_words long, fingerprints {FINGERPRINTS}")


def _bitmap(fingerprints: DataFrame) -> bytes:
    """One bit per fingerprint hash, modulo the size; at most BITMAP_BITS / 8 bytes reach the driver."""
    slot = F.col("hash").bitwiseAND(BITMAP_BITS - 1)
    parts = fingerprints.groupBy(F.floor(slot / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(slot % PART_BITS).alias("bits"))
    out = bytearray(BITMAP_BITS // 8)
    for part, bits in parts.collect():
        out[part * PART_BITS // 8:(part + 1) * PART_BITS // 8] = bits
    return bytes(out)


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """What each document shares with benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns one row per document: doc_id, n_words, n_hit (words inside a shared
    window), n_items, items (their ids as sorted strings) and contaminated.
    Texts that are null or hold no word share nothing.  An item without an id
    counts for n_hit but isn't listed.
    """
    spark = docs.sparkSession
    items = stored(_describe(items, "item_id", list(range(1, SPAN))), "benchmark-fingerprints")
    # An item shorter than a span counts as a whole only, so just its run of its own length stays.
    prints = items.select("item_id", "n_words", F.inline("fingerprints")).where(f"words = least(n_words, {SPAN})").drop("at", "n_words")
    lengths = [r.words for r in prints.select("words").distinct().collect() if r.words < SPAN]
    described = stored(_describe(docs, "doc_id", sorted(lengths), spark.sparkContext.broadcast(_bitmap(prints))), "document-fingerprints")

    hits = described.select("doc_id", F.inline("fingerprints"))
    hits = hits.join(prints.withColumnRenamed("windows", "others"), ["words", "hash"])
    shared = F.expr("filter(sequence(0, size(windows) - 1), i -> windows[i] = others[i])")
    hits = hits.select("doc_id", "item_id", "words", "at", F.explode(shared).alias("back"))
    hits = stored(hits.select("doc_id", "item_id", "words", (F.col("at") - F.col("back")).alias("begin")).distinct(), "shared-windows")

    before = Window.partitionBy("doc_id").orderBy("begin", "words").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("begin") + F.col("words")
    spans = hits.select("doc_id", "begin", "words").distinct()
    new = end - F.greatest("begin", F.coalesce(F.max(end).over(before), F.lit(0)))
    n_hit = spans.select("doc_id", F.greatest(new, F.lit(0)).alias("new")).groupBy("doc_id").agg(F.sum("new").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))

    out = described.select("doc_id", "n_words").join(n_hit, "doc_id", "left").join(found, "doc_id", "left")
    n_hit, names = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return out.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), names.alias("items"), (n_hit > 0).alias("contaminated"))
