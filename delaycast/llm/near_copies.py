"""Near-copies of documents by MinHash over word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75; a group is what links connect.  The steps:

1. One pass over the texts gives each document a digest of its set and the
   minima of 128 universal hashes.  Documents with equal sets become one row.
2. Documents that agree on all four minima of one of 32 bands share a bucket.
   A pair at the threshold misses all bands with a probability of 5 in a million.
3. In each bucket, all members are compared with one member only: the one that
   shares the most buckets with others, which is the original of a family of
   edited copies.  Signatures sort out pairs that are clearly below the
   threshold, full sets confirm the rest.
4. Documents compared with the same member but left in different groups are
   compared with each other, block by block, so that no link is lost to the
   choice of one member.  Only links leave a block.  Shingles that no other such
   document has bound the similarity of a document with all others, which spares
   most of these comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import components
from delaycast.llm.storage import apart, stored
from delaycast.llm.words import BETWEEN_SPACES, find_words, mix, shingles, slices

WORDS = 5
HASHES, ROWS = 128, 4
#: Pairs whose signatures agree less are under 0.75 but for one case in a million.
LEAST_AGREEMENT = 72
#: Documents in a block of step 4, and shingles that it holds on average at most.
BLOCK, BLOCK_SHINGLES = 128, 1 << 20

_DRAW = np.random.default_rng(20240501)
_TIMES = _DRAW.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _DRAW.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2)


def _signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of all hashes for sets that aren't empty: one row each, 32 bits a value."""
    values = np.concatenate(sets)
    starts = np.cumsum([0] + [len(x) for x in sets[:-1]])
    out, work = np.empty((len(sets), HASHES), dtype=np.uint32), np.empty_like(values)
    for i in range(HASHES):
        np.multiply(values, _TIMES[i], out=work)
        np.add(work, _PLUS[i], out=work)
        out[:, i] = np.minimum.reduceat(work, starts) >> np.uint64(32)
    return out


def _buckets(signatures: np.ndarray) -> np.ndarray:
    bands = signatures.astype(np.uint64).reshape(len(signatures), HASHES // ROWS, ROWS)
    keys = np.broadcast_to(np.arange(HASHES // ROWS, dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, set_a and set_b (digest of the set), signature, buckets.

    Empty and null texts have no shingle, a null signature and no buckets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingles(find_words(part.column("text"), BETWEEN_SPACES), WORDS)
                sizes = np.array([len(x) for x in sets])
                filled = np.flatnonzero(sizes)
                digests = np.zeros((2, len(sets)), dtype=np.uint64)
                signatures: list = [None] * len(sets)
                buckets: list = [[]] * len(sets)
                if len(filled):
                    kept = [sets[i] for i in filled]
                    values, starts = np.concatenate(kept), np.cumsum([0] + [len(x) for x in kept[:-1]])
                    digests[0, filled] = np.add.reduceat(mix(values), starts)
                    digests[1, filled] = np.add.reduceat(mix(values ^ np.uint64(0x5555555555555555)), starts)
                    minima = _signatures(kept)
                    for i, row, keys in zip(filled, minima, _buckets(minima), strict=True):
                        signatures[i], buckets[i] = row.view(np.int32), keys
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests[0].view(np.int64)),
                    pa.array(digests[1].view(np.int64)), pa.array(signatures, pa.list_(pa.int32())), pa.array(buckets, pa.list_(pa.int64())),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>, buckets array<long>")


def _shingle_lists(docs: DataFrame) -> DataFrame:
    """doc_id and its sorted distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingles(find_words(part.column("text"), BETWEEN_SPACES), WORDS)
                ends = np.cumsum([0] + [len(x) for x in sets]).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])

    return docs.mapInArrow(run, "doc_id long, shingles array<long>")


def _alike(pairs: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray], bool]) -> DataFrame:
    """Ids of the pairs whose values of ``column`` pass the test."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = batch.column(f"{column}_a"), batch.column(f"{column}_b")
            good = [test(x[i].values.to_numpy(), y[i].values.to_numpy()) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.select("a", "b", f"{column}_a", f"{column}_b").mapInArrow(run, "a long, b long")


def _signatures_agree(a: np.ndarray, b: np.ndarray) -> bool:
    return np.count_nonzero(a == b) >= LEAST_AGREEMENT


def _sets_agree(a: np.ndarray, b: np.ndarray) -> bool:
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    common = np.count_nonzero(both[1:] == both[:-1])
    return 100 * common >= 75 * (len(both) - common)


def _confirm(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of documents whose similarity reaches the threshold."""
    def joined(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            rows = rows.join(values.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return rows

    likely = stored(_alike(joined(pairs, sets, "signature"), "signature", _signatures_agree), "likely-pairs")
    named = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    shingled = stored(_shingle_lists(docs.join(named, "doc_id", "left_semi")), "shingle-sets")
    return _alike(joined(likely, shingled, "shingles"), "shingles", _sets_agree)


def _links_in_blocks(pairs: DataFrame) -> DataFrame:
    """Links between documents of different groups, one from block ``x`` and one from block ``y``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(batch.num_rows):
                (x_id, x_group, x_common, x_set), (y_id, y_group, y_common, y_set) = (
                    [batch.column(side)[i].values.field(name) for name in ("doc_id", "component", "common", "shingles")] for side in ("x", "y"))
                x_size, y_size = (np.diff(sets.offsets.to_numpy()) for sets in (x_set, y_set))
                able = 7 * np.minimum.outer(x_common.to_numpy(), y_common.to_numpy()) >= 3 * np.add.outer(x_size, y_size)
                for j, k in np.argwhere(able & (x_group.to_numpy()[:, None] != y_group.to_numpy())):
                    if _sets_agree(x_set[int(j)].values.to_numpy(), y_set[int(k)].values.to_numpy()):
                        found.append((x_id[int(j)].as_py(), y_id[int(k)].as_py()))
            yield pa.RecordBatch.from_arrays([pa.array([max(f) for f in found], pa.int64()), pa.array([min(f) for f in found], pa.int64())], ["a", "b"])

    return pairs.select("x", "y").mapInArrow(run, "a long, b long")


def _links_across_groups(families: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) between documents of one family that are in different groups so far."""
    placed = families.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", "pivot", F.coalesce("component", "doc_id").alias("component"))
    placed = stored(placed, "placed")
    split = placed.groupBy("pivot").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("pivot")
    placed = stored(placed.join(apart(split), "pivot", "left_semi"), "split-families")

    lists = stored(_shingle_lists(docs.join(placed.select("doc_id").distinct(), "doc_id", "left_semi")), "shingle-lists")
    alone = lists.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    alone = alone.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    common = lists.join(alone, "doc_id", "left").withColumn("common", F.size("shingles") - F.coalesce("alone", F.lit(0)))
    able = stored(placed.join(common.where("4 * common >= 3 * size(shingles)"), "doc_id"), "able-to-link")

    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int")
    counts = able.groupBy("pivot").agg(blocks.alias("blocks"))
    blocks = able.join(apart(counts), "pivot").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    # Without this step the grouping would reuse the join's partitions, which hold a family in one task.
    blocks = blocks.repartition("pivot", "blocks", "block").groupBy("pivot", "blocks", "block").agg(F.collect_list(F.struct("doc_id", "component", "common", "shingles")).alias("x"))
    blocks = stored(blocks, "blocks")
    left = blocks.select("pivot", "x", F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    return _links_in_blocks(left.join(blocks.select("pivot", "block", F.col("x").alias("y")), ["pivot", "block"]))


def near_copies(docs: DataFrame) -> DataFrame:
    """Group near-copies: doc_id, n_shingles, component_id, kept; one row per document.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns don't matter.
    ``component_id`` is the smallest doc_id of the group and ``kept`` marks that
    document.  Texts that are null or hold no word are alone in their group.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(describe_sets(docs), "shingle-digests")
    digest = ["n_shingles", "set_a", "set_b"]
    classes = stored(described.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("first")), "equal-sets")
    sets = stored(described.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "signature", "buckets"), "distinct-sets")

    members = sets.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(apart(shared), "bucket"), "shared-buckets")
    weights = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    pivots = members.join(weights, "doc_id").groupBy("bucket").agg(F.max(F.struct("weight", "doc_id")).alias("top"))
    families = members.join(apart(pivots.select("bucket", F.col("top.doc_id").alias("pivot"))), "bucket").select("doc_id", "pivot")
    families = stored(families.distinct(), "families")
    pairs = families.where("doc_id <> pivot").select(F.greatest("doc_id", "pivot").alias("a"), F.least("doc_id", "pivot").alias("b")).distinct()
    links = stored(_confirm(pairs, sets, docs), "links")
    more = _links_across_groups(families, stored(components(links), "groups"), docs)
    groups = components(links.unionByName(more))

    placed = classes.join(groups, F.col("first") == F.col("id"), "left").select(*digest, F.coalesce("component", "first").alias("component"))
    out = described.select("doc_id", *digest).join(apart(placed), digest, "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
