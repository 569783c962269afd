"""Near-copies of embedding vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms, and its largest
coordinate with its sign is its hash: the nearest corner of a cross-polytope.
Three turns make a bucket.  Each vector also goes to the buckets of its second
largest coordinates (multiprobe), in each of twelve tables.  In small buckets,
signs of random projections tell chance meetings apart first.  Exact cosines link
the vectors of a bucket, links make groups, and within each group exact cosines
of all members count the links.  Vectors are compared block by block; blocks
pass on counts and connected vectors, never pairs.  Equal vectors take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.components import components
from delaycast.llm.storage import apart, stored
from delaycast.llm.words import mix

TABLES, TURNS, PROBES = 12, 3, 2
BLOCK = 512
#: Of 128 projections, vectors at a cosine of 0.9 differ in 18 signs on average and in over 44 with a probability of 1e-9.
SIGNS, FAR = 128, 44
SMALL = 64


def _turned(x: np.ndarray, table: int, turn: int) -> np.ndarray:
    """Random signs and a fast Hadamard transform, three times."""
    n = 1 << max(1, (x.shape[1] - 1).bit_length())
    draw = np.random.default_rng([n, table, turn])
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    for _ in range(3):
        x = x * draw.choice([-1.0, 1.0], n)
        half = 1
        while half < n:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
            half *= 2
    return x


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """The buckets of each vector, PROBES ** TURNS in each table."""
    out = []
    for table in range(TABLES):
        keys = np.full((len(x), 1), x.shape[1] * TABLES + table, dtype=np.uint64)
        for turn in range(TURNS):
            turned = _turned(x, table, turn)
            largest = np.argpartition(-np.abs(turned), PROBES - 1, axis=1)[:, :PROBES]
            corners = 2 * largest + (np.take_along_axis(turned, largest, 1) < 0)
            keys = mix(keys[:, :, None] * np.uint64(0x9E3779B97F4A7C15) + corners[:, None, :].astype(np.uint64)).reshape(len(x), -1)
        out.append(keys)
    return np.hstack(out).view(np.int64)


def _rows_by_length(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Vectors of one length at a time: their rows and values as double; null and empty ones are left out."""
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        yield rows, lists.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hashed(vectors: DataFrame) -> DataFrame:
    """vec_id, a digest of the vector, signs of projections and its buckets; vectors that link with nothing are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in _rows_by_length(batch.column("embedding")):
                fine = np.isfinite(values).all(1) & (values != 0).any(1)
                rows, values = rows[fine], values[fine]
                if len(rows):
                    keys = bucket_keys(_unit(values))
                    side = _unit(values) @ np.random.default_rng(values.shape[1]).normal(size=(values.shape[1], SIGNS)) > 0
                    signs = np.packbits(side, axis=1).view(np.int64)
                    lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
                    digests = pa.array([hashlib.md5(v.tobytes()).digest() for v in values + 0.0], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), digests, pa.array(signs[:, 0]), pa.array(signs[:, 1]), lists],
                                                         ["vec_id", "digest", "signs_a", "signs_b", "keys"])

    return vectors.mapInArrow(run, "vec_id long, digest binary, signs_a long, signs_b long, keys array<long>")


def _without_chance(members: DataFrame) -> DataFrame:
    """Members of buckets (vec_id, key), without those in small buckets whose signs are far from all others'."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("all")
            ids, *signs = (lists.flatten().field(f).to_numpy() for f in ("vec_id", "signs_a", "signs_b"))
            sizes = lists.value_lengths().to_numpy()
            left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(ids))  # members from this one to the end of its bucket
            near = np.zeros(len(ids), dtype=bool)
            for step in range(1, int(sizes.max(initial=0))):
                first = np.flatnonzero(left > step)
                close = first[sum(np.bitwise_count(s[first] ^ s[first + step]) for s in (x.view(np.uint64) for x in signs)) <= FAR]
                near[close] = near[close + step] = True
            yield pa.RecordBatch.from_arrays([pa.array(ids[near]), pa.array(np.repeat(batch.column("key").to_numpy(), sizes)[near])], ["vec_id", "key"])

    counts = stored(members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")
    small = members.join(counts.where(f"n <= {SMALL}"), "key").groupBy("key").agg(F.collect_list(F.struct("vec_id", "signs_a", "signs_b")).alias("all"))
    large = members.join(counts.where(f"n > {SMALL}"), "key").select("vec_id", "key")
    return small.mapInArrow(run, "vec_id long, key long").unionByName(large)


def _compare(members: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """Compare all vectors that share a key: vec_id, n (links, copies counted) and low (the smallest vec_id it is connected to).

    ``members`` has vec_id and key, ``vectors`` vec_id, embedding and copies.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[np.zeros(0, np.int64)] * 3]
            for same, *sides in zip(batch.column("same").to_pylist(), batch.column("x"), batch.column("y"), strict=True):
                ids, copies = ([side.values.field(f).to_numpy() for side in sides] for f in ("vec_id", "copies"))
                x, y = (_unit(next(_rows_by_length(side.values.field("embedding")))[1]) for side in sides)
                near = x @ y.T >= least
                if same:
                    np.fill_diagonal(near, False)
                i, j = np.nonzero(near)
                low = [ids[0].copy(), ids[1].copy()]
                while len(i):
                    before = low[0].copy()
                    np.minimum.at(low[1], j, low[0][i])
                    np.minimum.at(low[0], i, low[1][j])
                    if (before == low[0]).all():
                        break
                counts = [near @ copies[1], np.zeros(len(y), int) if same else copies[0] @ near]
                for own, n, lowest in zip(ids, counts, low, strict=True):
                    out.append([own[n > 0], n[n > 0], lowest[n > 0]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out, strict=True)], ["vec_id", "n", "low"])

    # Keys with the same members need one comparison.
    members = stored(members, "members")
    alike = [F.bit_xor(F.xxhash64("vec_id", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    shared = members.groupBy("key").agg(F.count("*").alias("n"), *alike).where("n > 1").groupBy("n", "members_0", "members_1").agg(F.min("key").alias("key"))
    shared = shared.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(apart(shared), "key").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    blocks = placed.join(vectors, "vec_id").groupBy("key", "blocks", "block").agg(F.collect_list(F.struct("vec_id", "embedding", "copies")).alias("x"))
    blocks = stored(blocks, "vector-blocks")
    several = blocks.where("blocks > 1")
    left = several.select("key", "x", F.col("block").alias("own"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"))
    pairs = left.join(several.select("key", "block", F.col("x").alias("y")), ["key", "block"]).select((F.col("own") == F.col("block")).alias("same"), "x", "y")
    pairs = pairs.unionByName(blocks.where("blocks = 1").select(F.lit(True).alias("same"), "x", F.col("x").alias("y")))
    return pairs.mapInArrow(run, "vec_id long, n long, low long")


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``least``: vec_id, n_links, component_id, kept.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``.  ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest vec_id
    that links lead to and ``kept`` marks that vector.  Vectors that are null, all
    zero, or hold nulls or values that aren't finite link with nothing, as do
    vectors of different lengths.  No pair below ``least`` is linked; a pair at
    0.9 is found with a probability of 0.95, one at 0.95 with 0.999.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    hashed = stored(_hashed(vectors), "hashed-vectors")
    same = stored(hashed.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "equal-vectors")
    distinct = stored(vectors.join(same.select(F.col("first").alias("vec_id"), "copies"), "vec_id"), "distinct-vectors")

    members = hashed.join(distinct.select("vec_id"), "vec_id", "left_semi").select("vec_id", "signs_a", "signs_b", F.explode("keys").alias("key"))
    groups = stored(components(_compare(_without_chance(members), distinct, least).select("vec_id", "low").distinct()), "vector-groups")
    counts = _compare(groups.select(F.col("id").alias("vec_id"), F.col("component").alias("key")), distinct, least).groupBy("vec_id").agg(F.sum("n").alias("n"))

    found = same.join(groups, F.col("first") == F.col("id"), "left").join(counts, F.col("first") == F.col("vec_id"), "left")
    found = found.select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "first").alias("component"))
    found = hashed.select("vec_id", "digest").join(apart(found), "digest").drop("digest")
    component = F.coalesce("component", "vec_id")
    out = vectors.select("vec_id").join(found, "vec_id", "left")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
