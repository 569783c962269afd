"""Toxicity scores by weak supervision.

Many voters look at each text: lists of insulting words, patterns such as
shouting, and words or word beginnings that labelled toxic texts have and clean
ones don't (beginnings catch inflected forms).  A generative label model
estimates from the votes on all documents how often each voter speaks up in
toxic and in clean texts and how far voters repeat each other.  A linear
classifier learns the model's posterior labels from the words of a sample and
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.storage import stored
from delaycast.llm.words import LETTERS_AND_DIGITS, Words, find_words, hash_spans, mix, slices, text_bytes

LEXICONS = [
    "idiot idiots moron morons stupid dumb fool fools imbecile clown loser losers",
    "trash garbage worthless pathetic useless scum vermin",
    "disgusting filthy vile gross repulsive sickening",
    "kill murder hurt hang strangle",
    "idiota estúpido estúpida imbécil basura payaso asqueroso",
    "idiote crétin connard débile ordure minable",
    "dummkopf trottel abschaum arschloch widerlich wertlos",
]
PATTERNS = 2  # shouting, exclamations
BEGINNINGS = (4, 5, 6)  # bytes
LEARNED_VOTERS = 48
FEATURES = 400
SAMPLE = 10_000
ROUNDS = 6


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the beginnings of longer ones, and the document of each."""
    values, owners, owner = [words.hashes], [words.documents()], words.documents()
    for n in BEGINNINGS:
        longer = words.ends - words.starts > n
        starts = words.starts[longer]
        values.append(mix(hash_spans(words.data, starts, starts + n) + np.uint64(n)))
        owners.append(owner[longer])
    return np.concatenate(values), np.concatenate(owners)


class Known:
    """Finds the few values of a long array that are in a fixed list."""

    def __init__(self, values: list[int]):
        self.values = np.unique(np.array(values, dtype=np.int64).view(np.uint64))
        self.slots = np.zeros(1 << 20, dtype=bool)
        self.slots[self.values & np.uint64((1 << 20) - 1)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known values and their places in the sorted list."""
        at = np.flatnonzero(self.slots[values & np.uint64((1 << 20) - 1)])
        if not len(self.values):
            return at, at
        place = np.minimum(np.searchsorted(self.values, values[at]), len(self.values) - 1)
        same = self.values[place] == values[at]
        return at[same], place[same]


def _lexicon_voters() -> dict[int, int]:
    """The voter of each listed word, by the word's hash."""
    hashes = [find_words(pa.array([line]), LETTERS_AND_DIGITS).hashes.view(np.int64) for line in LEXICONS]
    return {int(h): voter for voter, line in enumerate(hashes) for h in line}


def _votes(docs: DataFrame, learned: list[int]) -> DataFrame:
    """doc_id and its votes, one bit a voter: lexicons, patterns, learned features."""
    voters = {h: len(LEXICONS) + PATTERNS + i for i, h in enumerate(learned)} | _lexicon_voters()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(list(voters))
        bit = np.uint64(1) << np.array([voters[int(h)] for h in known.values.view(np.int64)], dtype=np.uint64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), LETTERS_AND_DIGITS)
                values, owners = text_features(words)
                at, place = known.find(values)
                votes = np.zeros(part.num_rows, dtype=np.uint64)
                np.bitwise_or.at(votes, owners[at], bit[place])
                data, offsets = text_bytes(part.column("text"))
                count = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[offsets])
                capitals, small = count((data >= 65) & (data <= 90)), count((data >= 97) & (data <= 122))
                votes |= (capitals > small).astype(np.uint64) << np.uint64(len(LEXICONS))
                votes |= (count(data == 33) >= 3).astype(np.uint64) << np.uint64(len(LEXICONS) + 1)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(votes.view(np.int64))], ["doc_id", "votes"])

    return docs.mapInArrow(run, "doc_id long, votes long")


def _bits(votes: np.ndarray, voters: int) -> np.ndarray:
    return ((votes.view(np.uint64)[:, None] >> np.arange(voters, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)


class LabelModel:
    """Probabilities of a vote in toxic and in clean texts, and how far voters repeat each other.

    A voter that is silent abstains.  Voters that speak up share their weight with
    those among the others that they are correlated with inside the classes.  As
    abstentions tell nothing, the share of toxic texts is that of the labels.
    """

    def __init__(self, votes: np.ndarray, toxic: np.ndarray, share: float):
        self.seen = np.stack([[v.sum(0), np.full(votes.shape[1], len(v))] for v in (votes[toxic == 1], votes[toxic == 0])])
        self.share, self.linked = share, np.eye(votes.shape[1])
        self.rates = (self.seen[:, 0] + 0.5) / (self.seen[:, 1] + 1)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        toxic, clean = self.rates
        weight = votes / np.maximum(votes @ self.linked, 1)
        logit = np.log(self.share / (1 - self.share)) + weight @ np.log(toxic / clean)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def update(self, pairs: np.ndarray, totals: np.ndarray) -> None:
        """From sums over all documents: votes of pairs of voters and documents, toxic and clean, by posterior."""
        n = totals[:, None]
        rates = np.diagonal(pairs, axis1=1, axis2=2)
        self.rates = (rates + self.seen[:, 0] + 0.5) / (n + self.seen[:, 1] + 1)
        mean = rates / np.maximum(n, 1)
        spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
        linked = (pairs / np.maximum(n[:, :, None], 1) - mean[:, :, None] * mean[:, None]) / (spread[:, :, None] * spread[:, None])
        linked = np.clip(linked, 0, 1).max(0)
        np.fill_diagonal(linked, 1)
        self.linked = linked


def _fit_label_model(votes: DataFrame, model: LabelModel) -> LabelModel:
    """Expectation and maximisation over the votes of all documents; a few sums reach the driver."""
    patterns = stored(votes.groupBy("votes").agg(F.count("*").alias("n")), "vote-patterns")
    voters = model.rates.shape[1]
    for _ in range(ROUNDS):
        def run(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            pairs, totals = np.zeros((2, voters, voters)), np.zeros(2)
            for batch in batches:
                bits, n = _bits(batch.column("votes").to_numpy(), voters), batch.column("n").to_numpy()
                toxic = model.posterior(bits)
                for side, weight in enumerate((n * toxic, n * (1 - toxic))):
                    pairs[side] += (bits * weight[:, None]).T @ bits
                    totals[side] += weight.sum()
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([totals, pairs.ravel()])])], ["sums"])

        sums = patterns.mapInArrow(run, "sums array<double>").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
        sums = np.array([s[1] for s in sums])
        if not len(sums) or not sums[:2].sum():
            break
        model.update(sums[2:].reshape(2, voters, voters), sums[:2])
    return model


def _sample(docs: DataFrame, labels: DataFrame, bound: int) -> DataFrame:
    """Distinct features of at most ``bound`` labelled texts of either class, drawn by a hash of doc_id."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound) for k in (0, 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, owners = text_features(find_words(part.column("text"), LETTERS_AND_DIGITS))
                order = np.argsort(owners, kind="stable")
                parts = np.split(values[order], np.searchsorted(owners[order], np.arange(1, part.num_rows)))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), part.column("toxic"), pa.array([np.unique(p).view(np.int64) for p in parts], pa.list_(pa.int64()))],
                    ["doc_id", "toxic", "features"])

    return docs.join(drawn[0].union(drawn[1]), "doc_id").select("doc_id", "toxic", "text").mapInArrow(run, "doc_id long, toxic int, features array<long>")


def _choose_voters(has: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Columns that toxic texts have and clean ones hardly do, so that most toxic texts get several votes."""
    has, clean = has[toxic == 1], has[toxic == 0]
    need, against, chosen = np.ones(len(has), np.float32), 5.0 * clean.sum(0), []
    while len(chosen) < LEARNED_VOTERS:
        gain = np.array([need[column > 0].sum() for column in has.T]) - against
        gain[chosen] = -1
        best = int(gain.argmax()) if len(gain) else -1
        if best < 0 or gain[best] < 3:
            break
        chosen.append(best)
        need[has[:, best] > 0] *= 0.5
    return chosen


def _fit_linear(has: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression with a ridge by Newton steps; the last weight is the intercept."""
    penalty = np.full(has.shape[1] + 1, ridge)
    penalty[-1] = 1e-3
    w = np.zeros(len(penalty))
    for _ in range(12):
        slope, curve = -penalty * w, np.diag(penalty)
        for at in range(0, len(has), 1000):  # in blocks, as products need eight times the matrix's memory
            part = slice(at, at + 1000)
            x = np.hstack([has[part], np.ones((len(has[part]), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope += x.T @ (weight[part] * (target[part] - p))
            curve += (x * (weight[part] * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x
        w += np.clip(np.linalg.solve(curve, slope), -4, 4)
    return w


def _linear_scores(docs: DataFrame, features: list[int], weights: np.ndarray) -> DataFrame:
    """doc_id and the classifier's probability, over whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Known(features)
        weight = dict(zip(features, weights[:-1], strict=True))
        weight = np.array([weight[int(h)] for h in known.values.view(np.int64)])
        for batch in batches:
            for part in slices(batch, "text"):
                values, owners = text_features(find_words(part.column("text"), LETTERS_AND_DIGITS))
                at, place = known.find(values)
                both = np.unique(owners[at] * np.int64(len(weight)) + place)
                total = np.bincount(both // len(weight), weight[both % len(weight)], part.num_rows) + weights[-1]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Score each document: doc_id and score, the probability that a label would call it toxic.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; others are ignored) of the documents to learn from.  The learned
    voters and the classifier are fitted on at most ``sample`` labelled texts of
    either class, the label model on the votes of all documents.  Null and empty
    texts get the score of a text without a known word.  Without labels of both
    classes there is nothing to learn and all scores are 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drawn = stored(_sample(docs, labels, sample), "labelled-features")
    counts = dict(drawn.groupBy("toxic").count().collect())
    if len(counts) < 2:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    # Features that are more frequent in one class than chance explains.
    n_clean, n_toxic = counts[0], counts[1]
    seen = drawn.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    p, q, both = F.col("t") / n_toxic, F.col("c") / n_clean, (F.col("t") + F.col("c")) / (n_toxic + n_clean)
    strength = F.abs(p - q) / F.sqrt(both * (1 - both) + 1 / (n_toxic + n_clean))
    features = [r.feature for r in seen.where("t + c >= 3").orderBy(strength.desc(), "feature").limit(FEATURES).collect()]

    known = F.array_intersect("features", F.array(*map(F.lit, features)).cast("array<long>"))
    drawn = stored(drawn.select("doc_id", "toxic", known.alias("features")), "labelled-sample")
    rows = drawn.orderBy("doc_id").toArrow().combine_chunks()
    toxic, lists = rows.column("toxic").to_numpy(), rows.column("features").combine_chunks()
    order = np.argsort(features)
    has = np.zeros((len(rows), len(features)), dtype=np.uint8)
    has[np.repeat(np.arange(len(rows)), np.diff(lists.offsets)), order[np.searchsorted(features, lists.values, sorter=order)]] = 1

    learned = [features[i] for i in _choose_voters(has, toxic)]
    votes = stored(_votes(docs, learned), "votes")
    own = votes.join(drawn.select("doc_id"), "doc_id", "left_semi").orderBy("doc_id").toArrow().column("votes").to_numpy()
    own = _bits(own, len(LEXICONS) + PATTERNS + len(learned))
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    model = _fit_label_model(votes, LabelModel(own, toxic, min(max(share, 1e-4), 0.5)))
    weight = np.where(toxic == 1, share / n_toxic, (1 - share) / n_clean) * len(rows)
    return _linear_scores(docs, features, _fit_linear(has, model.posterior(own), weight))
