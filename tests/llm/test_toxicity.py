import random

from pyspark.sql import functions as F

from delaycast.llm.toxicity import toxicity

# Made-up insults: a stem with changing endings, and a word that is in the lists.
ENDINGS = ["en", "ung", "lich", "a", "os"]


def texts(rng, n):
    for i in range(n):
        words = [rng.choice("abcdefgh") + rng.choice(["tor", "min", "el", "ra"]) + rng.choice(ENDINGS) for _ in range(rng.randrange(5, 120))]
        toxic = int(i % 6 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zlowix" + rng.choice(ENDINGS) if i % 12 else "idiot")
        yield " ".join(words), toxic


def test_held_out_texts_are_told_apart(spark, documents):
    rows = [*texts(random.Random(4), 900), (None, 0), ("", 0), ("!!! ?", 0)]
    docs = documents([t for t, _ in rows], toxic=[t for _, t in rows])
    labels = docs.select("doc_id", F.when(F.col("doc_id") == 5, None).otherwise(F.col("toxic")).alias("toxic"))
    scores = {r.doc_id: r.score for r in toxicity(docs, labels.where("doc_id % 5 <> 0")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    held_out = [i for i in range(len(rows)) if i % 5 == 0]
    right = [(scores[i] >= 0.5) == bool(rows[i][1]) for i in held_out]
    assert sum(right) >= 0.97 * len(right) and sum(rows[i][1] for i in held_out) > 20


def test_nothing_to_learn_from(spark, documents):
    docs = documents(["you idiot", None])
    assert [r.score for r in toxicity(docs, spark.createDataFrame([(0, 1), (0, 1)], "doc_id long, toxic int")).collect()] == [0, 0]
    assert toxicity(documents([]), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
