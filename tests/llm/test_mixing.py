import random

from pyspark.sql import functions as F

from delaycast.llm.mixing import mix, mixed_documents, source_targets


def shared_out(sizes, weights, most):
    """Targets by sharing out the excess again and again."""
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while left > 1e-9 and free:
        total, more = sum(weights[i] for i in free), left
        for i in list(free):
            add = min(more * weights[i] / total, most * sizes[i] - targets[i])
            targets[i] += add
            left -= add
            if targets[i] >= most * sizes[i] - 1e-9:
                free.discard(i)
    return targets


def test_targets_share_out_what_limits_cut_off(spark):
    sizes = [("b", 10), ("a", 1000), (None, 5), ("é", 200), ("c", 0), ("d", 4000), ("Z", 1)]
    order = sorted([s for s in sizes if s[0]], key=lambda s: s[0]) + [(None, 5)]
    expected = shared_out([s[1] for s in order], [1, 2, 3, 1, 2, 3, 1], 3)
    rows = {r.source: r.target for r in source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    assert all(abs(rows[s[0]] - t) < 1e-6 for s, t in zip(order, expected, strict=True)) and len(rows) == 7


def test_mix_comes_near_targets_and_repeats_exactly(spark, documents):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(900)]
    docs = documents(["w " * int(rng.paretovariate(1.1) * 5) for _ in sources] + ["same text"] * 300 + [None, ""], source=sources + ["a"] * 300 + ["b", "only empty"])
    mixed = mix(docs)
    rows = mixed.join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 1202 and sorted(mixed.collect()) == sorted(mix(docs.repartition(7)).collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 2 * max(r.size for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
    copies = {r.doc_id: r["count"] for r in mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert copies == {r.doc_id: r.copies for r in rows if r.copies} and mixed_documents(docs).columns == docs.columns


def test_no_documents_and_repeated_rows(documents):
    assert mix(documents([], source=[])).count() == 0
    twice = documents(["a b c", "d e"], source=["s", "t"])
    assert mix(twice.union(twice)).agg(F.sum("size")).first()[0] == 10
