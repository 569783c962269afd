import random

from delaycast.llm.components import components
from delaycast.llm.near_copies import near_copies


def brute_force(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_equal_all_pairs_compared(spark, documents):
    rng = random.Random(7)
    texts = [None, "", "  \n", "one two", "One  TWO", "one two three four five", "word " * 3000]
    for _ in range(6):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        texts.append(" ".join(base))
        for edits in (1, 2, 3, 3, 4, 4, 5, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += texts[10:14]
    rng.shuffle(texts)
    rows = near_copies(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in rows] == brute_force(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_no_documents(documents, spark):
    assert near_copies(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(200, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (300, 301), (301, 300)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 150), 200]} | {300: 300, 301: 300}
