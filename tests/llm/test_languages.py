import random

from delaycast.llm.languages import languages


def test_held_out_texts_are_recognised(spark, documents):
    rng = random.Random(6)
    parts = {"xa": ["the", "ing", "wh", "er", "on"], "xb": ["sch", "ung", "ä", "er", "ch"], "xc": ["que", "eau", "é", "on", "ai"]}  # made-up languages
    rows = []
    for i in range(400):
        lang = rng.choice(list(parts))
        rows.append((" ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(rng.choice([6, 20, 200]))), lang))
    rows += [(None, "xa"), ("", "xb"), ("12 ?! 3", "xa"), (rows[0][0] * 900, rows[0][1]), ("the er wher", None)]
    docs = documents([t for t, _ in rows], lang=[lang for _, lang in rows])
    found = {r.doc_id: r for r in languages(docs, docs.where("doc_id % 4 <> 2 and doc_id < 400")).collect()}
    assert [found[i].lang_pred for i in (400, 401, 402)] == ["und"] * 3 and len(found) == len(rows)
    assert found[403].lang_pred == rows[0][1]
    held_out = range(2, 400, 4)
    assert sum(found[i].lang_pred == rows[i][1] for i in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in found.values())


def test_without_labels_or_documents(documents):
    docs = documents(["some text"], lang=[None])
    assert [r.lang_pred for r in languages(docs, docs).collect()] == ["und"]
    assert languages(documents([], lang=[]), docs).count() == 0
