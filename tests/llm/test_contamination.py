import random
import re

from delaycast.llm.contamination import contamination


def brute_force(texts, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    out = []
    for text in texts:
        own, hit, found = words(text), set(), set()
        for name, item in items:
            item = words(item)
            n = min(10, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(name)} - {"None"}
        out.append((len(own), len(hit), sorted(found)))
    return out


def test_equals_a_search_for_every_window(spark, documents):
    rng = random.Random(3)
    word = lambda: rng.choice(["Äpfel", "tea", "a1", "ß", "the", "of", "né"]) + rng.choice(["", "x", "Y", "z9"])
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([9, 10, 11, 12, 15, 40, 3, 10, 60])]
    items += [(20, "tea"), (21, None), (22, "..."), (23, items[4][1]), (None, "no id here")]
    texts = [None, "", "?!", "tea", "Tea-tea, TEA"]
    for _ in range(60):
        source = rng.choice(items[:9])[1].split()
        start = rng.randrange(len(source))
        part = source[start:start + rng.choice([5, 9, 10, 11, 14, 30])]
        texts.append(" ".join(word() for _ in range(rng.randrange(20))) + ", " + "\n".join(part).upper().replace("SS", "ß").replace("Ä", "Ä") + "; " + word())
    texts.append(" ".join(word() for _ in range(3000)))
    rows = contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string")).orderBy("doc_id").collect()
    expected = brute_force(texts, items)
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == expected
    assert any(e[1] > 10 for e in expected) and all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r["items"]) for r in rows)


def test_nothing_to_compare(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in contamination(documents(["some words here"]), none).collect()] == [0]
    assert contamination(documents([]), none).count() == 0
