import random

from delaycast.llm.repeats import repeats


def brute_force(texts):
    seen = {}
    words = [(t or "").lower().split() for t in texts]
    for i, own in enumerate(words):
        for s in range(len(own) - 49):
            seen.setdefault(tuple(own[s:s + 50]), []).append(i)
    out = []
    for own in words:
        hit, first = set(), None
        for s in range(len(own) - 49):
            places = seen[tuple(own[s:s + 50])]
            if len(places) > 1:
                hit |= set(range(s, s + 50))
                first = min(places if first is None else [first, *places])
        out.append((len(own), len(hit), first, sorted(w for w in hit if w - 1 not in hit)))
    return out


def test_equals_counting_every_passage(spark, documents):
    rng = random.Random(13)
    prose = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 60, 75, 130)]
    texts = [None, "", "few words", "tea " * 80, "tea " * 49]
    for _ in range(120):
        own = prose(rng.randrange(90))
        for part in rng.sample(shared, rng.randrange(3)):
            cut = rng.choice([0, 0, 0, 5, 30])
            own += part[cut:] + prose(rng.randrange(40))
        texts.append(" ".join(own))
    texts += [texts[20], texts[20], texts[21].upper(), " ".join(prose(70)), " ".join(shared[5] + shared[5])]
    rng.shuffle(texts)
    rows = repeats(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_repeated, r.first_doc_id, [s.begin for s in r.spans]) for r in rows] == brute_force(texts)
    assert repeats(documents([])).count() == 0
