import random
import re

import numpy as np

from delaycast.llm.personal_data import labelled_windows, personal_data, rule_spans, tagged_spans, train_tagger
from delaycast.llm.tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_search(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"), "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return sorted(out, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def test_rules_equal_plain_patterns():
    rng = random.Random(9)
    parts = ["a", "é", "@", "@b.c", ".", "-", "+1", " ", "12", "4111 1111-1111 1111", "255", ".1.2.3", "(5)", "\n", "%", "x@y", "00", "+49 30 1234567"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert rule_spans(text)[0] == plain_search(text), repr(text)
    assert rule_spans("a" * 200_000 + "1" * 200_000 + "@")[0] == []


def test_gradient_equals_differences():
    tagger, rng = Tagger(3), np.random.default_rng(1)
    tagger.w = {k: v.astype(np.float64) for k, v in tagger.w.items()}
    codes, tags = rng.integers(0, 120, (3, 7)), rng.integers(0, 3, (3, 7))

    def loss():
        score, total = tagger.evidence(codes), 0
        for row, path in zip(score, tags, strict=True):
            ways = row[0]
            for t in range(1, 7):
                ways = row[t] + np.log(np.exp(ways[:, None] + tagger.w["next"]).sum(0))
            total += np.log(np.exp(ways).sum()) - row[np.arange(7), path].sum() - tagger.w["next"][path[:-1], path[1:]].sum()
        return total / 3
    slopes = tagger._slopes(codes, tags)
    for name, at in [("next", (1, 2)), ("out", (3, 1)), ("out_0", (2,)), ("there_x", (2, 5)), ("there_h", (4, 30)), ("back_h", (1, 61)), ("back_0", (12,)), ("codes", (int(codes[0, 2]), 4))]:
        middle = tagger.w[name][at]
        tagger.w[name][at] = middle + 1e-2
        up = loss()
        tagger.w[name][at] = middle - 1e-2
        assert abs((up - loss()) / 2e-2 - slopes[name][at]) < 2e-3, name
        tagger.w[name][at] = middle


def test_tagger_finds_held_out_spans_and_more(spark, documents):
    rng = random.Random(12)  # all addresses and numbers are made up for this test
    def text():
        words = [rng.choice(["the", "of", "thing", "ander", "le", "Haus"]) for _ in range(40)]
        number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
        words[rng.randrange(40)] = rng.choice([f"u{number(2)}@mail.example.com", f"+1 ({number(3)}) 555-{number(4)}", f"10.{rng.randrange(256)}.7.{rng.randrange(256)}"])
        return " ".join(words) + rng.choice(["", " in 1999.", " version 2.0"])
    texts = [text() for _ in range(500)]
    tagger = train_tagger(labelled_windows(documents(texts[:300]).union(documents([None, ""]))), steps=250)
    found = tagged_spans(texts[300:], tagger)
    ruled = [set(rule_spans(t)[0]) for t in texts[300:]]
    right = sum(len(set(f) & r) for f, r in zip(found, ruled, strict=True))
    assert right >= 0.9 * sum(map(len, ruled)) and right >= 0.9 * sum(map(len, found))

    odd = [None, "", "no marks", "write to u12@mail.example.com, u34@localhost now", "7" * 5000, *texts[:3]]
    rows = personal_data(documents(odd), tagger).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.ruled] for r in rows] == [rule_spans(t or "")[0] for t in odd]
    assert all(set(r.ruled) <= set(r.spans) for r in rows)
    assert personal_data(documents([]), None).count() == 0 and train_tagger(labelled_windows(documents(["x"]))) is None


def test_short_numbers_count_from_a_given_length():
    class Digits:  # stands for a tagger that takes every number for a phone number
        def tag(self, windows):
            return [np.where((np.asarray(w) >= 48) & (np.asarray(w) <= 57), 8, 0) for w in windows]

    assert tagged_spans(["room 123 b"], Digits()) == [[]]
    assert tagged_spans(["room 123 b"], Digits(), least_digits=3) == [[("phone", 5, 8)]]
