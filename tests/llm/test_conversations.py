"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from delaycast.llm import turns as alignment
from delaycast.llm.jobs import conversation_audit


def search(letters):
    """The cheapest edits, of equal ones the alphabetically first, by trying all."""
    best = (3 * len(letters), "D" * len(letters))

    def go(i, cost, edits, roles):
        nonlocal best
        if cost > best[0] or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if i == len(letters):
            if re.fullmatch("(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
        else:
            letter, extra = letters[i], letters[i].isupper()
            go(i + 1, cost + 3, edits + "D", roles)
            if letter != "x":
                go(i + 1, cost + extra, edits + "K", roles + letter.lower())
                for role in "ua":
                    go(i + 1, cost + 2 + extra, edits + "R", roles + role)
        for role in "ua":
            go(i, cost + 2, edits + "I", roles + role)

    go(0, 0, "", "")
    return best


@pytest.mark.parametrize("segment", [1, 2, 3, 256])
def test_repairs_are_the_cheapest(segment, monkeypatch):
    monkeypatch.setattr(alignment, "SEGMENT", segment)
    alignment.repair.cache_clear()
    draw = random.Random(segment)
    for _ in range(150):
        letters = "".join(draw.choice("uuaasoxUAS") for _ in range(draw.randint(0, 6)))
        assert alignment.repair(letters) == search(letters), letters
    alignment.repair.cache_clear()


def audits(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, fault string")
    ids = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in conversation_audit(turns, ids).collect()}


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repaired_text(spark):
    got = audits(spark, [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello.\n"),  # nothing wrong
        (2, 0, "user", "What now?"), (2, 3, "user", "And then"), (2, 4, "assistant", " \t"), (2, 5, "user", "What now?"), (2, 5, "user", "What now?"),
        (3, None, None, None), (3, None, "tool", "Ran."),
        (4, 7, "assistant", "Yes."), (4, 9, "assistant", "No."),
        (None, 1, "user", "Lost."),
    ], ids=[1, 2, 3, 4, 5, 5, None])
    row = lambda i: tuple(got[i])[1:]
    empty = hashlib.sha256(b"").hexdigest()
    assert set(got) == {1, 2, 3, 4, 5} and row(5) == (0, 0, 0, 0, 0, 0, "", empty)
    assert row(1) == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi!", "assistant:Hello.\n"))
    # The cut-off turn becomes the missing answer: 2 for its role and 1 for its text, and 9 for three deleted turns.
    assert row(2) == (2, 1, 2, 1, 2, 12, "KRDDD", digest("user:What now?", "assistant:And then"))
    assert row(3) == (0, 1, 0, 0, 1, 6, "DD", empty)
    assert row(4) == (1, 0, 0, 0, 1, 2, "RK", digest("user:Yes.", "assistant:No."))


def test_long_conversation_with_long_text(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(9000)] + [(2, 0, "user", "long " * 400000 + "."), (2, 1, "assistant", "Short.")]
    got = audits(spark, [r for r in rows if r[:2] != (1, 5000)])
    kept = [f"{r[2]}:{r[3]}" for r in rows if r[0] == 1]
    assert got[1].audit == "K" * 5000 + "I" + "K" * 3999 and got[1].gaps == 1 and got[1].cost == 2
    assert got[1].repaired_sha256 == digest(*kept[:5000], "user:", *kept[5001:])
    assert got[2].audit == "KK" and got[2].repaired_sha256 == digest(*[f"{r[2]}:{r[3]}" for r in rows if r[0] == 2])


def test_no_turns(spark):
    assert audits(spark, []) == {}
