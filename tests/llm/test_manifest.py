"""The hash tree against one built by hand, leaf by leaf."""

import hashlib

import pytest

from delaycast.llm.jobs import manifest_audit


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([h(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def way(tree, at):
    """The run around a node and the node's place in it, on each level."""
    for level in tree[:-1]:
        yield level[at - at % 16:at - at % 16 + 16], at % 16
        at //= 16


def expected(rows):
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5]), leaf(*r[:4], r[5]))):
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(*r[:5]) for r in by_source[s]]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    for place, s in enumerate(names):
        for at, row in enumerate(by_source[s]):
            siblings, node = [], leaf(*row[:4], row[5])
            for run, own in [*way(trees[s], at), *way(top, place)]:
                siblings += run[:own] + run[own + 1:]
                node = h(*run[:own], node, *run[own + 1:])
            yield (row[0], leaf(*row[:5]), trees[s][-1][0], top[-1][0], h(*siblings), node, node == top[-1][0])


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, tree string, n int"


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = [tuple(r) for r in manifest_audit(docs).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("size", [1, 2, 16, 17, 256, 257, 4097])
def test_trees_of_all_heights(spark, size):
    check(spark, [(i, "one", "en", 3, f"Té {i}", f"té {i}" if i % 5 == 0 else f"Té {i}") for i in range(size)])


def test_many_sources_nulls_and_repeated_rows(spark):
    rows = [(i, f"s{i % 300}" if i % 7 else None, None, None, None if i % 11 == 0 else f"Text {i}", f"Text {i}") for i in range(900)]
    rows += rows[:3] + [(None, "s1", "", 0, "", ""), (5, "", "en", 1, "long " * 50000, "long " * 50000), (5, "é", "en", 1, "a", "a")]
    check(spark, rows)


def test_no_documents(spark):
    assert manifest_audit(spark.createDataFrame([], SCHEMA)).count() == 0
