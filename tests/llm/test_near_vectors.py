import numpy as np

from delaycast.llm.near_vectors import bucket_keys, near_vectors


def expected(vectors):
    x = np.array([v / np.linalg.norm(v) for v in vectors])
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(x))
    while True:
        new = np.minimum(group, np.where(near, group, len(x)).min(1))
        if (new == group).all():
            return list(zip(near.sum(1).tolist(), group.tolist(), strict=True))
        group = new


def test_links_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 24))
    vectors = [centres[rng.integers(30)] * rng.uniform(0.1, 9) + rng.normal(size=24) * 0.1 for _ in range(300)]
    vectors += [centres[0] + rng.normal(size=24) * 0.02 for _ in range(900)] + [centres[1]] * 5 + list(rng.normal(size=(200, 24)))
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(len(vectors) + i, v, "clash") for i, v in enumerate(odd)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, keys string")).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found[:len(vectors)]] == expected(vectors)
    assert [(r.n_links, r.component_id, r.kept) for r in found[len(vectors):]] == [(0, len(vectors) + i, True) for i in range(len(odd))]


def test_near_pairs_share_a_bucket():
    rng = np.random.default_rng(8)
    for cosine, least in ((0.9, 0.95), (0.95, 0.999)):
        x, y = rng.normal(size=(2, 4000, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y = cosine * x + np.sqrt(1 - cosine ** 2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        met = (bucket_keys(x)[:, :, None] == bucket_keys(y)[:, None, :]).any((1, 2))
        assert met.mean() >= least, (cosine, met.mean())


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
