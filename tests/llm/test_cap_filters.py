"""Cap filters: recall against brute force, exact counts, odd vectors."""

import numpy as np

from quarry.llm import cap_filters
from quarry.llm.cap_filters import similar_vectors


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def test_recall_at_exactly_the_wanted_cosine():
    rng = np.random.default_rng(1)
    x = unit(rng.normal(size=(1000, 64)))
    across = rng.normal(size=x.shape)
    across = unit(across - (across * x).sum(1, keepdims=True) * x)
    caps = cap_filters.CapFilters(64)
    pairs = zip(caps.passed(x), caps.passed(0.9 * x + (1 - 0.9**2) ** 0.5 * across))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in pairs]) > 0.93


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(cap_filters, "TILE", 25)  # so that the large group needs several tiles
    rng = np.random.default_rng(2)
    groups = [unit(c + s * rng.normal(size=(n, 32)) / 32**0.5) for c, s, n in zip(unit(rng.normal(size=(6, 32))), (0.1, 0.15, 0.2, 0.1, 0.1, 0.1), (70, 20, 10, 2, 2, 1))]
    x = np.concatenate([*groups, rng.normal(size=(150, 32)) * 3]).astype(np.float32)
    x = np.concatenate([x, x[:3], 2 * x[3:5]])
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0] * 5, [float("inf")] * 32]
    rows = [(i * 2, v.tolist(), "x") for i, v in enumerate(x)] + [(9000 + i, v, "y") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, key string").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(df).collect()}
    u = unit(x.astype(np.float64))
    linked = u @ u.T >= 0.9
    root = np.arange(len(x))
    while (new := np.array([root[row].min() for row in linked])).tolist() != root.tolist():
        root = new
    want = {2 * i: (int(linked[i].sum()) - 1, 2 * int(root[i])) for i in range(len(x))}
    same = np.mean([got[i] == w for i, w in want.items()])
    assert same > 0.97 and all(got[i][0] <= w[0] for i, w in want.items())
    assert all(got[9000 + i] == (0, 9000 + i) for i in range(len(odd)))
    assert similar_vectors(df.limit(0)).collect() == []
