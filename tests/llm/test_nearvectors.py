"""Groups of near vectors against a comparison of all pairs. All vectors are made up."""

import numpy as np
import pytest

from rowsmith.llm import nearvectors
from rowsmith.llm.nearvectors import similar_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, links string"


def brute_force(rows, cosine):
    def unit(x):
        return np.array(x, np.float32).astype(float) / np.linalg.norm(np.array(x, np.float32).astype(float))

    links, low = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    pairs = [(a[0], b[0]) for a in rows for b in rows
             if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and unit(a[1]) @ unit(b[1]) >= cosine]
    for a, b in pairs:
        links[a], links[b] = links[a] + 1, links[b] + 1
    while any(low[a] != low[b] for a, b in pairs):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return {key: (links[key], low[key]) for key in links}


@pytest.mark.parametrize("chunk", [1000, 5])
def test_matches_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(nearvectors, "CHUNK", chunk)
    draw = np.random.default_rng(3)
    rows = []
    for centre in range(12):
        base = draw.standard_normal(16)
        for copy in range([1, 2, 30][centre % 3]):
            noise = draw.choice([0, 0.02, 0.05, 0.1]) * draw.standard_normal(16)
            rows.append((len(rows) * 7 % 1000, [float(x) for x in base + noise], int(centre % 2), "x"))
    rows += [(2000 + i, [1.0, 2.0], i // 2, None) for i in range(4)]
    found = similar_vectors(spark.createDataFrame(rows, COLUMNS).repartition(5))
    assert {r.vec_id: (r.links, r.component) for r in found.collect()} == brute_force(rows, 0.98)


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(9, [1.0, 1.0], 1), (3, [2.0, 2.0], 1), (4, [1.0, 1.0], None), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [0.0, 0.0], 1), (10, [nan, 1.0], 1), (11, [nan, 1.0], 1),
            (12, [inf, 1.0], 1), (13, [None, 1.0], 1), (None, [1.0, 1.0], 1), (9, [1.0, 1.0], 1),
            (14, [1.0, 1.0, 1.0], 1), (15, [1e30, 1e30], 1), (16, [-1.0, -1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    found = sorted(((r.vec_id, r.links, r.component) for r in similar_vectors(vectors).collect()), key=str)
    alone = [(i, 0, i) for i in (4, 5, 6, 7, 8, 10, 11, 12, 13, 14, 16, None)]
    assert found == sorted([*alone, (3, 3, 3), (9, 3, 3), (9, 3, 3), (15, 3, 3)], key=str)
    assert similar_vectors(vectors.limit(0)).count() == 0
