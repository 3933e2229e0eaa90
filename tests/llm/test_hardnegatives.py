"""Hard negatives against a full ranking. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.llm import hardnegatives
from rowsmith.llm.hardnegatives import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, anchor string"


def brute_force(rows, positives, negatives):
    rows = {r[0]: (np.floor(np.array(r[1], np.float32).astype(float) * 256).astype(int), r[2]) for r in rows}
    found = []
    for a in (a for a in rows if a % 10 == 0):
        score = {i: int(rows[a][0] @ v) for i, (v, _) in rows.items()}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if rows[i][1] == rows[a][1] and i != a][:positives]:
            near = [i for i in ranked if rows[i][1] != rows[a][1]
                    and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, n, i, score[p], score[i]) for n, i in enumerate(near[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block, values", [(16384, None), (20, None), (20, [-0.5, 0.0, 0.5])])
def test_matches_a_full_ranking(spark, monkeypatch, block, values):
    monkeypatch.setattr(hardnegatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hardnegatives, "FIRST_READ", 1)
    draw = np.random.default_rng(5)
    pick = (lambda: draw.choice(values, 3)) if values else (lambda: draw.standard_normal(3))
    rows = [(i, [float(x) for x in pick()], int(draw.integers(3)), "x") for i in range(150)]
    vectors = spark.createDataFrame(rows, COLUMNS).repartition(4)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = brute_force(rows, 3, 4)
    assert len(expected) > 50 and sorted(map(tuple, found.collect())) == expected


def test_large_components_are_summed_exactly(spark):
    rows = [(0, [2.0**20, 1.0], 1), (1, [2.0**20, 1.0], 1), (2, [2.0**20, 0.5], 2), (3, [2.0**20, 1.0], 2)]
    vectors = spark.createDataFrame([(*r, None) for r in rows], COLUMNS)
    found = hard_negatives(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.negative_id, r.negative_score) for r in found] == [(3, 2**56 + 2**16), (2, 2**56 + 2**15)]


def test_unusable_rows_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2), (2, [1.0, 0.0], 2),
            (3, [nan, 0.0], 2), (4, None, 2), (5, [None, 1.0], 2), (6, [1.0, 0.0], None), (7, [], 2),
            (8, [1.0], 2), (None, [1.0, 0.0], 2), (10, [0.0, 0.0], 3)]
    vectors = spark.createDataFrame([(*r, None) for r in rows], COLUMNS)
    found = hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    assert list(map(tuple, found.collect())) == [(0, 1, 1, 2, 65536, 65536)]
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
