"""Similar groups against a comparison of all pairs. All texts are made up."""

import random
import re

import pytest

from rowsmith.llm import ngramjoin
from rowsmith.llm.ngramjoin import similar_groups


def brute_force(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()
    low = {key: key for key in sets}

    def root(x):
        while low[x] != x:
            x = low[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                low[y] = x
    return {key: (len(sets[key]), root(key)) for key in sets}


@pytest.mark.parametrize("n, percent, chunk", [(3, 90, 1000), (3, 90, 7), (5, 80, 1000)])
def test_matches_all_pairs(spark, monkeypatch, n, percent, chunk):
    monkeypatch.setattr(ngramjoin, "CHUNK_DOCS", chunk)
    draw = random.Random(n + chunk)
    rows = [(0, None), (1, ""), (2, "a"), (3, "A"), (4, "a b"), (5, " "), (6, "b a")]
    for base in range(25):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.choice([3, 11, 12, 13, 40, 200, 400]))]
        for _ in range(draw.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 40 + 1)):
                copy[draw.randrange(len(copy))] = f"x{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy[draw.randrange(2):])))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.n_grams, r.component) for r in similar_groups(docs, n, percent).collect()}
    assert found == brute_force(rows, n, percent)


def test_equal_and_null_keys_and_an_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d", 1), (5, "a b c d", 2), (None, "a b c d", 1),
                                  (None, "x", 1), (7, None, 1)], "doc_id long, text string, set int")
    rows = [(r.doc_id, r.n_grams, r.component) for r in similar_groups(docs).collect()]
    assert sorted(rows, key=str) == [(5, 2, 5), (5, 2, 5), (7, 0, 7), (None, 1, None), (None, 2, 5)]
    assert similar_groups(docs.limit(0)).count() == 0
