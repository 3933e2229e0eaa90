"""Resampling against a plain computation. All texts are made up."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rowsmith.llm.resample import resample


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(x.encode()) % 10000 for x in words + pairs]


def brute_force(docs, target):
    docs = {key: features(text) for key, text in docs}
    source = Counter(b for _, f in docs.values() for b in f)
    wanted = Counter(b for text in target for b in features(text)[1])
    found, order = {}, []
    for key, (n_words, f) in docs.items():
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (source.total() + 10000)
                                            / ((source[b] + 1) * (wanted.total() + 10000)))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        part = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((part + 0.5) / 2**32)))
        found[key] = (len(f), weight, score)
        if n_words >= 20:
            order.append((-score, key is not None, key))
    ranks = {o[2]: i for i, o in enumerate(sorted(order)[: 25 * len(order) // 100], 1)}
    return {key: (*x, ranks.get(key)) for key, x in found.items()}


@pytest.mark.parametrize("run_rows", [1_000_000, 30])
def test_matches_a_plain_computation(spark, run_rows):
    draw = random.Random(2)
    words = ["Été", "naïve", "the", "The", "x-y", "a1", "0", "\u0085", "ÀB", *(f"w{i}" for i in range(50))]
    docs = [(i, " ".join(draw.choices(words, k=draw.choice([1, 19, 20, 21, 60])))) for i in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "..."), (None, " ".join(words))]
    target = ["w1 w2 w3 the", None, "w1 w2"]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, rank int").repartition(3)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: tuple(r)[1:] for r in resample(table, items, run_rows=run_rows).collect()}
    assert found == brute_force(docs, target)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(5, text)] * 8, "doc_id long, text string")
    ranks = [r["rank"] for r in resample(docs, docs.limit(0), run_rows=2).collect()]
    assert sorted(ranks, key=str) == [1, 2, *[None] * 6]
    assert resample(docs.limit(0), docs).count() == 0
