"""Repeated passages against a comparison of all windows. All texts are made up."""

import random

from rowsmith.llm.scratch import Scratch
from rowsmith.llm.substrings import WINDOW, remove_repeated_passages


def brute_force(rows):
    first, result = {}, {}
    for key, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i:i + WINDOW])
            if window in first:
                gone.update(range(i, i + WINDOW))
            first.setdefault(window, key)
        result[key] = len(words), len(gone), " ".join(
            w for i, w in enumerate(words) if i not in gone)
    return result


def test_matches_brute_force_within_and_across_blocks(spark):
    draw = random.Random(11)
    passages = [[f"p{j}w{i}" for i in range(draw.randrange(18, 60))] for j in range(6)]
    rows = [(0, None), (1, ""), (2, "same " * 45), (3, "\x0b\n A  a\t")]
    for key in range(4, 130):
        words = []
        for _ in range(draw.randrange(5)):
            words += [f"u{draw.randrange(10**6)}" for _ in range(draw.randrange(15))]
            passage = draw.choice(passages)
            start = draw.randrange(10)
            words += passage[start:start + draw.randrange(15, 60)]
        rows.append((key, draw.choice([" ", "\n"]).join(words)))
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    expected = brute_force(rows)
    with Scratch(spark) as scratch:
        left = remove_repeated_passages(docs, scratch).collect()
        assert len(left) == len(rows)
        for r in left:
            assert (r.n_words, r.n_removed, r.text) == expected[r.doc_id], r.doc_id


def test_equal_and_null_keys_and_an_empty_table(spark):
    text = " ".join(map(str, range(25)))
    docs = spark.createDataFrame([(5, text, 1), (5, text, 1), (None, text, 2)],
                                 "doc_id long, text string, block int").repartition(3)
    with Scratch(spark) as scratch:
        left = remove_repeated_passages(docs, scratch).collect()
        assert sorted((r.doc_id or 0, r.n_removed) for r in left) == [(0, 0), (5, 25), (5, 25)]
    with Scratch(spark) as scratch:
        assert remove_repeated_passages(docs.limit(0), scratch).count() == 0
