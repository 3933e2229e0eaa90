"""Token counts against the tokenizers library's unigram model, and the estimated vocabulary
against all segmentations of a word."""

import math
import random

import numpy as np
from tokenizers import Tokenizer, models

from rowsmith.llm.queries import unigram_token_counts
from rowsmith.llm.unigram import PARTS, Counter, Expectation, count_tokens, fit_vocabulary

# A small vocabulary, made up for the test, with many ties between segmentations.
PIECES = [("▁", -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -3.5), ("aba", -6.0),
          ("▁a", -5.0), ("bb", -4.0), ("abb", -6.0), ("é", -2.0), ("▁ab", -7.0)]


def test_counts_match_the_library():
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *PIECES], 0, False))
    lowest = min(score for _, score in PIECES)
    assert lowest < 0
    count, draw = Counter(PIECES, byte_fallback=False), random.Random(1)
    for _ in range(3000):
        word = "▁" + "".join(draw.choices("aabbéxy", k=draw.randrange(1, 14)))
        assert count(word)[0] == len(library.encode(word).ids), word


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "n"), (2, "", "n"), (3, " a\x0bab \n", "n"), (4, "x" * 3 + "é", "n")],
        "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in count_tokens(docs, PIECES).collect()}
    assert [rows[i].n_words for i in (1, 2, 3, 4)] == [0, 0, 2, 1]
    assert [rows[i].n_tokens for i in (1, 2, 4)] == [0, 0, 5]
    assert rows[1].score == 0
    assert count_tokens(docs.limit(0), PIECES).count() == 0


def segmentations(word, scores):
    if not word:
        yield []
    for n in range(1, len(word) + 1):
        if word[:n] in scores:
            yield from ([word[:n], *rest] for rest in segmentations(word[n:], scores))


def test_expected_counts_match_all_segmentations():
    scores, draw = dict(PIECES), random.Random(2)
    words = ["▁" + "".join(draw.choices("aabbé", k=draw.randrange(1, 9))) for _ in range(200)]
    numbers = np.array([draw.randrange(1, 50) for _ in words])
    expected = dict.fromkeys(scores, 0.0)
    for word, number in zip(words, numbers):
        ways = [(way, math.exp(sum(scores[p] for p in way))) for way in segmentations(word, scores)]
        for way, weight in ways:
            for piece in way:
                expected[piece] += number * weight / sum(w for _, w in ways)
    got = Expectation(PIECES)([*words, "▁xay"], np.append(numbers, 1)) / PARTS
    expected["▁"] += 1
    expected["a"] += 1
    assert np.allclose(got, list(expected.values()), atol=1)


def test_frequent_words_are_single_tokens(spark, tmp_path):
    spark.createDataFrame([(1, "the information " * 50), (2, "the"), (3, "information"), (4, None)],
                          "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in unigram_token_counts(spark, str(tmp_path)).collect()}
    assert [rows[i].n_tokens for i in (1, 2, 3, 4)] == [100, 1, 1, 0]
    assert math.isclose(rows[2].score, math.log(0.5), abs_tol=0.01)


def test_vocabulary_without_texts_is_uniform(spark):
    docs = spark.createDataFrame([(None,), ("",)], "text string")
    assert {round(s, 6) for _, s in fit_vocabulary(docs, ["a", "b"])} == {round(math.log(0.5), 6)}
