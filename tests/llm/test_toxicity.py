"""Toxicity: the folded table against the kernel itself, and held-out accuracy on made-up texts."""

import random

import numpy as np

from rowsmith.llm import toxicity
from rowsmith.llm.toxicity import DECAY, MAX_STEP, Words, feature_vector, joined


def kernel(left: str, right: str) -> float:
    """The string kernel by its definition, over pairs of subsequences."""
    def parts(word):
        word = " " + word
        for i in range(len(word)):
            for j in range(i + 1, min(i + 1 + MAX_STEP, len(word))):
                for k in range(j + 1, min(j + 1 + MAX_STEP, len(word))):
                    yield word[i] + word[j] + word[k], DECAY ** (k - i - 2)
    a, b = list(parts(left)), list(parts(right))
    norm = [sum(w * w for _, w in x) ** 0.5 for x in (a, b)]
    return sum(v * w for s, v in a for t, w in b if s == t) / norm[0] / norm[1]


def test_table_gives_the_kernel():
    words = ["idiot", "idxiot", "id", "clown", "abcabc"]
    for word in ("idiot", "banana"):
        table = feature_vector(word)
        scores = Words(joined(words)).scores(table)
        assert np.allclose(scores, [kernel(w, word) for w in words], atol=1e-5)


def test_held_out_texts_with_inserted_characters(spark):
    draw = random.Random(7)
    syllables = ["ta", "re", "mi", "lon", "ster", "qua", "ve", "sol"]

    def text(insult=None):
        words = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(60)]
        return " ".join(words[:30] + ([insult] if insult else []) + words[30:])

    rows = [(i, text(draw.choice(["idiot", "clown", "moron"]) if i % 4 == 0 else None), int(i % 4 == 0))
            for i in range(800)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    new = [(i, text(draw.choice(["idi-ot", "Idiiot", "cl.own", "moron!"]) if i % 2 else None), None)
           for i in range(100)] + [(100, None, 1.0), (102, "", None), (104, "a", None)]
    scored = toxicity.score(spark.createDataFrame(new, "doc_id long, text string, score double"), model)
    assert scored.columns == ["doc_id", "text", "score"]
    right = [(r.score >= 0.7) == bool(r.doc_id % 2) for r in scored.collect()]
    assert len(right) == 103 and np.mean(right) > 0.95


def test_without_labels_every_text_gets_the_prior(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    for marked, expected in ((labels, 1.0), (labels.limit(0), 0.0)):
        assert {r.score for r in toxicity.score(docs, toxicity.fit(docs, marked)).collect()} == {expected}


def test_long_clean_texts_with_a_few_insults_are_told_from_short_toxic_ones(spark):
    draw = random.Random(5)
    syllables = ["ta", "re", "mi", "lon", "ster", "qua", "ve", "sol"]

    def text(words, insults):
        plain = ["".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(words)]
        mixed = plain + draw.choices(["idiot", "clown", "moron"], k=insults)
        draw.shuffle(mixed)
        return " ".join(mixed)

    kinds = [(40, 8), (40, 0), (600, 2)]  # only the first is toxic
    rows = [(i, text(*kinds[i % 3]), int(i % 3 == 0)) for i in range(450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.select("doc_id", "text"),
                         docs.where("doc_id < 300").select("doc_id", "toxic"))
    held_out = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.7) == bool(r.toxic) for r in held_out]) > 0.97
