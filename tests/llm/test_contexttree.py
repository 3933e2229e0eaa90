"""Context trees against the textbook recursion, node by node. All texts are made up."""

import math
import random
import re
from collections import Counter
from functools import lru_cache

from pyspark.sql import functions as F

from rowsmith.llm.contexttree import DEPTH, EDGE, score_texts
from rowsmith.llm.scratch import Scratch


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def steps(text):
    """(context, nearest byte first; decisions so far; decision) of every bit of a text."""
    data = [EDGE] * DEPTH + list(lower(text).encode()) + [EDGE]
    for i in range(DEPTH, len(data)):
        bits = format(data[i], "08b")
        for b in range(8):
            yield tuple(data[i - 1:i - DEPTH - 1 if i > DEPTH else None:-1]), bits[:b], int(bits[b])


def reference(texts, train):
    counts, children = Counter(), {}
    for text, learnt in zip(texts, train):
        for context, path, bit in steps(text) if learnt else ():
            for depth in range(DEPTH + 1):
                counts[context[:depth], path, bit] += 1
                if depth:
                    children.setdefault((context[:depth - 1], path), set()).add(context[:depth])

    def kt(node):
        a, b = counts[*node, 0], counts[*node, 1]
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @lru_cache(None)
    def weighted(node):
        if len(node[0]) == DEPTH:
            return kt(node)
        deeper = sum(weighted((c, node[1])) for c in children.get(node, ()))
        high = max(kt(node), deeper)
        return high + math.log((math.exp(kt(node) - high) + math.exp(deeper - high)) / 2)

    def chance(context, path, bit, depth=0):
        node = context[:depth], path
        own = (counts[*node, bit] + .5) / (counts[*node, 0] + counts[*node, 1] + 1)
        if depth == DEPTH:
            return own
        share = math.exp(kt(node) - weighted(node)) / 2
        return share * own + (1 - share) * chance(context, path, bit, depth + 1)

    return [sum(math.log10(chance(*s)) for s in steps(t)) for t in texts]


def test_scores_match_the_recursion_and_the_word_counts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n", "Aé", "the cat"] + [
        " ".join(draw.choices(["the", "The", "cat", "sat", "é", "on", f"n{i}"], k=draw.randrange(1, 9)))
        for i in range(30)]
    docs = spark.createDataFrame(
        [(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double").repartition(4)
    train = [i % 5 != 1 for i in range(len(texts))]
    with Scratch(spark) as scratch:
        rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, scratch).collect()}
    tokens = [[*lower(t).split(), None] for t in texts]
    counts = Counter(w for ws, learnt in zip(tokens, train) if learnt for w in ws)
    total = sum(counts.values())
    for i, expected in enumerate(reference(texts, train)):
        row = rows[i]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.train) == (
            len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total, train[i])
        base = sum(math.log10((counts[w] + .5) / (total + .5 * (len(counts) + 1))) for w in tokens[i])
        assert math.isclose(row.base_score, base, abs_tol=1e-9)
        assert math.isclose(row.score, expected, rel_tol=1e-5), (i, row.score, expected)


def test_without_training_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(None, "ab"), (None, "ab")], "doc_id long, text string")
    with Scratch(spark) as scratch:
        rows = score_texts(docs, F.lit(False), scratch).collect()
        assert [round(r.score / math.log10(0.5), 3) for r in rows] == [24.0, 24.0]
    with Scratch(spark) as scratch:
        assert score_texts(docs.limit(0), F.lit(True), scratch).count() == 0
