"""Secret scans. Every credential in this file is made up for the test."""

import random
import re

from pyspark.sql import functions as F

from rowsmith.llm.secrets import find_secrets, looks_random

PATTERNS = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
LIVE, COPIED = "Zk8Qw3Lm5Np7Rt2Vx4Yb", "Ab1Cd2Ef3Gh4Ij5Kl6Mn"


def test_spans_match_the_plain_patterns(spark):
    draw = random.Random(3)
    parts = ["password: ", "API_key='", "ſecret=abcdefg ", "é😀 ", "AKIA" + "Q7" * 9, "0af3" * 7,
             "token = ", "\n", "abc", "ABCDEF", "x1", "Secret:::", '"', " "]
    texts = [None, ""] + ["".join(draw.choices(parts, k=12)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_secrets(docs, "doc_id", F.col("doc_id"), F.col("doc_id")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = sorted(
            (m.start(), list(PATTERNS).index(kind), m.end())
            for kind, (pattern, group, least) in PATTERNS.items()
            for m in pattern.finditer(texts[row.doc_id] or "") if len(m[group]) >= least)
        assert [(s.start, list(PATTERNS).index(s.kind), s.end) for s in row.spans
                if s.kind != "owned"] == expected


def test_copied_examples_are_told_from_live_ones(spark):
    docs = spark.createDataFrame(
        [(1, f"use {LIVE}", "a"), (2, f"again {LIVE}", "a"), (3, f"é {COPIED}", "a"),
         (4, COPIED, "b"), (4, COPIED, None)], "doc_id long, text string, source string")
    rows = find_secrets(docs, "doc_id", F.col("doc_id"), F.col("source")).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in rows) == [
        (1, [(4, "owned", 24)]), (2, [(6, "owned", 26)]), (3, []), (4, []), (4, [])]
    assert find_secrets(docs.limit(0), "doc_id", F.col("doc_id"), F.col("source")).count() == 0


def test_fixed_matches_get_a_verdict_from_both_counts(spark):
    docs = spark.createDataFrame(
        [(1, "password: hunter22", "a"), (2, "password: example1", "a"),
         (3, "token=example1", "b"), (4, "AKIA" + "Q7" * 9, "a")]
        + [(i, "secret: template", "c") for i in range(5, 20)],
        "doc_id long, text string, source string")
    rows = {r.doc_id: r for r in find_secrets(docs, "doc_id", F.col("doc_id"), F.col("source")).collect()}
    assert [rows[i].verdicts for i in (1, 2, 3, 4, 5)] == [
        ["live"], ["copied"], ["copied"], ["live"], ["copied"]]
    assert [len(rows[i].spans) for i in range(1, 20)] == [1] * 19


def test_candidates_of_one_letter_case():
    for token in (LIVE.lower(), LIVE.upper(), "9233A8ECF7C5B09FE5949719B6B82BC439E9329B"):
        assert looks_random(token.encode()), token
    for token in ("posts/2021/03/04/my-first-day", "keitstlichschenverpf", "a1" * 20):
        assert not looks_random(token.encode()), token
