"""Exact deduplication against a grouping in plain Python. All rows are made up for the test."""

from collections import defaultdict

from pyspark.sql import functions as F

from rowsmith.llm.exactdedup import drop_exact_duplicates, exact_duplicates
from rowsmith.llm.scratch import Scratch

ROWS = [
    (1, "a b", "x"), (2, "a b", "y"), (9, "a b ", "x"), (4, None, None), (5, "", "x"),
    (None, "only", "x"), (7, "long " * 50_000, "x"), (8, "long " * 50_000, "y"),
    (3, "again", "x"), (3, "again", "x"), (3, "again", "y"), (6, "é", "x"), (10, "é", "x"),
]
SCHEMA = "doc_id long, text string, file string"


def expected(rows):
    groups = defaultdict(list)
    for key, text, _ in rows:
        groups[text or ""].append(key)
    return sorted((k or -1, max(g, key=lambda x: -1 if x is None else x) or -1, len(g))
                  for g in groups.values() for k in g)


def check(verdicts):
    rows = verdicts.collect()
    assert sorted((r.doc_id or -1, r.keep or -1, r.group_size) for r in rows) == expected(ROWS)
    assert sum(r.kept for r in rows) == len({t or "" for _, t, _ in ROWS})
    assert all(r.doc_id == r.keep for r in rows if r.kept)


def test_groups_match_plain_python(spark):
    check(exact_duplicates(spark.createDataFrame(ROWS, SCHEMA).repartition(3)))


def test_different_texts_of_equal_digest_are_told_apart(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    check(exact_duplicates(docs, digest=lambda text: F.unhex(F.hex(F.length(text) % 2))))


def test_rows_that_stay_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    with Scratch(spark) as scratch:
        left = drop_exact_duplicates(docs.select("doc_id", "text", F.col("file").alias("source")),
                                     scratch)
        assert left.columns == ["doc_id", "text", "source"]
        assert sorted((r.doc_id or -1) for r in left.collect()) == [-1, 2, 3, 5, 6, 8, 9, 10]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
