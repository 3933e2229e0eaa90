"""Text normalisation, tokens, keyed split, and the classifiers on small or real tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from rowsmith.operators import textclass as TC
from rowsmith.plans import comments


def test_clean_text_and_tokens(spark):
    # Made-up comments for the test.
    df = spark.createDataFrame([("a", "1 Hi, you!"), ("b", "   "), ("c", None), ("d", "Ça  va\tbien")],
                               "id string, comment_text string")
    out = {r["id"]: r for r in TC.tokenize(TC.clean_text(df)).collect()}
    assert sorted(out) == ["a", "d"]
    assert out["a"]["clean_text"] == " hi you "
    assert out["a"]["tokens"] == ["", "hi", "you"]
    assert out["d"]["clean_text"] == " a va bien"


def test_keyed_split_ignores_partitioning(spark):
    df = spark.range(5000).select(F.format_string("%016x", "id").alias("id"))
    a = {r[0]: r[1] for r in df.repartition(7).select("id", TC.keyed_side("id")).collect()}
    b = {r[0]: r[1] for r in df.limit(2500).repartition(2).select("id", TC.keyed_side("id")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 3 / len(a) ** 0.5


def test_comment_classifier_quality(spark, sf_dir):
    m = {r["metric"]: r["value"] for r in comments.toxic_comment_classifier(spark, sf_dir).collect()}
    assert m["auc"] >= 0.85 and m["accuracy"] >= 0.85
    t = {r["metric"]: r["value"] for r in comments.toxic_comment_test_evaluation(spark, sf_dir).collect()}
    assert t["auc"] >= 0.85
    a = comments.saved_model_batch_scoring(spark, sf_dir).orderBy("id").collect()
    b = comments.saved_model_batch_scoring(spark, sf_dir).orderBy("id").collect()
    assert a == b and all(0.0 <= r["probability"] <= 1.0 for r in a)
