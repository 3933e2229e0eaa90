"""Model quality on the larger tables, at the levels the jobs are expected to reach."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from pyspark.sql import functions as F

from table_checks import data_dir
from rowsmith.operators import textclass as TC
from rowsmith.plans import comments, segmentation, tickets
from rowsmith.sources.tables import FLAGS

LARGE = data_dir("sf0.1")
needs_large = pytest.mark.skipif(not os.path.isdir(LARGE), reason="no sf0.1 tables")


def metrics(df):
    return {r["metric"]: r["value"] for r in df.collect()}


def test_library_kmeans_assigns_everyone(spark, sf_dir):
    seg = segmentation.kmeans_library_segments(spark, sf_dir)
    pts = segmentation.rfm_features(spark, sf_dir)
    assert seg.count() == pts.count()
    assert {r[0] for r in seg.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


@needs_large
def test_toxicity_categories(spark, tmp_path):
    areas = comments.write_category_scores(spark, LARGE, str(tmp_path))
    assert set(areas) == set(FLAGS) and sum(areas.values()) / len(areas) >= 0.85
    scores = spark.read.parquet(f"{tmp_path}/scores")
    docs = TC.clean_text(spark.read.parquet(f"{LARGE}/comments_test.parquet"))
    assert scores.count() == docs.count()
    assert scores.where(" or ".join(f"{f} is null or {f} not between 0 and 1" for f in FLAGS)).count() == 0
    same = docs.join(scores, "id").groupBy("clean_text").agg(F.count_distinct("toxic", "threat").alias("n"))
    assert same.where("n > 1").count() == 0


def test_category_without_positives_scores_zero(spark):
    # Made-up comments, of which only one category ever applies.
    rows = [(str(i), ["good day", "bad fool"][i % 2], i % 2, *[None] * 5) for i in range(20)]
    docs = spark.createDataFrame(
        rows, "id string, clean_text string, " + ", ".join(f"{f} int" for f in FLAGS))
    features = TC.tfidf_pipeline(64).fit(docs).transform(docs)
    scores = TC.category_scores(features, TC.fit_categories(features)).collect()
    assert all((r.toxic > 0.5) == bool(int(r.id) % 2) and r.threat == 0 for r in scores)


@needs_large
def test_ticket_forecast_beats_the_month_before(spark):
    rows = tickets.precinct_ticket_forecast(spark, LARGE).collect()
    first = min(r.day for r in rows)
    daily = {(r.precinct, r.day): r.tickets for r in spark.read.parquet(
        tickets.work_path_for(spark, "precinct_ticket_forecast", LARGE) + "/daily").collect()}
    naive = [(daily.get((r.precinct, r.day - timedelta(days=28)), 0) - r.tickets) ** 2 for r in rows]
    assert (max(r.day for r in rows) - first).days == 27
    assert sum((r.forecast - r.tickets) ** 2 for r in rows) <= 0.7 * sum(naive)
