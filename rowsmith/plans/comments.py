"""Comment-classification jobs: cleaning, labels, a keyed split, model training, saved-model
evaluation and batch scoring.

Each ``(spark, tables_dir)`` function reads ``comments_train``, ``comments_test`` and
``comment_test_labels`` from ``tables_dir``. The model is saved below the shared checkpoint
folder, in a folder named after the input location.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evaluate as EV
from ..operators import textclass as TC
from ..runtime import work_path_for
from ..sources.sinks import path_exists, save_model, write_parquet
from ..sources.tables import FLAGS, read_table

LOG = logging.getLogger(__name__)


def _train(spark, tables_dir):
    return read_table(spark, tables_dir, "comments_train")


def _labelled(spark, tables_dir) -> DataFrame:
    return TC.clean_text(_train(spark, tables_dir)).withColumn("label", TC.any_flag_label())


def _model_dir(spark, tables_dir) -> str:
    return work_path_for(spark, "comment_model", tables_dir)


def comment_text_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised comment text."""
    return TC.clean_text(_train(spark, tables_dir)).select("id", "clean_text")


def comment_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens of the normalised text."""
    toks = TC.tokenize(TC.clean_text(_train(spark, tables_dir)))
    return toks.select("id", "tokens", F.size("tokens").alias("n_tokens"))


def comment_hashed_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 hashed, IDF-weighted term buckets per comment, IDF fitted on the training side."""
    df = _labelled(spark, tables_dir).withColumn("side", TC.keyed_side("id"))
    model = TC.tfidf_pipeline().fit(df.filter(F.col("side") == "train"))
    out = model.transform(df)
    return out.select(
        "id", "side", F.col("features").alias("tfidf"),
        F.size(F.col("terms")).alias("n_terms"),
    )


def comment_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training comments per binary toxicity label."""
    return TC.label_distribution(_labelled(spark, tables_dir))


def comment_flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive training comments per toxicity category."""
    return TC.flag_counts(TC.clean_text(_train(spark, tables_dir)))


def _test_labelled(spark, tables_dir) -> DataFrame:
    docs = TC.clean_text(read_table(spark, tables_dir, "comments_test"))
    labels = read_table(spark, tables_dir, "comment_test_labels")
    return TC.attach_known_labels(docs, labels).withColumn("label", TC.any_flag_label())


def comment_test_label_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test comments with known labels."""
    return _test_labelled(spark, tables_dir).select("id", "clean_text", "label")


def keyed_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train or test side of every cleaned comment, by a hash of its id."""
    return TC.clean_text(_train(spark, tables_dir)).select("id", TC.keyed_side("id").alias("side"))


def train_comment_classifier(
    spark: SparkSession, tables_dir: str, model_dir: str
) -> DataFrame:
    """Job: fit the comment classifier on the train side, save it to ``model_dir/model``,
    write holdout predictions to ``model_dir/holdout``, and return holdout metrics."""
    df = _labelled(spark, tables_dir).withColumn("side", TC.keyed_side("id"))
    model = TC.comment_pipeline().fit(df.filter(F.col("side") == "train"))
    save_model(model, f"{model_dir}/model")
    pred = TC.score(model, df.filter(F.col("side") == "test")).select(
        "id", "label", "prediction", "probability"
    ).cache()
    write_parquet(pred.select("id", "label", "prediction"), f"{model_dir}/holdout")
    metrics = EV.metrics_table(pred, "probability").cache()
    metrics.count()
    pred.unpersist()
    return metrics


def toxic_comment_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout quality of the comment classifier (which is saved for later scoring)."""
    return train_comment_classifier(spark, tables_dir, _model_dir(spark, tables_dir))


def write_category_scores(spark: SparkSession, tables_dir: str, output_dir: str) -> dict[str, float]:
    """Job: learn every toxicity category from the training comments, save the models, and write each
    test comment's probabilities to ``output_dir/scores``, replacing earlier output.

    Words are weighted once for all categories. Returns the area under the ROC curve of each category
    on the test comments whose labels are known, where these hold both classes.
    """
    train = TC.clean_text(_train(spark, tables_dir))
    stages = TC.tfidf_pipeline().fit(train)
    save_model(stages, f"{output_dir}/features")
    features = stages.transform(train).select("features", *FLAGS).persist()
    try:
        models = TC.fit_categories(features)
    finally:
        features.unpersist()
    for flag, model in models.items():
        save_model(model, f"{output_dir}/{flag}")
    docs = stages.transform(TC.clean_text(read_table(spark, tables_dir, "comments_test")))
    write_parquet(TC.category_scores(docs.select("id", "features"), models).select("id", *FLAGS),
                  f"{output_dir}/scores")

    scores = spark.read.parquet(f"{output_dir}/scores")
    labels = read_table(spark, tables_dir, "comment_test_labels")
    known = TC.attach_known_labels(scores.toDF("id", *[f"p_{f}" for f in FLAGS]), labels).persist()
    try:
        classes = known.agg(*[F.count_distinct(F.col(f) == 1).alias(f) for f in FLAGS]).first()
        areas = {f: EV.roc_auc(known.withColumn("label", (F.col(f) == 1).cast("double")), f"p_{f}")
                 for f in FLAGS if classes[f] == 2}
    finally:
        known.unpersist()
    for flag, area in areas.items():
        LOG.info("area under the ROC curve, %s: %.4f", flag, area)
    return areas


def toxicity_category_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each of the six toxicity categories for every test comment."""
    output_dir = work_path_for(spark, "toxicity_categories", tables_dir)
    write_category_scores(spark, tables_dir, output_dir)
    return spark.read.parquet(f"{output_dir}/scores")


def _saved_model(spark, tables_dir) -> PipelineModel:
    model_dir = _model_dir(spark, tables_dir)
    # The holdout is written after the model, so its marker says that the model is whole.
    if not path_exists(spark, f"{model_dir}/holdout/_SUCCESS"):
        train_comment_classifier(spark, tables_dir, model_dir)
    return PipelineModel.load(f"{model_dir}/model")


def toxic_comment_test_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the saved classifier on the separately labelled test comments."""
    model = _saved_model(spark, tables_dir)
    pred = TC.score(model, _test_labelled(spark, tables_dir))
    return EV.metrics_table(pred, "probability", names=("auc", "accuracy", "f1"))


def write_batch_scores(spark: SparkSession, tables_dir: str, output_path: str) -> None:
    """Job: score every cleaned test comment with the saved model and write
    ``(id, probability, prediction)``, replacing earlier output."""
    model = _saved_model(spark, tables_dir)
    docs = TC.clean_text(read_table(spark, tables_dir, "comments_test"))
    scored = TC.score(model, docs).select(
        "id",
        F.get(vector_to_array("probability"), 1).alias("probability"),
    ).withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    write_parquet(scored, output_path)


def saved_model_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxic probability and prediction for every test comment, written and read back."""
    out = work_path_for(spark, "comment_scores", tables_dir)
    write_batch_scores(spark, tables_dir, out)
    return spark.read.parquet(out)


_WS_CLASS = "[ \\t\\n\\r\\f\\v]"
_CLEAN = f"""
WITH c AS (
  SELECT *, regexp_replace(regexp_replace(lower(comment_text), '[^a-zA-Z \\t\\n\\r\\f\\v]', ' ', 'g'),
                           '{_WS_CLASS}+', ' ', 'g') AS clean_text
  FROM comments_train
  WHERE comment_text IS NOT NULL AND NOT regexp_full_match(comment_text, '{_WS_CLASS}*')
)
"""
_LABEL = """CASE WHEN coalesce(toxic = 1, false) OR coalesce(severe_toxic = 1, false)
  OR coalesce(obscene = 1, false) OR coalesce(threat = 1, false) OR coalesce(insult = 1, false)
  OR coalesce(identity_hate = 1, false) THEN 1.0 ELSE 0.0 END"""

COMMENT_TEXT_CLEANING_SQL = _CLEAN + "SELECT id, clean_text FROM c"
COMMENT_TOKENS_SQL = _CLEAN + """
SELECT id, toks AS tokens, CAST(len(toks) AS INTEGER) AS n_tokens FROM (
  SELECT id, CASE WHEN clean_text = ' ' THEN []::VARCHAR[]
                  WHEN suffix(clean_text, ' ') THEN string_split(clean_text[1:-2], ' ')
                  ELSE string_split(clean_text, ' ') END AS toks
  FROM c
)
"""
COMMENT_LABEL_DISTRIBUTION_SQL = _CLEAN + f"""
SELECT {_LABEL} AS label, count(*)::BIGINT AS comments FROM c GROUP BY 1
"""
COMMENT_FLAG_COUNTS_SQL = _CLEAN + """
SELECT 'toxic' AS flag, count_if(toxic = 1)::BIGINT AS positives FROM c
UNION ALL SELECT 'severe_toxic', count_if(severe_toxic = 1)::BIGINT FROM c
UNION ALL SELECT 'obscene', count_if(obscene = 1)::BIGINT FROM c
UNION ALL SELECT 'threat', count_if(threat = 1)::BIGINT FROM c
UNION ALL SELECT 'insult', count_if(insult = 1)::BIGINT FROM c
UNION ALL SELECT 'identity_hate', count_if(identity_hate = 1)::BIGINT FROM c
"""
COMMENT_TEST_LABEL_JOIN_SQL = _CLEAN.replace("FROM comments_train", "FROM comments_test") + f"""
SELECT c.id, c.clean_text, {_LABEL.replace('toxic = 1', 'l.toxic = 1').replace('severe_l.toxic', 'l.severe_toxic').replace('obscene =', 'l.obscene =').replace('threat =', 'l.threat =').replace('insult =', 'l.insult =').replace('identity_hate =', 'l.identity_hate =')} AS label
FROM c JOIN comment_test_labels l ON c.id = l.id
WHERE l.toxic IS NOT NULL AND l.toxic <> -1
"""
