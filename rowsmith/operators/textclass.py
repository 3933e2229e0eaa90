"""Toxic-comment classification: text normalisation, labels, a keyed holdout split and a
hashed TF-IDF logistic model."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.strings import is_blank
from ..sources.tables import FLAGS


def clean_text(df: DataFrame, text: str = "comment_text", out: str = "clean_text") -> DataFrame:
    """Drop null or blank text; lower-case; every character that is not an ASCII letter or
    white space becomes a space; runs of white space collapse to one space (no final trim)."""
    lowered = F.lower(F.col(text))
    letters = F.regexp_replace(lowered, r"[^a-zA-Z\s]", " ")
    return df.filter(~is_blank(text)).withColumn(out, F.regexp_replace(letters, r"\s+", " "))


def any_flag_label(flags=FLAGS) -> Column:
    """1.0 when any flag equals 1, else 0.0 (null flags count as unset)."""
    hit = reduce(lambda a, b: a | b, [F.coalesce(F.col(f) == 1, F.lit(False)) for f in flags])
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def tokenize(df: DataFrame, text: str = "clean_text", out: str = "tokens") -> DataFrame:
    """Split at single spaces, keeping a leading empty token and dropping trailing ones."""
    return Tokenizer(inputCol=text, outputCol=out).transform(df)


def label_distribution(df: DataFrame, label: str = "label", count_name: str = "comments"):
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))


def flag_counts(df: DataFrame, flags=FLAGS) -> DataFrame:
    """Positive rows per flag, from one aggregate; all flags appear."""
    counts = df.agg(*[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    rows = F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).alias("positives")) for f in flags])
    return counts.select(F.explode(rows).alias("r")).select(
        "r.flag", F.col("r.positives").cast("bigint").alias("positives")
    )


def attach_known_labels(docs: DataFrame, labels: DataFrame, on: str = "id") -> DataFrame:
    """Inner join to label rows whose ``toxic`` flag is known (not -1 or null)."""
    known = labels.filter(F.col("toxic").isNotNull() & (F.col("toxic") != -1))
    return docs.join(known, on, "inner")


def keyed_side(key: str, test_percent: int = 20) -> Column:
    """'test' for about ``test_percent``% of keys, else 'train'.

    The side is a function of the key's 64-bit hash alone, so it does not depend on
    partitioning, row order or which other rows are present.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(100))
    return F.when(bucket < test_percent, F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None):
    """``(train, test)``. With ``key`` the split is a hash of the key alone (reproducible on
    any partitioning); without it Spark's seeded ``randomSplit`` is used."""
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    pct = int(round(100 * weights[1] / sum(weights)))
    side = keyed_side(key, pct)
    return df.filter(side == "train"), df.filter(side == "test")


def comment_pipeline(num_features: int = 10000, max_iter: int = 20, reg: float = 0.01):
    """Tokens, stop-word removal, hashed term frequencies, IDF and L2 logistic regression."""
    return Pipeline(
        stages=[
            Tokenizer(inputCol="clean_text", outputCol="tokens"),
            StopWordsRemover(inputCol="tokens", outputCol="terms"),
            HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(
                featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                elasticNetParam=0.0,
            ),
        ]
    )


def tfidf_pipeline(num_features: int = 10000) -> Pipeline:
    """The feature stages alone: tokens without stop words to IDF-weighted hashed buckets."""
    return Pipeline(stages=comment_pipeline(num_features).getStages()[:4])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; adds ``probability`` and ``prediction``."""
    return model.transform(df)


def fit_categories(features: DataFrame, flags=FLAGS, max_iter: int = 20,
                   reg: float = 0.01) -> dict[str, LogisticRegressionModel]:
    """One logistic model per flag, all learned from the same ``features``. Null flags count as unset;
    a flag without a positive row gets no model."""
    positives = features.agg(*[F.count_if(F.col(f) == 1).alias(f) for f in flags]).first()
    models = {}
    for flag in flags:
        if positives[flag]:
            label = F.coalesce(F.col(flag) == 1, F.lit(False)).cast("double").alias("label")
            models[flag] = LogisticRegression(maxIter=max_iter, regParam=reg).fit(
                features.select("features", label))
    return models


def category_scores(features: DataFrame, models: dict[str, LogisticRegressionModel],
                    flags=FLAGS) -> DataFrame:
    """``features`` with the probability of every flag, 0 where there is no model."""
    for flag in flags:
        if flag in models:
            scored = models[flag].transform(features)
            features = scored.withColumn(flag, vector_to_array("probability")[1]).drop(
                "rawPrediction", "probability", "prediction")
        else:
            features = features.withColumn(flag, F.lit(0.0))
    return features
