"""Evaluation of binary classifiers: confusion matrix, exact ROC AUC and class-weighted
precision, recall and F1, returned as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction"):
    """Rows per (label, prediction) that occur."""
    return pred.groupBy(
        F.col(label).cast("double").alias("label"),
        F.col(prediction).cast("double").alias("prediction"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def roc_auc(pred: DataFrame, score: str, label: str = "label") -> float:
    """Exact area under the ROC curve of ``score`` against ``label``, ties averaged.

    ``score`` may be a double or a vector (its element 1 is the positive-class score). With
    ``numBins=0`` Spark's evaluator uses every distinct score as a threshold; the sort and the
    cumulative counts run distributed, and only the area comes back.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0
    )
    return float(ev.evaluate(pred.select(F.col(score), F.col(label).cast("double").alias(label))))


def weighted_metrics(cm: DataFrame) -> DataFrame:
    """Accuracy and precision, recall and F1 weighted by true-class size, from a confusion
    matrix (a handful of rows). A class never predicted has precision 0."""
    same = F.col("label") == F.col("prediction")
    contrib = cm.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("cls"),
                    F.col("rows").alias("true_n"),
                    F.when(same, F.col("rows")).otherwise(F.lit(0)).alias("tp"),
                    F.lit(0).cast("bigint").alias("pred_n"),
                ),
                F.struct(
                    F.col("prediction").alias("cls"),
                    F.lit(0).cast("bigint").alias("true_n"),
                    F.lit(0).cast("bigint").alias("tp"),
                    F.col("rows").alias("pred_n"),
                ),
            )
        ).alias("c")
    ).select("c.*")
    per = contrib.groupBy("cls").agg(
        F.sum("true_n").alias("t"), F.sum("tp").alias("tp"), F.sum("pred_n").alias("p")
    )
    prec = F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(F.lit(0.0))
    rec = F.when(F.col("t") > 0, F.col("tp") / F.col("t")).otherwise(F.lit(0.0))
    per = per.withColumns({"prec": prec, "rec": rec}).withColumn(
        "f1",
        F.when(F.col("prec") + F.col("rec") > 0,
               2 * F.col("prec") * F.col("rec") / (F.col("prec") + F.col("rec"))).otherwise(0.0),
    )
    n = F.sum("t")
    return per.agg(
        (F.sum("tp") / n).alias("accuracy"),
        (F.sum(F.col("t") * F.col("prec")) / n).alias("precision"),
        (F.sum(F.col("t") * F.col("rec")) / n).alias("recall"),
        (F.sum(F.col("t") * F.col("f1")) / n).alias("f1"),
    )


def metrics_table(
    pred: DataFrame,
    score: str | None,
    label: str = "label",
    prediction: str = "prediction",
    names=("auc", "accuracy", "precision", "recall", "f1"),
) -> DataFrame:
    """``(metric, value)`` rows for the requested metrics.

    The AUC is computed eagerly (one distributed pass); the other metrics come from one
    aggregation into the confusion matrix. Callers that score once and evaluate several
    times should cache ``pred``.
    """
    wm = weighted_metrics(confusion_matrix(pred, label, prediction))
    values: dict[str, Column] = {m: F.col(m) for m in ("accuracy", "precision", "recall", "f1")}
    if "auc" in names:
        values["auc"] = F.lit(roc_auc(pred, score, label))
    rows = F.array(
        *[F.struct(F.lit(m).alias("metric"), values[m].cast("double").alias("value"))
          for m in names]
    )
    return wm.select(F.explode(rows).alias("r")).select("r.metric", "r.value")


def positive_probability(col: str = "probability") -> Column:
    """Element 1 of a probability vector as a double."""
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(F.col(col)), 1)


def compare_models(**metric_tables: DataFrame) -> DataFrame:
    """Metric tables of any number of models side by side: ``(model, metric, value)``."""
    out = None
    for name, table in metric_tables.items():
        t = table.select(F.lit(name).alias("model"), "metric", "value")
        out = t if out is None else out.unionByName(t)
    return out
