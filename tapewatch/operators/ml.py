"""The spoofing filter: a class-weighted random forest on five book features.

Training, scoring and evaluation are MLlib pipelines and DataFrame
aggregates; metrics come from one pass of conditional counts over the
predictions and an exact rank-based ROC AUC.
"""

from __future__ import annotations

import json
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.sources.training import FEATURES

PRESETS = {
    "default": {"trees": 80, "max_depth": 8, "weighted": True},
    "deep_balanced": {"trees": 200, "max_depth": 10, "weighted": True},
    "small_unweighted": {"trees": 50, "max_depth": 5, "weighted": False},
}


class OneClassError(ValueError):
    """Training input holds only one class."""


def class_weights(train: DataFrame) -> DataFrame:
    """Weight total / (2 x class count) per row; 1.0 if a class is missing."""
    counts = train.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("label") == 0).alias("_n0"),
        F.count_if(F.col("label") == 1).alias("_n1"),
    )
    # One row of counts: a broadcast join of a single row.
    t = train.crossJoin(F.broadcast(counts))
    both = (F.col("_n0") > 0) & (F.col("_n1") > 0)
    w = F.when(~both, F.lit(1.0)).otherwise(
        F.col("_total") / (2.0 * F.when(F.col("label") == 1, F.col("_n1")).otherwise(F.col("_n0"))))
    return t.select(*train.columns, w.alias("class_weight"))


def _forest(trees: int, depth: int, weighted: bool, seed: int) -> Pipeline:
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    if weighted:
        rf = rf.setWeightCol("class_weight")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), rf])


def train_filter(train: DataFrame, trees: int = 80, max_depth: int = 8, weighted: bool = True,
                 seed: int = 42) -> PipelineModel:
    """Fit the forest; refuses input that holds only one class."""
    counts = train.agg(F.count_if(F.col("label") == 0).alias("n0"), F.count_if(F.col("label") == 1).alias("n1")).first()
    if counts["n0"] == 0 or counts["n1"] == 0:
        raise OneClassError(f"training needs both classes, got {counts['n0']} negatives and {counts['n1']} positives")
    data = class_weights(train) if weighted else train
    data = data.withColumn("label", F.col("label").cast("double"))
    return _forest(trees, max_depth, weighted, seed).fit(data)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of class 1 and ``prediction`` at 0.5."""
    out = model.transform(rows.select(*rows.columns))
    prob = vector_to_array(F.col("probability"))[1]
    return out.select(*rows.columns, prob.alias("probability"),
                      F.when(prob > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    lab, prd = F.col("label"), F.col("prediction")
    return pred.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(lab == 1).alias("positives"),
        F.count_if((lab == 0) & (prd == 0)).alias("tn"),
        F.count_if((lab == 0) & (prd == 1)).alias("fp"),
        F.count_if((lab == 1) & (prd == 0)).alias("fn"),
        F.count_if((lab == 1) & (prd == 1)).alias("tp"),
    )


def _div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def _f1(p, r):
    return F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def classification_metrics(cm: DataFrame) -> DataFrame:
    """Per-class and support-weighted precision, recall and F1, with accuracy."""
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    n = F.col("test_rows")
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    s0, s1 = tn + fp, fn + tp
    acc = _div(tn + tp, n)
    rows = F.array(
        F.struct(F.lit("0").alias("scope"), p0.alias("precision"), r0.alias("recall"), _f1(p0, r0).alias("f1"),
                 s0.cast("long").alias("support")),
        F.struct(F.lit("1").alias("scope"), p1.alias("precision"), r1.alias("recall"), _f1(p1, r1).alias("f1"),
                 s1.cast("long").alias("support")),
        F.struct(F.lit("weighted").alias("scope"), _div(p0 * s0 + p1 * s1, n).alias("precision"),
                 _div(r0 * s0 + r1 * s1, n).alias("recall"),
                 _div(_f1(p0, r0) * s0 + _f1(p1, r1) * s1, n).alias("f1"), n.cast("long").alias("support")),
    )
    return cm.select(F.inline(rows), acc.alias("accuracy"))


def roc_auc(pred: DataFrame) -> DataFrame:
    """Exact ROC AUC: the share of (positive, negative) pairs ranked right, ties half.

    MLlib's evaluator with ``numBins=0`` sorts scores across the cluster and
    integrates the curve over every distinct threshold, which equals that
    pair share; it is null when the rows hold one class only.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    counts = pred.agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") == 0).alias("n")).first()
    auc = None
    if counts["p"] > 0 and counts["n"] > 0:
        ev = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label",
                                           metricName="areaUnderROC", numBins=0)
        auc = float(ev.evaluate(pred.select(F.col("probability").cast("double"), F.col("label").cast("double"))))
    return pred.sparkSession.createDataFrame([(int(counts["p"]), int(counts["n"]), auc)],
                                             "positives bigint, negatives bigint, roc_auc double")


def feature_importances(model: PipelineModel) -> DataFrame:
    imp = model.stages[-1].featureImportances.toArray().tolist()
    spark = _active_session()
    return spark.createDataFrame(list(zip(FEATURES, [float(x) for x in imp])), "feature string, importance double")


def _active_session():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def save_filter(model: PipelineModel, path: str, info: dict) -> None:
    """Store the model and a JSON document of its parameters, label counts and metrics."""
    model.write().overwrite().save(f"{path}/model")
    spark = _active_session()
    spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/info")


def load_filter(path: str) -> tuple[PipelineModel, dict]:
    """Reload a stored filter; fails if nothing was stored there."""
    spark = _active_session()
    model = PipelineModel.load(f"{path}/model")
    info = json.loads(spark.read.text(f"{path}/info").first()["value"])
    return model, info


def timed_train(train: DataFrame, **kw) -> tuple[PipelineModel, float]:
    t = time.time()
    model = train_filter(train, **kw)
    return model, time.time() - t
