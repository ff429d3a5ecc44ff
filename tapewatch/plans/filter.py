"""Jobs around the spoofing filter: training, evaluation, storage, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import ml
from tapewatch.operators.drift import feature_drift
from tapewatch.operators.labels import label_summary
from tapewatch.operators.replay import replay_depth_raw, two_sided_features
from tapewatch.session import new_output_dir
from tapewatch.sources.feed import normalize_feed
from tapewatch.sources.training import read_feature_table
from tapewatch.tables import load

TRAIN_FILE = "features_train.csv"
TEST_FILE = "features_test.csv"


def split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = read_feature_table(load(spark, data_dir, "training_rows"))
    return rows.filter(F.col("file_name") == TRAIN_FILE), rows.filter(F.col("file_name") == TEST_FILE)


class FilterRun:
    """One training of the filter on a table folder, reused by several queries."""

    def __init__(self, spark: SparkSession, data_dir: str, preset: str = "default", seed: int = 42):
        self.train, self.test = split(spark, data_dir)
        self.train = self.train.cache()
        self.test = self.test.cache()
        cfg = ml.PRESETS[preset]
        self.cfg = cfg
        self.model, self.seconds = ml.timed_train(self.train, trees=cfg["trees"], max_depth=cfg["max_depth"],
                                                  weighted=cfg["weighted"], seed=seed)
        self.predictions = ml.score(self.model, self.test).cache()


def run_read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feature_table(load(spark, data_dir, "training_rows"))


def run_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_summary(read_feature_table(load(spark, data_dir, "training_rows")))


def run_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = split(spark, data_dir)
    return ml.class_weights(train).select("row_id", "label", "class_weight")


def run_train_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FilterRun(spark, data_dir).predictions.select("row_id", "label", "probability", "prediction")


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.confusion_matrix(FilterRun(spark, data_dir).predictions)


def run_classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.classification_metrics(ml.confusion_matrix(FilterRun(spark, data_dir).predictions))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.roc_auc(FilterRun(spark, data_dir).predictions)


def run_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.feature_importances(FilterRun(spark, data_dir).model)


def run_train_filter_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in ("deep_balanced", "small_unweighted"):
        r = FilterRun(spark, data_dir, preset=name)
        cm = ml.confusion_matrix(r.predictions)
        met = ml.classification_metrics(cm).filter(F.col("scope") == "1")
        auc = ml.roc_auc(r.predictions)
        row = cm.crossJoin(met).crossJoin(auc.select("roc_auc")).select(
            F.lit(name).alias("preset"), F.lit(r.cfg["trees"]).alias("trees"),
            F.lit(r.cfg["max_depth"]).alias("max_depth"), F.lit(r.cfg["weighted"]).alias("weighted"),
            "test_rows", "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc")
        row = spark.createDataFrame(row.collect(), row.schema)
        out = row if out is None else out.unionByName(row)
    return out


def training_report(r: FilterRun) -> DataFrame:
    """One row of counts and metrics of a filter run."""
    cm = ml.confusion_matrix(r.predictions)
    met = ml.classification_metrics(cm)
    w = met.filter(F.col("scope") == "weighted").select(
        F.col("accuracy"), F.col("precision").alias("weighted_precision"),
        F.col("recall").alias("weighted_recall"), F.col("f1").alias("weighted_f1"))
    c1 = met.filter(F.col("scope") == "1").select(
        F.col("precision").alias("precision_1"), F.col("recall").alias("recall_1"), F.col("f1").alias("f1_1"))
    counts = r.train.agg(F.count(F.lit(1)).alias("train_rows"), F.count_if(F.col("label") == 1).alias("train_positives"))
    auc = ml.roc_auc(r.predictions).select("roc_auc")
    return counts.crossJoin(cm).crossJoin(w).crossJoin(c1).crossJoin(auc).select(
        "train_rows", "train_positives", "test_rows", F.col("positives").alias("test_positives"),
        F.lit(float(r.seconds)).alias("train_seconds"), "accuracy", "weighted_precision", "weighted_recall",
        "weighted_f1", "precision_1", "recall_1", "f1_1", "roc_auc", "tn", "fp", "fn", "tp")


def filter_info(r: FilterRun, report_row) -> dict:
    lab = r.train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 0).alias("n0"),
                      F.count_if(F.col("label") == 1).alias("n1")).first()
    return {
        "num_trees": r.cfg["trees"], "max_depth": r.cfg["max_depth"], "seed": 42,
        "features": list(ml.FEATURES), "train_rows": int(lab["n"]), "train_negatives": int(lab["n0"]),
        "train_positives": int(lab["n1"]), "accuracy": report_row["accuracy"], "roc_auc": report_row["roc_auc"],
    }


def run_filter_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate, and store model and metrics; returns the metrics row."""
    r = FilterRun(spark, data_dir)
    report = training_report(r)
    row = report.first()
    out = out_dir or new_output_dir(spark, "filter")
    ml.save_filter(r.model, out, filter_info(r, row))
    report.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_filter_save_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the filter, reload it, and confirm it scores the test rows identically."""
    r = FilterRun(spark, data_dir)
    row = training_report(r).first()
    out = out_dir or new_output_dir(spark, "filter")
    info = filter_info(r, row)
    ml.save_filter(r.model, out, info)
    model, stored = ml.load_filter(out)
    again = ml.score(model, r.test).select("row_id", F.col("probability").alias("p2"))
    diff = r.predictions.join(again, "row_id", "full").filter(
        ~F.coalesce(F.col("probability") == F.col("p2"), F.lit(False))).count()
    return spark.createDataFrame([(
        stored["num_trees"], stored["max_depth"], stored["seed"], stored["features"], stored["train_rows"],
        stored["train_negatives"], stored["train_positives"], stored["accuracy"], stored["roc_auc"], diff == 0,
    )], "num_trees int, max_depth int, seed bigint, features array<string>, train_rows bigint, "
        "train_negatives bigint, train_positives bigint, accuracy double, roc_auc double, reload_equal boolean")


def run_filter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the features of each symbol's live books lie from those the filter was trained on."""
    books = replay_depth_raw(normalize_feed(load(spark, data_dir, "feed_messages")), largest_levels=True)
    trained, _ = split(spark, data_dir)
    return feature_drift(two_sided_features(books, "symbol"), trained.select(*ml.FEATURES), ml.FEATURES)
