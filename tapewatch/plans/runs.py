"""Recorded jobs over the order log, trades, replays and matrices, and history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.operators import labels as lb
from tapewatch.operators import orderbook as ob
from tapewatch.operators import replay as rp
from tapewatch.operators.backtest import replay_backtest
from tapewatch.operators.full_books import full_book_features
from tapewatch.plans.filter import FilterRun
from tapewatch.plans.graph import RingInputs, ring_attribution_tables
from tapewatch.session import new_output_dir
from tapewatch.sources import matrix as mx
from tapewatch.sources import replays as rf
from tapewatch.sources.training import read_feature_table
from tapewatch.tables import load


# ---------------------------------------------------------------- order log


def run_replay_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.OrderReplay(load(spark, data_dir, "order_actions")).adds


def run_trade_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades that the order log produces, each tied to both orders and both accounts."""
    return rp.OrderReplay(load(spark, data_dir, "order_actions")).trades


def run_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.cancellation_rate(rp.OrderReplay(load(spark, data_dir, "order_actions")).counters)


def run_order_log_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the log, quarantine rejects, write the final book, summarise per symbol."""
    log = load(spark, data_dir, "order_actions")
    out = out_dir or new_output_dir(spark, "order_audit")
    checked = ob.validate_orders(log).persist()
    checked.filter("is_reject").write.mode("overwrite").parquet(f"{out}/quarantine")
    replay = rp.OrderReplay(log)
    raw = replay.raw.persist()
    raw.filter(F.col("rec") == "REST").select("symbol", "order_id", "side", "price", "volume", "seq", "account") \
        .write.mode("overwrite").parquet(f"{out}/resting_book")
    counts = checked.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("actions"), F.count_if("is_reject").alias("rejects"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in
          ("ZERO_VOLUME", "BAD_PRICE", "BAD_SIDE", "REPEATED_ID", "UNKNOWN_ID")])
    rest = spark.read.parquet(f"{out}/resting_book").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("resting_orders"), F.sum("volume").cast("long").alias("resting_volume"))
    t = counts.join(replay.counters, "symbol", "left").join(rest, "symbol", "left").fillna(
        0, ["resting_orders", "resting_volume"])
    result = t.select("symbol", "actions", "rejects", "zero_volume", "bad_price", "bad_side", "repeated_id",
                      "unknown_id", "n_added", "n_removed", "n_cancelled", "n_filled", "resting_orders",
                      "resting_volume")
    result.write.mode("overwrite").parquet(f"{out}/summary")
    checked.unpersist()
    raw.unpersist()
    return spark.read.parquet(f"{out}/summary")


# ---------------------------------------------------------------- rings


def run_ring_attribution(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute every ring of every symbol; rings, values and leaders are written."""
    out = out_dir or new_output_dir(spark, "rings")
    t = ring_attribution_tables(RingInputs(load(spark, data_dir, "executions")))
    t["rings"].write.mode("overwrite").parquet(f"{out}/rings")
    t["shapley"].write.mode("overwrite").parquet(f"{out}/shapley_values")
    t["leaders"].write.mode("overwrite").parquet(f"{out}/ringleaders")
    t["attribution"].write.mode("overwrite").parquet(f"{out}/attribution")
    return spark.read.parquet(f"{out}/attribution")


# ---------------------------------------------------------------- replays and matrices


def _files(spark, data_dir):
    return load(spark, data_dir, "replay_files")


def run_read_depth_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.read_depth_replay(_files(spark, data_dir))


def run_mean_side_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.mean_side_volume(rf.read_depth_replay(_files(spark, data_dir)))


def run_plan_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb.plan_episodes(rf.replay_sizes(_files(spark, data_dir)))


def run_inject_spoofing(spark: SparkSession, data_dir: str) -> DataFrame:
    files = _files(spark, data_dir)
    return lb.inject_spoofing(rf.read_depth_replay(files), lb.plan_episodes(rf.replay_sizes(files)))


def run_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.feature_table(rf.read_depth_replay(_files(spark, data_dir)))


def run_read_lob_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.read_lob_matrix(load(spark, data_dir, "matrix_lines"))


def run_matrix_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return mx.matrix_to_events(mx.read_lob_matrix(load(spark, data_dir, "matrix_lines")))


def run_matrix_replay_conversion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one replay document per valid matrix file; list rejected files."""
    out = out_dir or new_output_dir(spark, "matrix_replays")
    lines = load(spark, data_dir, "matrix_lines")
    events = mx.matrix_to_events(mx.read_lob_matrix(lines)).persist()
    mx.rejected_matrix_files(lines).write.mode("overwrite").parquet(f"{out}/rejected")
    rf.write_documents(rf.replay_documents(events, "file_name", "sample_idx"), "file_name", "sample_idx",
                       f"{out}/replays")
    return events


def run_spoof_injection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write labelled replays per file and a label summary; return per-file counts."""
    out = out_dir or new_output_dir(spark, "spoof_injection")
    files = _files(spark, data_dir)
    events = rf.read_depth_replay(files)
    episodes = lb.plan_episodes(rf.replay_sizes(files)).persist()
    injected = lb.inject_spoofing(events, episodes)
    injected.write.mode("overwrite").partitionBy("file_id").parquet(f"{out}/augmented")
    rf.rejected_replays(files).write.mode("overwrite").parquet(f"{out}/rejected")
    written = spark.read.parquet(f"{out}/augmented")
    lb.label_summary(written, None).write.mode("overwrite").parquet(f"{out}/label_summary")
    per_file = written.groupBy("file_id").agg(F.count(F.lit(1)).alias("events"),
                                              F.count_if(F.col("label") == 1).alias("injected_events"))
    n_ep = episodes.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("episodes"))
    sizes = rf.replay_sizes(files).select("file_id")
    t = sizes.join(per_file, "file_id", "left").join(n_ep, "file_id", "left").fillna(
        0, ["events", "injected_events", "episodes"])
    return t.select("file_id", F.col("events").cast("long"), "episodes", F.col("injected_events").cast("long"),
                    F.when(F.col("events") == 0, F.lit(0.0)).otherwise(
                        F.round(100.0 * F.col("injected_events") / F.col("events"), 4)).alias("positive_pct"))


FEATURE_FILE_COLUMNS = ["spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "label"]


def _write_feature_file(rows: DataFrame, out: str) -> None:
    """Write rows as a feature file (CSV with header), and the label summary of what it holds."""
    rows.select(*FEATURE_FILE_COLUMNS).write.mode("overwrite").option("header", True).csv(f"{out}/features_csv")
    back = rows.sparkSession.read.option("header", True).csv(f"{out}/features_csv")
    lb.label_summary(read_feature_table(back.select(
        F.monotonically_increasing_id().alias("row_id"), F.lit("features.csv").alias("file_name"),
        *FEATURE_FILE_COLUMNS)), None).write.mode("overwrite").parquet(f"{out}/label_summary")


def run_feature_dataset_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature file (CSV with header) and its label summary."""
    out = out_dir or new_output_dir(spark, "feature_dataset")
    files = _files(spark, data_dir)
    rp.feature_table(rf.read_depth_replay(files)).write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    _write_feature_file(rows, out)
    rf.rejected_replays(files).write.mode("overwrite").parquet(f"{out}/rejected")
    return rows


def run_matrix_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Turn matrix files into labelled training rows, with spoofing episodes injected.

    Every sample is a whole book. Written beside the rows are the feature file, its
    label summary and the rejected matrix files.
    """
    out = out_dir or new_output_dir(spark, "matrix_training_set")
    lines = load(spark, data_dir, "matrix_lines")
    mx.rejected_matrix_files(lines).write.mode("overwrite").parquet(f"{out}/rejected")
    ranked = mx.rank_in_file(mx.matrix_to_events(mx.read_lob_matrix(lines)), "sample_idx")
    ranked.withColumnsRenamed({"file_name": "file_id", "rank": "seq"}).write.mode("overwrite").parquet(f"{out}/events")
    events = spark.read.parquet(f"{out}/events")
    episodes = lb.plan_episodes(events.groupBy("file_id").agg(F.count("*").alias("n")))
    lb.inject_spoofing(events, episodes).write.mode("overwrite").parquet(f"{out}/augmented")
    injected = spark.read.parquet(f"{out}/augmented")
    key = ["file_id", "seq"]
    full_book_features(injected).join(injected.drop("bids", "asks"), key).join(events.select(*key, "sample_idx"), key).select(
        F.col("file_id").alias("file_name"), "sample_idx", "seq", *FEATURE_FILE_COLUMNS, "episode_id", "side", "phase",
        "multiplier").write.mode("overwrite").parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    _write_feature_file(rows, out)
    return rows


def run_replay_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which injected episodes the trained filter catches in the recorded sessions, how soon, and its false alarms."""
    out = out_dir or new_output_dir(spark, "backtest")
    files = _files(spark, data_dir)
    episodes = lb.plan_episodes(rf.replay_sizes(files))
    lb.inject_spoofing(rf.read_depth_replay(files), episodes).write.mode("overwrite").parquet(f"{out}/augmented")
    return replay_backtest(spark.read.parquet(f"{out}/augmented"), episodes, FilterRun(spark, data_dir).model)


# ---------------------------------------------------------------- history


def detection_history(archive: DataFrame, since: float = 0.0, limit: int = 100) -> DataFrame:
    """The oldest ``limit`` stored detections at or after ``since``."""
    w = Window.orderBy("stored_at", "entry_id")
    kept = archive.filter(F.col("stored_at") >= since).orderBy("stored_at", "entry_id").limit(limit)
    parsed = F.from_json("member", "struct<type:string,symbol:string>")
    return kept.select(F.row_number().over(w).cast("int").alias("pos"), "entry_id", "stored_at",
                       parsed["type"].alias("type"), parsed["symbol"].alias("symbol"), "member")


def run_detection_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return detection_history(load(spark, data_dir, "detection_archive"))


def run_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    from tapewatch.streaming.status import latest_status

    return latest_status(load(spark, data_dir, "status_reports"))


QUOTE_SUFFIXES = ("usdt", "usdc", "fdusd", "btc", "eth", "bnb")


def select_symbols(instruments: DataFrame) -> DataFrame:
    """Tradable instruments in the supported quote assets, ranked by lower-cased name."""
    low = F.lower("symbol")
    ok = (F.col("status") == "TRADING") & F.exists(F.array(*[F.lit(s) for s in QUOTE_SUFFIXES]), lambda s: low.endswith(s))
    names = instruments.filter(ok).select(low.alias("symbol")).distinct()
    return names.select("symbol", F.row_number().over(Window.orderBy("symbol")).cast("int").alias("rank"))


def run_select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_symbols(load(spark, data_dir, "instruments"))
