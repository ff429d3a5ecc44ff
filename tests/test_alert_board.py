"""The live alert board: independent of batches and restarts, and equal to the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from tapewatch.operators import replay as rp
from tapewatch.plans.filter import run_filter_training
from tapewatch.sources.feed import normalize_feed
from tapewatch.streaming import live_board
from tapewatch.tables import load


def rows(frame):
    return sorted((tuple(round(v, 7) if isinstance(v, float) else v for v in r) for r in frame.collect()), key=str)


def test_board_is_the_same_for_any_batches_and_alerts_arrive_once(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    feed, scenarios, trades = (load(spark, folder, t) for t in ("feed_messages", "scenarios", "executions"))
    run_filter_training(spark, folder, f"{scratch_dir}/filter")

    def board(name):
        return live_board.run_alert_board(spark, f"{scratch_dir}/{name}_feed", f"{scratch_dir}/{name}", f"{scratch_dir}/filter",
                                          scenarios, trades)

    def arrive(name, part):
        part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}_feed", compression="none")

    for name in ("whole", "parts"):
        feed.limit(0).coalesce(1).write.parquet(f"{scratch_dir}/{name}_feed")
    arrive("whole", feed)
    whole = rows(board("whole"))
    late = F.pmod(F.hash("msg_id"), F.lit(3)) == 0
    arrive("parts", feed.where(~late))
    board("parts")
    first = live_board.deliver_alerts(spark, f"{scratch_dir}/parts").count()
    arrive("parts", feed.where(late))
    assert rows(board("parts")) == whole and whole
    delivered = live_board.deliver_alerts(spark, f"{scratch_dir}/parts")
    alerts = spark.read.parquet(f"{scratch_dir}/parts/alerts")
    assert rows(delivered.select(*alerts.columns)) == rows(alerts) and delivered.count() >= first
    assert {"best_bid", "best_ask", "spread", "batch_id"} <= set(alerts.columns)

    raw = rp.replay_depth_raw(normalize_feed(feed))
    churn = rp.level_churn(raw).select("symbol", F.col("seq").alias("last_seq"), "cancel_rate")
    last = rp.replay_depth(raw).groupBy("symbol").agg(F.max_by(F.struct("seq", "best_bid", "best_ask"), "seq").alias("b"))
    wanted = last.select("symbol", F.col("b.seq").alias("last_seq"), "b.best_bid", "b.best_ask").where(
        "best_bid is not null and best_ask is not null").join(churn, ["symbol", "last_seq"])
    assert [(r[0], r[1], r[2], r[3], r[8]) for r in whole] == rows(wanted)


def test_a_missing_filter_is_an_error(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    with pytest.raises(Exception, match="(?i)not exist"):
        live_board.run_alert_board(spark, f"{folder}/feed_messages.parquet", scratch_dir, f"{scratch_dir}/nothing",
                                   load(spark, folder, "scenarios"), load(spark, folder, "executions"))
