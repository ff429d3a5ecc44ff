"""Streams equal their batch jobs, across micro-batches and a restart."""

import os
from pyspark.sql import functions as F
from tapewatch.operators.replay import entry_arrays
from tapewatch.streaming import  status
from tapewatch.tables import load


def _split(spark, src_dir, dst, parts):
    msgs = load(spark, src_dir, "feed_messages")
    bounds = msgs.agg(F.min("msg_id"), F.max("msg_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for i in range(parts):
        chunk = msgs.filter((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step))
        chunk.coalesce(1).write.mode("overwrite").parquet(os.path.join(dst, f"part{i}"))
    return [os.path.join(dst, f"part{i}") for i in range(parts)]


def test_traffic_counts_messages_hours_late(spark, scratch_dir):
    source = os.path.join(scratch_dir, "late_feed")
    for i, minute in enumerate([0, 300, 0]):
        spark.createDataFrame([(i, "AUSDT", i, minute * 60_000, "{}")],
                              "msg_id long, symbol string, seq long, recv_ms long, data string"
                              ).coalesce(1).write.mode("append").parquet(source)
    got = status.run_traffic_stream(spark, source, os.path.join(scratch_dir, "late_out")).collect()
    assert {r["minute_ms"]: r["messages"] for r in got} == {0: 2, 300 * 60_000: 1}


def test_entries_without_a_positive_price_and_finite_volume_are_left_out(spark):
    sides = [["1.5", "2"], ["NaN", "1"], ["Infinity", "1"], ["-1", "1"], ["x", "1"], ["3", "-Infinity"], ["3", "NaN"], ["3"],
             [" 4 ", "-0.5"], [None, "1"]]
    events = spark.createDataFrame([(sides, None)], "bids array<array<string>>, asks array<array<string>>")
    assert tuple(events.select(*entry_arrays(events)).first()) == ([1.5, 4.0], [200, -50], [], [])
