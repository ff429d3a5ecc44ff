"""Books at the end of every minute, and numbering of matrix lines."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapewatch.operators import order_history, orderbook
from tapewatch.plans import detection
from tapewatch.tables import SCHEMAS, load


def log(spark, rows):
    full = [(k, s, seq, action, oid, side, price, volume, ts, None) for k, (s, seq, action, oid, side, price, volume, ts) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["order_actions"])


def test_reused_id_and_late_cancel(spark):
    rows = [("S", 1, "ADD", 7, "BID", 10.0, 5, 0), ("S", 2, "ADD", 8, "BID", 10.0, 1, 59_999), ("S", 3, "CANCEL", 7, None, None, None, 60_000),
            ("S", 4, "ADD", 7, "ASK", 11.0, 2, 60_001), ("S", 5, "ADD", 7, "ASK", 12.0, 9, 120_000), ("S", 6, "CANCEL", 7, None, None, None, 180_000),
            ("S", 7, "CANCEL", 8, None, None, None, 180_001), ("T", 1, "MARKET", None, "BID", None, 3, 0)]
    found = {tuple(r) for r in order_history.book_as_of_orders(log(spark, rows)).collect()}
    assert found == {("S", 0, 2, "BID", 10.0, 6, 2), ("S", 60_000, 4, "BID", 10.0, 1, 1), ("S", 60_000, 4, "ASK", 11.0, 2, 1),
                     ("S", 120_000, 5, "BID", 10.0, 1, 1), ("S", 120_000, 5, "ASK", 11.0, 2, 1)}


def test_minutes_match_replaying_the_log(spark, monkeypatch):
    monkeypatch.setattr(order_history, "SPAN", 16)
    draw, rows = np.random.default_rng(1), []
    for seq in range(400):
        oid = int(draw.integers(25)) if draw.random() < 0.95 else None
        ts = int(max(0, seq * 1500 - draw.integers(90_000)))  # client times run behind
        action = "ADD" if draw.random() < 0.6 else "CANCEL"
        rows.append(("S", seq, action, oid, str(draw.choice(["BID", "ASK"])) if action == "ADD" else None,
                     float(draw.integers(1, 6)) if action == "ADD" else None, int(draw.integers(0, 4)) if action == "ADD" else None, ts))
    probes = {}
    for r in rows:
        probes[r[7] // 60_000 * 60_000] = r[1]
    wanted = set()
    for minute, last in probes.items():
        resting, levels = {}, {}
        for _, seq, action, oid, side, price, volume, _ in rows[:last + 1]:
            if action == "CANCEL":
                resting.pop(oid, None) if oid is not None else None
            elif volume > 0:
                resting.setdefault(("none", seq) if oid is None else oid, (side, price, volume))
        for side, price, volume in resting.values():
            v, n = levels.get((side, price), (0, 0))
            levels[side, price] = v + volume, n + 1
        wanted |= {("S", minute, last, *level, *sums) for level, sums in levels.items()}
    assert {tuple(r) for r in order_history.book_as_of_orders(log(spark, rows)).collect()} == wanted


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_last_minute_is_the_current_ladder(spark, data_root, folder):
    if not os.path.exists(os.path.join(data_root, folder)):
        pytest.skip("no such tables")
    actions = load(spark, os.path.join(data_root, folder), "order_actions")
    last = actions.groupBy("symbol").agg(F.max("seq").alias("probe_seq"))
    columns = ["symbol", "side", "price", "volume", "orders"]
    found = order_history.book_as_of_orders(actions).join(last, ["symbol", "probe_seq"]).select(*columns)
    ladder = orderbook.depth_ladder(orderbook.apply_cancels(actions)).select(*columns)
    assert sorted(map(tuple, found.distinct().collect())) == sorted(map(tuple, ladder.collect()))


def test_scores_need_only_the_order_log_and_training_rows(spark, data_root, scratch_dir):
    for name in ("order_actions", "training_rows"):
        load(spark, os.path.join(data_root, "sf0.001"), name).write.parquet(f"{scratch_dir}/{name}.parquet")
    scores = detection.run_score_books(spark, scratch_dir).collect()
    assert scores and all(0 <= r["probability"] <= 1 for r in scores)
    assert detection.run_gate_books(spark, scratch_dir).count() == sum(r["probability"] >= 0.6 for r in scores)


def test_timeline_tells_whether_that_very_order_was_pulled(spark):
    rows = [("S", 1, "ADD", 7, "BID", 100.0, 50, 0), ("S", 2, "ADD", 8, "BID", 99.5, 40, 1), ("S", 3, "ADD", 9, "ASK", 101.0, 10, 2),
            ("S", 4, "CANCEL", 7, None, None, None, 60_000), ("S", 5, "ADD", 7, "BID", 99.0, 90, 120_000),
            ("S", 6, "CANCEL", 8, None, None, None, 180_000), ("S", 7, "CANCEL", 9, None, None, None, 240_000)]
    found = {r["minute_ms"] // 60_000: r for r in order_history.suspicion_timeline(log(spark, rows)).collect()}
    assert [(found[m]["suspect_id"], found[m]["suspect_volume"], found[m]["suspect_pulled"]) for m in range(5)] == [
        (7, 50, True), (8, 40, True), (7, 90, False), (7, 90, False), (7, 90, False)]
    assert [(found[m]["bid_vol"], found[m]["ask_vol"], round(found[m]["cancel_rate"], 3)) for m in (0, 1, 4)] == [
        (50.0, 10.0, 0.0), (40.0, 10.0, 0.333), (90.0, 0.0, 0.75)]
    assert (found[0]["spread"], found[4]["spread"]) == (1.0, 10_000.0)


def test_last_row_of_the_timeline_is_the_current_score(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    columns = ["symbol", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "probability"]
    timeline = detection.run_suspicion_timeline(spark, folder)
    last = timeline.groupBy("symbol").agg(F.max_by(F.struct(*columns[1:]), "probe_seq").alias("x")).select("symbol", "x.*")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, detection.run_score_books(spark, folder).select(*columns).collect()))
