"""The order log's trades, trades at quotes, bid walls and feature drift."""

import os
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tapewatch.operators.drift import feature_drift
from tapewatch.operators.quotes import trades_at_quotes
from tapewatch.operators.replay import OrderReplay, wall_history
from tapewatch.plans import filter, runs

ACTIONS = ("action_id long, symbol string, seq long, action string, order_id long, side string, price double, "
           "volume long, account string")


def test_trades_name_both_orders_and_accounts(spark):
    # The accounts are made up for the test.
    log = spark.createDataFrame([
        (1, "S", 1, "ADD", 11, "BID", 10.0, 5, "a"), (2, "S", 2, "ADD", None, "BID", 10.0, 4, None),
        (3, "S", 3, "ADD", 13, "ASK", 9.5, 7, "a"), (4, "S", 4, "MARKET", 99, "ASK", None, 50, "b"),
        (5, "S", 5, "ADD", 15, "ASK", 12.0, 3, "c"), (6, "S", 6, "ADD", 16, "BID", 12.5, 1, "d"),
        (7, "T", 7, "MARKET", None, "BID", None, 1, "d")], ACTIONS)
    assert sorted(map(tuple, OrderReplay(log).trades.collect())) == [
        (3, 1, "S", 3, 10.0, 5, "a", "a", 11, 13), (3, 2, "S", 3, 10.0, 2, None, "a", None, 13),
        (4, 2, "S", 4, 10.0, 2, None, "b", None, None), (6, 5, "S", 6, 12.0, 1, "d", "c", 16, 15)]
    assert OrderReplay(log.limit(0)).trades.count() == 0


def test_trades_add_up_to_the_orders_fills(spark, data_root):
    for folder in (os.path.join(data_root, name) for name in ("sf0.01", "odd")):
        tape = runs.run_trade_tape(spark, folder).cache()
        adds = runs.run_replay_orders(spark, folder)
        for side, filled in (("maker_id", "filled_resting"), ("taker_id", "taken_on_entry")):
            traded = tape.groupBy(F.col(side).alias("action_id")).agg(F.sum("volume").alias("traded"))
            both = adds.join(traded, "action_id", "left")
            assert both.where(F.coalesce("traded", F.lit(0)) != F.col(filled)).count() == 0
        assert tape.count() == tape.select("taker_id", "maker_id").distinct().count() > 0


def test_walls_of_a_small_feed(spark):
    def event(seq, snapshot, bids, asks=()):
        return "S", seq, snapshot, [[str(p), str(v)] for p, v in bids], [[str(p), str(v)] for p, v in asks]

    events = spark.createDataFrame([
        event(1, False, [(100, 5), (99.5, 9), (90, 50)], [(101, 1)]),  # 90 is too far from the best bid
        event(2, False, [(99.5, 12)], [(101, 0), (102, 1)]),
        event(3, False, [(99.5, 0)]),                                   # the wall is pulled; 100 is next
        event(4, False, [(100.5, 5)]),                                  # as large and higher
        event(5, False, [], [(100.5, 6)]),                              # a sale takes it
        event(6, True, [(100, 5)]),
        event(7, False, [(100, 0)])],
        "symbol string, seq long, is_snapshot boolean, bids array<array<string>>, asks array<array<string>>")
    assert sorted(map(tuple, wall_history(events).collect())) == [
        ("S", 1, 2, 99.5, 2, 1200, 101.0, 102.0, "PULLED"), ("S", 3, 3, 100.0, 1, 500, 102.0, 102.0, "OUTRANKED"),
        ("S", 4, 4, 100.5, 1, 500, 102.0, 102.0, "TRADED"), ("S", 5, 5, 100.0, 1, 500, 100.5, 100.5, "RESET"),
        ("S", 6, 6, 100.0, 1, 500, None, None, "PULLED")]


def test_quote_of_the_largest_seq_up_to_the_trade(spark):
    minute = 60_000_000
    quotes = spark.createDataFrame([("S", 5, 100, 10.0, 11.0), ("S", 4, 200, 1.0, 2.0), ("S", 6, 3 * minute, 10.0, None)],
                                   "symbol string, seq long, at long, best_bid double, best_ask double")
    times = [50, 100, 300, 2 * minute, 3 * minute, 9 * minute]
    trades = spark.createDataFrame(
        [(k, "S", "a", "b" if k % 2 else "c", 11.000000004 if k < 3 else 12.0, 1, datetime.fromtimestamp(t / 1e6, timezone.utc))
         for k, t in enumerate(times)] + [(9, "T", "a", "b", 1.0, 1, datetime.fromtimestamp(0, timezone.utc))],
        "trade_id long, symbol string, buyer string, seller string, price double, volume long, trade_time timestamp")
    rings = spark.createDataFrame([("S", "a", ["a", "b"])], "symbol string, ring_id string, members array<string>")
    found = {r["trade_id"]: (r["ring_id"], r["quote_seq"], r["outside"]) for r in trades_at_quotes(trades, quotes, rings).collect()}
    assert found == {0: (None, None, None), 1: ("a", 5, False), 2: (None, 5, False), 3: ("a", 5, True), 4: (None, 6, None),
                     5: ("a", 6, None), 9: (None, None, None)}


def test_drift_against_comparing_all_shares(spark):
    draw = random.Random(5)
    live = [(s, float(draw.randrange(lo, 12)), draw.random()) for s, lo in (("S", 0), ("T", 9)) for _ in range(60)]
    trained = [(float(draw.randrange(2, 10)), draw.random() / 2) for _ in range(45)]
    found = {(r["symbol"], r["feature"]): r for r in feature_drift(
        spark.createDataFrame(live, "symbol string, x double, y double"), spark.createDataFrame(trained, "x double, y double"),
        ["x", "y"]).collect()}
    assert len(found) == 4
    for (symbol, feature), row in found.items():
        k = ("x", "y").index(feature)
        a, b = [r[k + 1] for r in live if r[0] == symbol], [r[k] for r in trained]
        gap = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
        assert abs(row["distance"] - gap) < 1e-12 and (row["live_rows"], row["train_rows"]) == (60, 45)
        assert abs(row["outside"] - sum(not min(b) <= v <= max(b) for v in a) / len(a)) < 1e-12
    empty = feature_drift(spark.createDataFrame(live, "symbol string, x double, y double"),
                          spark.createDataFrame([], "x double, y double"), ["x"]).collect()
    assert [(r["train_rows"], r["distance"], r["outside"]) for r in empty] == [(0, None, None)] * 2


def test_drift_of_live_books(spark, data_root):
    rows = filter.run_filter_drift(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and len({(r["symbol"], r["feature"]) for r in rows}) == len(rows)
    assert all(0 <= r["distance"] <= 1 and 0 <= r["outside"] <= 2 * r["distance"] + 1e-9 for r in rows)
