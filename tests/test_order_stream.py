"""Resting orders kept as streaming state equal the books built from the whole log."""

import os

from pyspark.sql import functions as F

from tapewatch.operators import orderbook as ob
from tapewatch.streaming.order_books import run_order_book_stream
from tapewatch.tables import SCHEMAS, load


def batch_books(actions):
    book, counters = ob.resting_book_and_counters(actions)
    symbols = actions.select("symbol").distinct()
    features = ob.book_features(ob.side_stats(ob.depth_ladder(book), symbols), counters)
    return (actions.groupBy("symbol").agg(F.max("seq").alias("last_seq"), F.count("*").alias("actions"))
            .join(book.groupBy("symbol").agg(F.count("*").alias("resting_orders")), "symbol", "left").fillna(0, ["resting_orders"])
            .join(ob.top_of_book(book, symbols).select("symbol", "best_bid", "best_ask"), "symbol").join(features, "symbol"))


def test_shuffled_log_gives_the_same_books_across_a_restart(spark, data_root, scratch_dir):
    actions = load(spark, os.path.join(data_root, "odd"), "order_actions")
    source = f"{scratch_dir}/log"
    parts = [actions.where(F.pmod(F.hash("action_id"), F.lit(3)) == k) for k in range(3)]
    for part in (parts[2], parts[0]):
        part.coalesce(1).write.mode("append").parquet(source)
    run_order_book_stream(spark, source, scratch_dir)
    parts[1].coalesce(1).write.mode("append").parquet(source)
    found = run_order_book_stream(spark, source, scratch_dir)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, batch_books(actions).collect()), key=str)
    assert spark.read.parquet(f"{scratch_dir}/order_books").select("micro_batch").distinct().count() == 2


def test_late_cancel_frees_a_reused_id(spark, scratch_dir):
    rows = [[(1, "S", 4, "ADD", 7, "BID", 9.0, 5, 0, None), (2, "S", 1, "ADD", 7, "BID", 10.0, 2, 0, None),
             (3, "S", 5, "ADD", None, "ASK", 11.0, 4, 0, None), (4, "T", 1, "MARKET", None, "BID", None, 3, 0, None)],
            [(5, "S", 2, "CANCEL", 7, None, None, None, 0, None), (6, "S", 3, "CANCEL", None, None, None, None, 0, None)]]
    columns = ("symbol", "actions", "resting_orders", "best_bid", "best_ask", "bid_vol", "cancel_rate")
    seen = []
    for part in rows:
        spark.createDataFrame(part, SCHEMAS["order_actions"]).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/log")
        books = run_order_book_stream(spark, f"{scratch_dir}/log", scratch_dir)
        seen.append(sorted(map(tuple, books.select(*columns).collect())))
    empty = ("T", 1, 0, None, None, 0.0, 0.0)
    assert seen == [[("S", 3, 2, 10.0, 11.0, 2.0, 0.0), empty], [("S", 5, 2, 9.0, 11.0, 5.0, 1 / 3), empty]]
