"""Resting orders of the order log as streaming state, right in whatever order actions arrive.

Two streams work in a row. The state of the first keeps every order id's few actions
by seq, so that a late one takes effect at its place; it writes how the id's resting
order changed. The second follows these changes and adds them up to price levels and
counters per symbol. A hot symbol's orders thus spread over all tasks, and only its
changes meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tapewatch.config import DEFAULT, Params
from tapewatch.functions.numeric import safe_ratio, snap_price
from tapewatch.operators.orderbook import imbalance, is_valid_limit
from tapewatch.session import ship_package
from tapewatch.streaming.sources import run_stream, table_stream

CHANGES = ("symbol string, last_seq bigint, actions bigint, n_added bigint, n_removed bigint, "
           "side string, price double, volume bigint, orders bigint, micro_batch bigint")
BOOK_STATE = ("last_seq bigint, actions bigint, n_added bigint, n_removed bigint, "
              "sides array<string>, prices array<double>, volumes array<bigint>, orders array<bigint>")
BOOKS = ("symbol string, last_seq bigint, actions bigint, resting_orders bigint, best_bid double, best_ask double, "
         "bid_max bigint, ask_max bigint, n_added bigint, n_removed bigint")


def update_levels(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add changes to a symbol's price levels and counters; yield its book."""
    last, actions, added, removed, levels = -1, 0, 0, 0, {}
    if state.exists:
        last, actions, added, removed, *columns = state.get
        levels = {(side, price): (volume, orders) for side, price, volume, orders in zip(*columns)}
    for pdf in frames:
        last, actions = max(last, int(pdf["last_seq"].max())), actions + int(pdf["actions"].sum())
        added, removed = added + int(pdf["n_added"].sum()), removed + int(pdf["n_removed"].sum())
        for side, price, volume, orders in zip(pdf["side"], pdf["price"], pdf["volume"], pdf["orders"]):
            if orders or volume:
                v, n = levels.get((side, price), (0, 0))
                levels[side, price] = v + int(volume), n + int(orders)
    levels = {level: sums for level, sums in levels.items() if sums[1]}
    state.update((last, actions, added, removed, [s for s, _ in levels], [p for _, p in levels],
                  [v for v, _ in levels.values()], [n for _, n in levels.values()]))
    bids = {price: v for (side, price), (v, _) in levels.items() if side == "BID"}
    asks = {price: v for (side, price), (v, _) in levels.items() if side == "ASK"}
    yield pd.DataFrame([(key[0], last, actions, sum(n for _, n in levels.values()), max(bids, default=None),
                         min(asks, default=None), max(bids.values(), default=0), max(asks.values(), default=0), added,
                         removed)], columns=[c.split()[0] for c in BOOKS.split(", ")])


def _life(actions: Column) -> Column:
    """The resting order of one order id after its actions, and how often one was added and removed."""
    start = F.expr("named_struct('resting', cast(null as struct<side:string,price:double,volume:bigint>), "
                   "'added', 0L, 'removed', 0L)")

    def step(life: Column, action: Column) -> Column:
        cancelled = F.struct(F.lit(None).cast("struct<side:string,price:double,volume:bigint>").alias("resting"),
                             life["added"].alias("added"),
                             (life["removed"] + life["resting"].isNotNull().cast("long")).alias("removed"))
        added = F.struct(action["order"].alias("resting"), (life["added"] + 1).alias("added"), life["removed"].alias("removed"))
        return F.when(action["order"].isNull(), cancelled).when(life["resting"].isNull(), added).otherwise(life)

    return F.aggregate(F.sort_array(actions), start, step)


def order_changes(actions: DataFrame) -> DataFrame:
    """How each micro-batch's actions change the resting orders, as a stream in update mode."""
    cancels = F.col("action") == "CANCEL"
    order = F.struct("side", F.coalesce(snap_price("price"), F.lit(0.0)).alias("price"),
                     F.coalesce("volume", F.lit(0)).cast("long").alias("volume"))
    rows = actions.select("symbol", "order_id", "seq", F.when(~cancels, order).alias("order"),
                          F.coalesce(is_valid_limit() | cancels, F.lit(False)).alias("counts"))
    # Nothing can cancel or repeat an order without an id, so it needs no state.
    rests = F.col("counts") & F.col("order_id").isNull() & F.col("order").isNotNull()
    one = rests.cast("long")
    arrived = rows.select("symbol", F.col("seq").alias("last_seq"), F.lit(1).cast("long").alias("actions"), one.alias("n_added"),
                          F.lit(0).cast("long").alias("n_removed"), F.when(rests, F.col("order")).alias("order"), one.alias("orders"))
    # One micro-batch has one current time, which tells its actions from those known before.
    now = F.current_timestamp()
    orders = rows.where("counts and order_id is not null").withColumn("arrival", now).groupBy("symbol", "order_id").agg(
        F.collect_list(F.struct("seq", "order", "arrival")).alias("known")).withColumn("now", now)
    lives = orders.select("symbol", _life(F.filter("known", lambda a: a["arrival"] < F.col("now"))).alias("before"),
                          _life(F.col("known")).alias("after"))
    before, after = F.col("before"), F.col("after")

    def change(resting: Column, sign: int, n_added: Column, n_removed: Column) -> Column:
        none = F.lit(0).cast("long")
        return F.struct(none.alias("last_seq"), none.alias("actions"), n_added.alias("n_added"), n_removed.alias("n_removed"),
                        resting.alias("order"), F.when(resting.isNull(), none).otherwise(F.lit(sign).cast("long")).alias("orders"))

    turned = lives.select("symbol", F.inline(F.array(
        change(before["resting"], -1, -before["added"], -before["removed"]),
        change(after["resting"], 1, after["added"], after["removed"]))))
    return arrived.unionByName(turned).select(
        "symbol", "last_seq", "actions", "n_added", "n_removed", "order.side", "order.price",
        F.coalesce(F.col("order.volume") * F.col("orders"), F.lit(0)).alias("volume"), "orders")


def order_books(changes: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Each touched symbol's book after a micro-batch of changes, with the features that live scoring needs."""
    ship_package(changes.sparkSession)
    books = changes.groupBy("symbol").applyInPandasWithState(
        update_levels, BOOKS, BOOK_STATE, "append", GroupStateTimeout.NoTimeout)
    return books.select(
        "symbol", "last_seq", "actions", "resting_orders", "best_bid", "best_ask",
        F.coalesce(F.col("best_ask") - F.col("best_bid"), F.lit(p.missing_spread)).alias("spread"),
        F.col("bid_max").cast("double").alias("bid_vol"), F.col("ask_max").cast("double").alias("ask_vol"),
        imbalance(F.col("bid_max"), F.col("ask_max")).alias("imbalance"),
        safe_ratio(F.col("n_removed"), F.col("n_added")).alias("cancel_rate"))


def run_order_book_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Follow the order log until it is drained; returns each symbol's newest book.

    Every micro-batch's touched books lie in ``{out}/order_books``. A further run with
    the same ``out`` continues the same books.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/order_books/micro_batch={batch_id}")

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in ("actions", "n_added", "n_removed", "volume", "orders")]
        batch.groupBy("symbol", "side", "price").agg(F.max("last_seq").alias("last_seq"), *sums).write.mode("overwrite").parquet(
            f"{out}/order_changes/micro_batch={batch_id}")

    changes = order_changes(table_stream(spark, source, "order_actions", files_per_trigger))
    # The second stream starts when all batches of the first are committed, so it never meets one that is repeated later.
    run_stream(changes.writeStream.outputMode("update").foreachBatch(write_changes), f"{out}/_order_changes_checkpoint")
    books = order_books(spark.readStream.schema(CHANGES).parquet(f"{out}/order_changes"))
    run_stream(books.writeStream.outputMode("append").foreachBatch(write), f"{out}/_order_books_checkpoint")
    books = spark.read.parquet(f"{out}/order_books")
    columns = [c for c in books.columns if c not in ("symbol", "micro_batch")]
    return books.groupBy("symbol").agg(F.max_by(F.struct(*columns), "micro_batch").alias("b")).select("symbol", "b.*")
