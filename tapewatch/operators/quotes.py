"""Trades against the quotes of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.functions.numeric import snap_price
from tapewatch.operators.graph import ring_membership

#: Time that one window looks through; a busy symbol is spread over as many tasks.
SPAN_US = 60_000_000


def event_quotes(events: DataFrame, books: DataFrame) -> DataFrame:
    """Best prices after every depth event, with the event's time in microseconds."""
    times = events.select("symbol", "seq", (F.coalesce("event_ms", "recv_ms") * 1000).alias("at"))
    return books.select("symbol", "seq", "best_bid", "best_ask").join(times, ["symbol", "seq"])


def trades_at_quotes(trades: DataFrame, quotes: DataFrame, rings: DataFrame) -> DataFrame:
    """Every trade with the quote it was made at, whether its price lies outside, and the ring of both its sides.

    The quote is the one of the largest seq among those up to the trade's time.
    Events may arrive out of order, so the newest in time need not be the one.
    """
    own = trades.select("trade_id", "symbol", "buyer", "seller", snap_price("price").alias("price"), "volume",
                        F.unix_micros("trade_time").alias("at"))
    both = own.unionByName(quotes.select("symbol", "at", F.struct("seq", "best_bid", "best_ask").alias("quote")),
                           allowMissingColumns=True).withColumn("span", F.floor(F.col("at") / SPAN_US))
    earlier = Window.partitionBy("symbol").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy("symbol", "span").agg(F.max("quote").alias("newest")).select(
        "symbol", "span", F.max("newest").over(earlier).alias("before"))
    up_to = Window.partitionBy("symbol", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    quoted = (both.withColumn("here", F.max("quote").over(up_to)).where("trade_id is not null")
              .join(spans, ["symbol", "span"]).withColumn("quote", F.greatest("here", "before")))
    members = ring_membership(rings)
    for side in ("buyer", "seller"):
        quoted = quoted.join(members.select("symbol", F.col("account").alias(side), F.col("ring_id").alias(f"ring_of_{side}")),
                             ["symbol", side], "left")
    bid, ask = F.col("quote.best_bid"), F.col("quote.best_ask")
    outside = F.when(bid.isNotNull() & ask.isNotNull(), (F.col("price") < bid) | (F.col("price") > ask))
    return quoted.select(
        "trade_id", "symbol", F.when(F.col("ring_of_buyer") == F.col("ring_of_seller"), F.col("ring_of_buyer")).alias("ring_id"),
        "price", "volume", F.col("quote.seq").alias("quote_seq"), bid.alias("best_bid"), ask.alias("best_ask"),
        outside.alias("outside"))
