"""Order-log books at the end of every minute, without replaying the log.

An order rests from the seq that added it to the seq that cancelled it. Mapped to
the minutes, its start and end change one price level each; summed up in minute
order, these changes give every level's volume for as long as it stays the same.
The work grows with the log and the answer, not with orders times minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.operators.orderbook import book_features, book_risk, order_lifetimes, side_stats, suspect_orders

MINUTE_MS = 60_000
#: Seqs of a symbol that one window looks through; a busy symbol is spread over as many tasks.
SPAN = 4096


def last_of_minute(actions: DataFrame) -> DataFrame:
    """The largest seq of each symbol's actions per UTC minute, numbered from 1 in seq order."""
    minute = (F.floor(F.col("ts_ms") / MINUTE_MS) * MINUTE_MS).cast("long")
    probes = actions.groupBy("symbol", minute.alias("minute_ms")).agg(F.max("seq").alias("probe_seq"))
    return probes.withColumn("probe", F.row_number().over(Window.partitionBy("symbol").orderBy("probe_seq", "minute_ms")))


def first_probe_from(changes: DataFrame, probes: DataFrame) -> DataFrame:
    """Add ``probe``, the first one at or after each change's seq.

    Probes are looked up among those in the same span of seqs, or else it is the
    first one of a later span.
    """
    span = F.floor(F.col("seq") / SPAN).alias("span")
    marks = probes.select("symbol", F.col("probe_seq").alias("seq"), "probe")
    both = changes.withColumn("probe", F.lit(None).cast("int")).unionByName(marks, allowMissingColumns=True).select("*", span)
    # Read backwards; at equal seqs the probe comes first.
    down = Window.partitionBy("symbol", "span").orderBy(F.desc("seq"), F.asc_nulls_last("probe"))
    here = F.min("probe").over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = Window.partitionBy("symbol").orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    spans = both.groupBy("symbol", "span").agg(F.min("probe").alias("first")).select(
        "symbol", "span", F.min("first").over(later).alias("next"))
    return (both.withColumn("here", here).where("side is not null").join(spans, ["symbol", "span"])
            .withColumn("probe", F.coalesce("here", "next")).drop("here", "next", "span"))


def book_as_of_orders(actions: DataFrame) -> DataFrame:
    """Price levels of each symbol's book at the end of every minute with order actions.

    The book is the one that adds and cancels up to the minute's last seq leave, so
    an order that is cancelled later still shows. Minutes with an empty book have no row.
    """
    probes = last_of_minute(actions)
    orders = order_lifetimes(actions)
    changes = orders.select("symbol", "side", "price", "seq", "volume", F.lit(1).alias("orders")).union(
        orders.where("end is not null").select("symbol", "side", "price", "end", -F.col("volume"), F.lit(-1)))
    level = ["symbol", "side", "price"]
    steps = first_probe_from(changes, probes).groupBy(*level, "probe").agg(
        F.sum("volume").alias("volume"), F.sum("orders").alias("orders"))
    order = Window.partitionBy(*level).orderBy("probe")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = probes.groupBy("symbol").agg(F.max("probe").alias("last"))
    states = steps.select(*level, "probe", F.sum("volume").over(so_far).alias("volume"), F.sum("orders").over(so_far).alias("orders"),
                          (F.lead("probe").over(order) - 1).alias("until")).where("orders > 0")
    held = states.join(ends, "symbol").withColumn("probe", F.explode(F.sequence("probe", F.coalesce("until", "last"))))
    return held.join(probes, ["symbol", "probe"]).select(
        "symbol", "minute_ms", "probe_seq", "side", "price", F.col("volume").cast("long"), F.col("orders").cast("long"))


def counters_as_of(orders: DataFrame, probes: DataFrame) -> DataFrame:
    """Orders added and removed up to each minute's last seq."""
    added = orders.select("symbol", "seq", "side", F.lit(1).alias("n_added"), F.lit(0).alias("n_removed"))
    removed = orders.where("end is not null").select("symbol", "end", "side", F.lit(0), F.lit(1))
    steps = first_probe_from(added.union(removed), probes).groupBy("symbol", "probe").agg(
        F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed"))
    so_far = Window.partitionBy("symbol").orderBy("probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return probes.join(steps, ["symbol", "probe"], "left").select(
        "symbol", "minute_ms", "probe_seq",
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("long").alias(n) for n in ("n_added", "n_removed")])


def bids_as_of(orders: DataFrame, probes: DataFrame) -> DataFrame:
    """Every bid at the end of every minute at which it rests, with the columns of a resting book."""
    bids = first_probe_from(orders.where("side = 'BID'"), probes).withColumnsRenamed({"seq": "start", "end": "seq", "probe": "from"})
    ended = first_probe_from(bids.where("seq is not null"), probes).withColumn("until", F.col("probe") - 1)
    last = probes.groupBy("symbol").agg(F.max("probe").alias("until"))
    held = ended.select(*bids.columns, "until").unionByName(bids.where("seq is null").join(last, "symbol"))
    return (held.where(F.col("from") <= F.col("until")).withColumn("probe", F.explode(F.sequence("from", "until")))
            .join(probes, ["symbol", "probe"])
            .select("symbol", "minute_ms", "order_id", "side", "price", "volume", F.col("start").alias("seq"), "account"))


def suspicion_timeline(actions: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Features, risk and suspect of each symbol's book at the end of every minute with order actions.

    ``suspect_pulled`` tells whether the suspect was cancelled later on, null
    without a suspect. Minutes with an empty book are included. A bid costs a row
    for each minute at which it rests.
    """
    probes, orders = last_of_minute(actions), order_lifetimes(actions)
    one_book = F.struct("symbol", "minute_ms").alias("symbol")  # the operators on current books take one book a key

    def keyed(frame: DataFrame) -> DataFrame:
        return frame.select(one_book, *[c for c in frame.columns if c not in ("symbol", "minute_ms")])

    signed = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    ladder = keyed(book_as_of_orders(actions)).withColumn(
        "level", F.dense_rank().over(Window.partitionBy("symbol", "side").orderBy(signed)))
    counters = keyed(counters_as_of(orders, probes))
    stats = side_stats(ladder, counters.select("symbol"))
    suspects = suspect_orders(keyed(bids_as_of(orders, probes)), p).select(
        "symbol", "suspect_id", F.col("volume").alias("suspect_volume"), "suspect_seq", "suspect_account")
    books = (book_features(stats, counters, p).join(book_risk(stats, counters, p).select("symbol", "risk_score"), "symbol")
             .join(counters.select("symbol", "probe_seq"), "symbol").join(suspects, "symbol", "left")
             .select("symbol.*", *["probe_seq", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "risk_score"],
                     "suspect_id", "suspect_volume", "suspect_seq", "suspect_account"))
    fate = orders.dropDuplicates(["symbol", "seq"]).select(
        "symbol", F.col("seq").alias("suspect_seq"), F.col("end").isNotNull().alias("suspect_pulled"))
    return books.join(fate, ["symbol", "suspect_seq"], "left").drop("suspect_seq")
