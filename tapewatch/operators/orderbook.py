"""Order books rebuilt from an order log, and the queries on them.

The resting book of :func:`apply_cancels` needs no ordered fold: without
matching, whether an order id rests depends only on the actions of that
(symbol, order_id), so the log is shuffled on that fine-grained key and a
hot symbol spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.functions.numeric import safe_ratio, snap_price

SIDES = ("BID", "ASK")


def is_valid_limit() -> Column:
    finite = ~F.isnan("price") & (F.abs("price") != F.lit(float("inf")))
    return (
        (F.col("action") == "ADD")
        & (F.coalesce(F.col("volume"), F.lit(0)) > 0)
        & F.coalesce(finite & (F.col("price") > 0), F.lit(False))
        & F.col("side").isin(*SIDES)
    )


def validate_orders(actions: DataFrame) -> DataFrame:
    """Tag every action 'OK' or with the first reject reason that applies."""
    keyed = actions.filter(F.col("order_id").isNotNull())
    first_add = (
        keyed.filter(F.col("action") == "ADD")
        .groupBy("symbol", "order_id")
        .agg(F.min("seq").alias("_first_add"))
    )
    # Rows without an order id (market orders) skip the join, so they never
    # pile up on the null key.
    with_first = keyed.join(first_add, ["symbol", "order_id"], "left").unionByName(
        actions.filter(F.col("order_id").isNull()).withColumn("_first_add", F.lit(None).cast("long"))
    )
    vol_bad = F.col("volume").isNull() | (F.col("volume") <= 0)
    price_bad = (
        F.col("price").isNull() | F.isnan("price") | (F.abs("price") == F.lit(float("inf"))) | (F.col("price") <= 0)
    )
    side_bad = ~F.coalesce(F.col("side").isin(*SIDES), F.lit(False))
    earlier_add = F.coalesce(F.col("_first_add") < F.col("seq"), F.lit(False))
    status = (
        F.when(~F.col("action").isin("ADD", "CANCEL", "MARKET"), "BAD_ACTION")
        .when(F.col("action") == "ADD",
              F.when(vol_bad, "ZERO_VOLUME").when(price_bad, "BAD_PRICE").when(side_bad, "BAD_SIDE")
              .when(earlier_add, "REPEATED_ID").otherwise("OK"))
        .when(F.col("action") == "CANCEL",
              F.when(F.col("order_id").isNull() | ~earlier_add, "UNKNOWN_ID").otherwise("OK"))
        .otherwise(F.when(vol_bad, "ZERO_VOLUME").when(side_bad, "BAD_SIDE").otherwise("OK"))
    )
    return with_first.select(
        "action_id", "symbol", "seq", "action", "order_id",
        status.alias("status"), (status != "OK").alias("is_reject"),
    )


def _order_lifecycle(actions: DataFrame) -> DataFrame:
    """Per (symbol, order_id) event flags of the add/cancel state machine.

    Only valid ADDs and CANCELs change state: a valid ADD rests unless the id
    already rests (then it is rejected), a CANCEL removes a resting id. So
    the state after an event is fixed by the kind of the event, and the state
    before it by the kind of the previous relevant event.
    """
    relevant = actions.filter(
        F.col("order_id").isNotNull() & (is_valid_limit() | (F.col("action") == "CANCEL"))
    ).select(
        "symbol", "order_id", "seq", "action", "side", "price", "volume", "account",
    )
    w = Window.partitionBy("symbol", "order_id").orderBy("seq")
    prev = F.lag("action").over(w)
    return relevant.select(
        "*",
        ((F.col("action") == "ADD") & (prev.isNull() | (prev == "CANCEL"))).alias("started"),
        ((F.col("action") == "CANCEL") & (prev == "ADD")).alias("removed"),
    )


def resting_book_and_counters(actions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(resting book, per-symbol counters) after adds and cancels, no matching.

    The book has one row per resting order; the counters one row per symbol
    of the log with ``n_added`` (ADDs that started resting) and ``n_removed``
    (cancels that removed an order).
    """
    life = _order_lifecycle(actions)
    order_struct = F.struct("seq", "side", "price", "volume", "account")
    per_id = life.groupBy("symbol", "order_id").agg(
        F.max_by("action", "seq").alias("last_action"),
        F.max_by(order_struct, F.when(F.col("started"), F.col("seq"))).alias("o"),
        F.count_if("started").alias("n_added"),
        F.count_if("removed").alias("n_removed"),
    )
    keyed_book = per_id.filter(F.col("last_action") == "ADD").select(
        "symbol", "order_id", "o.side", snap_price("o.price").alias("price"),
        "o.volume", "o.seq", "o.account",
    )
    # ADDs without an order id can never be matched by a cancel or repeat.
    anonymous = actions.filter(F.col("order_id").isNull() & is_valid_limit()).select(
        "symbol", "order_id", "side", snap_price("price").alias("price"), "volume", "seq", "account"
    )
    book = keyed_book.unionByName(anonymous)
    symbols = actions.select("symbol").distinct()
    counts = per_id.groupBy("symbol").agg(
        F.sum("n_added").alias("n_added"), F.sum("n_removed").alias("n_removed")
    )
    n_anon = anonymous.groupBy("symbol").agg(F.count(F.lit(1)).alias("_anon"))
    counters = (
        symbols.join(counts, "symbol", "left").join(n_anon, "symbol", "left")
        .select(
            "symbol",
            (F.coalesce("n_added", F.lit(0)) + F.coalesce("_anon", F.lit(0))).cast("long").alias("n_added"),
            F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        )
    )
    return book, counters


def apply_cancels(actions: DataFrame) -> DataFrame:
    """The resting book after applying ADDs and CANCELs by order id."""
    return resting_book_and_counters(actions)[0]


def order_lifetimes(actions: DataFrame) -> DataFrame:
    """Every order that ever rested, with the seq that put it there and the seq of the cancel that removed it.

    An id that is used again after a cancel gives an order of its own; ``end`` is
    null while the order still rests.
    """
    life = _order_lifecycle(actions)
    # Read backwards, the last cancel seen is the first one after an order.
    later = Window.partitionBy("symbol", "order_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    ended = life.withColumn("end", F.min(F.when(F.col("action") == "CANCEL", F.col("seq"))).over(later)).where("started")
    anonymous = actions.filter(F.col("order_id").isNull() & is_valid_limit()).withColumn("end", F.lit(None).cast("long"))
    columns = ["symbol", "order_id", "seq", "end", "side", snap_price("price").alias("price"), "volume", "account"]
    return ended.select(*columns).unionByName(anonymous.select(*columns))


def depth_ladder(book: DataFrame) -> DataFrame:
    """Volume and order count per (symbol, side, price), with level 1 = best."""
    levels = book.groupBy("symbol", "side", "price").agg(
        F.sum("volume").cast("long").alias("volume"), F.count(F.lit(1)).alias("orders")
    )
    signed = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("symbol", "side").orderBy(signed)
    return levels.select(
        "symbol", "side", "price", "volume", "orders", F.dense_rank().over(w).cast("int").alias("level")
    )


def order_queue(book: DataFrame) -> DataFrame:
    """Resting orders in priority order: bids high to low, then asks low to high."""
    side_rank = F.when(F.col("side") == "BID", 0).otherwise(1)
    signed = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    w = Window.partitionBy("symbol").orderBy(side_rank, signed, "seq", "order_id")
    return book.select(
        "symbol", F.row_number().over(w).cast("long").alias("queue_pos"),
        "order_id", "side", "price", "volume",
    )


def _symbols_of(actions: DataFrame) -> DataFrame:
    return actions.select("symbol").distinct()


def top_of_book(book: DataFrame, symbols: DataFrame) -> DataFrame:
    """Best bid, best ask, spread and empty / one-sided / crossed flags per symbol."""
    tops = book.groupBy("symbol").agg(
        F.max(F.when(F.col("side") == "BID", F.col("price"))).alias("best_bid"),
        F.min(F.when(F.col("side") == "ASK", F.col("price"))).alias("best_ask"),
    )
    t = symbols.join(tops, "symbol", "left")
    has_bid, has_ask = F.col("best_bid").isNotNull(), F.col("best_ask").isNotNull()
    return t.select(
        "symbol", "best_bid", "best_ask",
        (F.col("best_ask") - F.col("best_bid")).alias("spread"),
        (~has_bid & ~has_ask).alias("is_empty"),
        (has_bid != has_ask).alias("is_one_sided"),
        F.coalesce(has_bid & has_ask & (F.col("best_bid") >= F.col("best_ask")), F.lit(False)).alias("is_crossed"),
    )


def volume_at_price(actions: DataFrame, book: DataFrame) -> DataFrame:
    """Volume resting at the side and snapped price of every submitted ADD."""
    probes = actions.filter(
        (F.col("action") == "ADD") & F.col("side").isNotNull() & F.col("price").isNotNull()
    ).select("action_id", "symbol", "side", snap_price("price").alias("price"))
    levels = book.groupBy("symbol", "side", "price").agg(F.sum("volume").alias("_v"))
    return probes.join(levels, ["symbol", "side", "price"], "left").select(
        "action_id", "symbol", "side", "price", F.coalesce("_v", F.lit(0)).cast("long").alias("volume")
    )


def sweep_book(actions: DataFrame, book: DataFrame) -> DataFrame:
    """What each market order would fill, taken alone against the final book.

    Each side of a book is laid out as a queue of cumulative volume. A
    request of size V ends inside the order whose interval ``[before, after)``
    holds V, so one sorted pass per (symbol, side) finds that order for
    every request: requests and orders are merged by position and the last
    order at or before each request is carried forward. No request is ever
    paired with more than one order.
    """
    signed = F.when(F.col("side") == "BID", -F.col("price")).otherwise(F.col("price"))
    wq = Window.partitionBy("symbol", "side").orderBy(signed, "seq", "order_id")
    run = wq.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queue = book.select(
        "symbol", "side", "price", "volume",
        F.sum("volume").over(run).alias("cum_after"),
        F.sum(F.col("price") * F.col("volume")).over(run).alias("cum_pv_after"),
        F.row_number().over(wq).alias("qpos"),
        F.dense_rank().over(wq.orderBy(signed)).alias("lvl"),
    ).select(
        "*",
        (F.col("cum_after") - F.col("volume")).alias("cum_before"),
        (F.col("cum_pv_after") - F.col("price") * F.col("volume")).alias("cum_pv_before"),
    )
    requests = actions.filter(
        (F.col("action") == "MARKET") & (F.coalesce("volume", F.lit(0)) > 0) & F.col("side").isin(*SIDES)
    ).select(
        "action_id", "symbol", F.col("side").alias("req_side"), "volume",
        F.when(F.col("side") == "BID", "ASK").otherwise("BID").alias("side"),
    )
    # Merge: an order sorts at its cum_before; a request at its volume, after
    # any order starting strictly below it and before one starting at it.
    order_rows = queue.select(
        "symbol", "side", F.col("cum_before").alias("_pos"), F.lit(0).alias("_tie"),
        F.struct("price", "volume", "cum_before", "cum_after", "cum_pv_before", "qpos", "lvl").alias("o"),
        F.lit(None).cast("long").alias("action_id"), F.lit(None).cast("string").alias("req_side"),
        F.lit(None).cast("long").alias("volume"),
    )
    req_rows = requests.select(
        "symbol", "side", F.col("volume").alias("_pos"), F.lit(-1).alias("_tie"),
        F.lit(None).cast(order_rows.schema["o"].dataType).alias("o"),
        "action_id", "req_side", "volume",
    )
    merged = order_rows.unionByName(req_rows)
    wm = Window.partitionBy("symbol", "side").orderBy("_pos", "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    hit = merged.select(
        "*", F.last("o", ignorenulls=True).over(wm).alias("k")
    ).filter(F.col("action_id").isNotNull())
    V = F.col("volume")
    k = F.col("k")
    filled = F.when(k.isNull(), F.lit(0)).otherwise(F.least(V, k["cum_after"]))
    full_k = F.when(k.isNotNull() & (k["cum_after"] <= V), 1).otherwise(0)
    pv = k["cum_pv_before"] + k["price"] * (filled - k["cum_before"])
    return hit.select(
        "action_id", "symbol", F.col("req_side").alias("side"), "volume",
        filled.cast("long").alias("filled"),
        (V - filled).cast("long").alias("unfilled"),
        F.coalesce(k["qpos"] - 1 + full_k, F.lit(0)).cast("long").alias("orders_filled"),
        F.coalesce(k["lvl"], F.lit(0)).cast("long").alias("levels_touched"),
        F.when(filled > 0, pv / filled).alias("vwap"),
        F.when(filled > 0, k["price"]).alias("last_price"),
    )


def side_stats(ladder: DataFrame, symbols: DataFrame, depth: int = 5) -> DataFrame:
    """Per symbol: best prices, largest level and top-``depth`` volume per side."""
    is_bid = F.col("side") == "BID"
    is_ask = F.col("side") == "ASK"
    top = F.col("level") <= depth
    agg = ladder.groupBy("symbol").agg(
        F.max(F.when(is_bid, F.col("price"))).alias("best_bid"),
        F.min(F.when(is_ask, F.col("price"))).alias("best_ask"),
        F.max(F.when(is_bid, F.col("volume"))).alias("bid_max"),
        F.max(F.when(is_ask, F.col("volume"))).alias("ask_max"),
        F.sum(F.when(is_bid & top, F.col("volume"))).alias("b5"),
        F.sum(F.when(is_ask & top, F.col("volume"))).alias("a5"),
    )
    return symbols.join(agg, "symbol", "left").select(
        "symbol", "best_bid", "best_ask",
        F.coalesce("bid_max", F.lit(0)).cast("long").alias("bid_max"),
        F.coalesce("ask_max", F.lit(0)).cast("long").alias("ask_max"),
        F.coalesce("b5", F.lit(0)).cast("long").alias("b5"),
        F.coalesce("a5", F.lit(0)).cast("long").alias("a5"),
    )


def imbalance(b: Column, a: Column) -> Column:
    """abs(b - a) / (b + a), 0 when both are 0."""
    return F.when((b + a) == 0, F.lit(0.0)).otherwise(F.abs(b - a).cast("double") / (b + a).cast("double"))


def book_features(stats: DataFrame, counters: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The five classifier features of every book."""
    t = stats.join(counters, "symbol", "left")
    two_sided = F.col("best_bid").isNotNull() & F.col("best_ask").isNotNull()
    return t.select(
        "symbol",
        F.when(two_sided, F.col("best_ask") - F.col("best_bid")).otherwise(F.lit(p.missing_spread)).alias("spread"),
        F.col("bid_max").cast("double").alias("bid_vol"),
        F.col("ask_max").cast("double").alias("ask_vol"),
        imbalance(F.col("bid_max"), F.col("ask_max")).alias("imbalance"),
        safe_ratio(F.coalesce("n_removed", F.lit(0)), F.coalesce("n_added", F.lit(0))).alias("cancel_rate"),
    )


def depth_imbalance(stats: DataFrame) -> DataFrame:
    """Imbalance of the summed five best levels of each side."""
    return stats.select("symbol", "b5", "a5", imbalance(F.col("b5"), F.col("a5")).alias("imbalance"))


def risk_state(best_bid: Column, best_ask: Column) -> Column:
    has_bid, has_ask = best_bid.isNotNull(), best_ask.isNotNull()
    return (
        F.when(~has_bid & ~has_ask, "EMPTY")
        .when(~has_bid | ~has_ask, "ONE_SIDED")
        .when(best_bid >= best_ask, "CROSSED")
        .otherwise("NORMAL")
    )


def risk_score(best_bid: Column, best_ask: Column, b5: Column, a5: Column,
               n_removed: Column, n_added: Column, p: Params = DEFAULT) -> Column:
    """The book risk score: fixed scores for empty, one-sided and crossed books,
    otherwise weighted spread, top-five imbalance and cancel rate."""
    state = risk_state(best_bid, best_ask)
    normal = (
        F.lit(p.spread_weight) * (best_ask - best_bid)
        + F.lit(p.imbalance_weight) * imbalance(b5, a5)
        + F.lit(p.cancel_weight) * safe_ratio(n_removed, n_added)
    )
    return (
        F.when(state == "EMPTY", F.lit(0.0))
        .when(state == "ONE_SIDED", F.lit(p.one_sided_score))
        .when(state == "CROSSED", F.lit(p.crossed_score))
        .otherwise(normal)
    )


def book_risk(stats: DataFrame, counters: DataFrame, p: Params = DEFAULT) -> DataFrame:
    t = stats.join(counters, "symbol", "left").fillna(0, ["n_added", "n_removed"])
    bb, ba = F.col("best_bid"), F.col("best_ask")
    return t.select(
        "symbol", risk_state(bb, ba).alias("state"),
        risk_score(bb, ba, F.col("b5"), F.col("a5"), F.col("n_removed"), F.col("n_added"), p).alias("risk_score"),
    )


def quiet_books(tops: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Books missing a side, or with a spread of at least the quiet limit."""
    missing = F.col("best_bid").isNull() | F.col("best_ask").isNull()
    return tops.select("symbol", "spread", (missing | (F.col("spread") >= p.quiet_spread)).alias("quiet"))


def suspect_orders(book: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """The largest resting bid within the band below the best bid.

    Ties go to the higher price, then the earlier seq. Two keyed aggregates
    (best bid, then the arg-max) keep a hot symbol map-side combined.
    """
    bids = book.filter(F.col("side") == "BID")
    best = bids.groupBy("symbol").agg(F.max("price").alias("_best"))
    cands = bids.join(best, "symbol").filter(F.col("price") >= F.lit(1.0 - p.suspect_band) * F.col("_best"))
    pick = cands.groupBy("symbol").agg(
        F.max_by(
            F.struct("order_id", "price", "volume", "seq", "account"),
            F.struct("volume", "price", (-F.col("seq")).alias("s"), (-F.col("order_id")).alias("o")),
        ).alias("x")
    )
    return pick.select("symbol", F.col("x.order_id").alias("suspect_id"), "x.price", "x.volume",
                       F.col("x.seq").alias("suspect_seq"), F.col("x.account").alias("suspect_account"))


def book_snapshots(book: DataFrame, counters: DataFrame, symbols: DataFrame,
                   p: Params = DEFAULT) -> DataFrame:
    """One summary row per book with its orders nested in queue order."""
    ladder = depth_ladder(book)
    stats = side_stats(ladder, symbols)
    risk = book_risk(stats, counters, p)
    sus = suspect_orders(book, p)
    q = order_queue(book)
    nested = q.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("queue_pos", "order_id", "side", "price", "volume"))).alias("_o"),
        F.count(F.lit(1)).alias("order_count"),
    )
    t = (
        stats.join(counters, "symbol", "left").join(risk, "symbol", "left")
        .join(sus.select("symbol", "suspect_id"), "symbol", "left").join(nested, "symbol", "left")
    )
    orders_type = "array<struct<order_id:bigint,side:string,price:double,volume:bigint>>"
    return t.select(
        "symbol", "best_bid", "best_ask", (F.col("best_ask") - F.col("best_bid")).alias("spread"),
        safe_ratio(F.coalesce("n_removed", F.lit(0)), F.coalesce("n_added", F.lit(0))).alias("cancel_rate"),
        "risk_score",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        "suspect_id",
        F.lit(p.market_volume).cast("long").alias("market_volume"),
        F.coalesce(
            F.transform("_o", lambda x: F.struct(x["order_id"], x["side"], x["price"], x["volume"])),
            F.array(),
        ).cast(orders_type).alias("orders"),
    )
