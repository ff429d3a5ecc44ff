"""Sequential replays: order matching and depth-feed books, event by event."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.functions.levels import typed_entries
from tapewatch.functions.numeric import safe_ratio
from tapewatch.operators import folds


class OrderReplay:
    """Price-time matching of every symbol's order log, computed once.

    ``adds`` has one row per ADD with its fills and final state, ``resting``
    the orders left in each book, ``counters`` one row per symbol, ``trades``
    one row per arriving action and resting order that trade with each other.
    """

    def __init__(self, actions: DataFrame):
        # Ids travel as text: pandas would turn a nullable integer column into floats and round large ids.
        ids = [F.col(c).cast("string").alias(c) for c in ("action_id", "order_id")]
        self.rows = actions.select("symbol", "seq", F.col("action_id").alias("_arrival"), *ids, "action", "side", "price",
                                   "volume", "account")
        self.raw = folds.sorted_fold(self.rows, ["symbol"], ["seq", "_arrival"], folds.match_orders,
                                     folds.ORDER_FOLD_SCHEMA)
        self.symbols = actions.select("symbol").distinct()

    @property
    def adds(self) -> DataFrame:
        return self.raw.filter(F.col("rec") == "ADD").select(
            "action_id", "symbol", "order_id", "accepted", "taken_on_entry", "rested",
            "filled_resting", "cancelled", "remaining")

    @property
    def trades(self) -> DataFrame:
        return folds.sorted_fold(self.rows, ["symbol"], ["seq", "_arrival"], folds.match_trades, folds.TRADE_SCHEMA)

    @property
    def resting(self) -> DataFrame:
        return self.raw.filter(F.col("rec") == "REST").select(
            "symbol", "order_id", "side", "price", "volume", "seq", "account", "action_id")

    @property
    def counters(self) -> DataFrame:
        c = self.raw.filter(F.col("rec") == "SYM").select("symbol", "n_added", "n_removed", "n_cancelled", "n_filled")
        return self.symbols.join(c, "symbol", "left").fillna(0, ["n_added", "n_removed", "n_cancelled", "n_filled"])


def cancellation_rate(counters: DataFrame) -> DataFrame:
    """Removed over added orders per symbol; full fills count as removals."""
    return counters.select(
        "symbol", "n_added", "n_removed", "n_cancelled", "n_filled",
        safe_ratio(F.col("n_removed"), F.col("n_added")).alias("cancel_rate"),
    )


def entry_arrays(events: DataFrame, bids: str = "bids", asks: str = "asks") -> list:
    """The prices and volumes of both sides' entries, as one array column each."""
    tb = typed_entries(F.col(bids))
    ta = typed_entries(F.col(asks))
    return [tb["price"].alias("bid_p"), tb["volume"].alias("bid_v"), ta["price"].alias("ask_p"), ta["volume"].alias("ask_v")]


def depth_segments(events: DataFrame) -> DataFrame:
    """The feed's events as rows of a depth fold, keyed by symbol and the snapshot that they build on.

    A snapshot empties the book, so the history of a symbol splits at its
    snapshots into independent segments; segments are folded in parallel,
    which keeps a hot symbol from landing in a single task.
    """
    w = Window.partitionBy("symbol").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = events.select(
        "symbol", "seq", "is_snapshot", "bids", "asks",
        F.coalesce(F.max(F.when(F.col("is_snapshot"), F.col("seq"))).over(w), F.lit(-1)).cast("long").alias("segment"),
    )
    return seg.select(
        F.col("symbol").alias("key_a"), F.col("segment").alias("key_b"), "seq", "is_snapshot", *entry_arrays(seg)
    )


def replay_depth_raw(events: DataFrame, largest_levels: bool = False) -> DataFrame:
    """Fold output for the feed: one row per event with churn counts, and the largest level of each side if wanted."""
    fold = folds.replay_feed_features if largest_levels else folds.replay_feed_levels
    out = folds.sorted_fold(depth_segments(events), ["key_a", "key_b"], ["seq"], fold, folds.DEPTH_FOLD_SCHEMA)
    return out.withColumnRenamed("key_a", "symbol")


def wall_history(events: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Every large bid wall of the feed: how long it stood, how the best ask moved meanwhile, and how it ended.

    The wall is the largest bid close to the best one; at equal volumes the higher
    price counts. It ends PULLED if its level was deleted, TRADED if sales took it,
    OUTRANKED if another level became larger, RESET by a snapshot, or is still OPEN.
    """
    runs = folds.sorted_fold(depth_segments(events), ["key_a", "key_b"], ["seq"],
                             partial(folds.wall_runs, band=p.suspect_band), folds.WALL_SCHEMA)
    resets = events.where("is_snapshot").groupBy("symbol").agg(F.max("seq").alias("reset"))
    last = F.when(F.col("reset") > F.col("end_seq"), "RESET").otherwise("OPEN")
    return runs.join(resets, "symbol", "left").withColumn("ending", F.coalesce("ending", last)).drop("reset")


def replay_depth(raw: DataFrame) -> DataFrame:
    return raw.select(
        "symbol", "seq", "best_bid", "best_bid_volume", "best_ask", "best_ask_volume",
        "bid_levels", "ask_levels", "bid_total", "ask_total", "n_added", "n_removed",
    )


def level_churn(raw: DataFrame) -> DataFrame:
    """Levels gone, new and persisting between consecutive books of a symbol."""
    persisting = F.col("before_levels") - F.col("n_removed")
    after = F.col("bid_levels") + F.col("ask_levels")
    return raw.select(
        "symbol", "seq",
        F.col("n_removed").cast("int").alias("gone"),
        (after - persisting).cast("int").alias("new"),
        persisting.cast("int").alias("persisting"),
        F.when(after == 0, F.lit(0.0)).otherwise(F.col("n_removed") / after).alias("cancel_rate"),
    )


def two_sided_features(raw: DataFrame, *more: str) -> DataFrame:
    """Classifier features after every event that leaves a bid and an ask, beside ``more`` columns.

    ``raw`` is the output of a depth fold with the largest level of each side.
    """
    bv, av = F.col("bid_max").cast("double"), F.col("ask_max").cast("double")
    return raw.filter((F.col("bid_levels") > 0) & (F.col("ask_levels") > 0)).select(
        *more,
        (F.col("best_ask") - F.col("best_bid")).alias("spread"),
        bv.alias("bid_vol"), av.alias("ask_vol"),
        F.when((bv + av) == 0, F.lit(0.0)).otherwise(F.abs(bv - av) / (bv + av)).alias("imbalance"),
        safe_ratio(F.col("n_removed"), F.col("n_added")).alias("cancel_rate"),
    )


def feature_table(file_events: DataFrame) -> DataFrame:
    """Classifier features after every replay event that leaves a two-sided book.

    Each file replays from an empty book, ignoring snapshot flags; the churn
    of each event is measured against the book before it.
    """
    rows = file_events.select(
        F.lit("").alias("key_a"), F.col("file_id").alias("key_b"), "seq",
        F.lit(False).alias("is_snapshot"), *entry_arrays(file_events),
    )
    out = folds.sorted_fold(rows, ["key_b"], ["seq"], folds.replay_file_levels, folds.DEPTH_FOLD_SCHEMA)
    labels = file_events.select(F.col("file_id").alias("key_b"), "seq", "label")
    features = two_sided_features(out, "key_b", "seq").join(labels, ["key_b", "seq"], "left")
    return features.select(
        F.col("key_b").alias("file_id"), "seq", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate",
        F.coalesce(F.col("label"), F.lit(0)).cast("int").alias("label"),
    )
