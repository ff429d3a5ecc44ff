"""Newest depth books of a live feed, kept in tables between micro-batches.

A snapshot replaces a book, so only the events since a symbol's last one are carried
over and replayed. Spark drops the others before Python sees them, and one task
replays many symbols in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.operators.folds import DepthBook, sorted_fold
from tapewatch.operators.replay import entry_arrays
from tapewatch.streaming.books import OUT_SCHEMA, book_fields
from tapewatch.streaming.capture import depth_event_stream

SIDES = ["bid_p", "bid_v", "ask_p", "ask_v"]
EVENT_SCHEMA = ("symbol string, seq bigint, msg_id bigint, is_snapshot boolean, "
                "bid_p array<double>, bid_v array<bigint>, ask_p array<double>, ask_v array<bigint>, is_new boolean")
#: A book with all its levels, and whether an event of this micro-batch changed it.
BOOK_SCHEMA = f"{OUT_SCHEMA}, bid_p array<double>, bid_v array<bigint>, ask_p array<double>, ask_v array<bigint>, is_new boolean"
#: Books that one frame of results holds.
FRAME = 1000


def book_events(spark: SparkSession, feed_source: str, files_per_trigger: int | None = 1) -> DataFrame:
    """The feed's depth events as a stream of rows with typed levels."""
    events = depth_event_stream(spark, feed_source, files_per_trigger)
    return events.select("symbol", "seq", "msg_id", "is_snapshot", *entry_arrays(events), F.lit(True).alias("is_new"))


def since_snapshot(events: DataFrame) -> DataFrame:
    """Each symbol's last snapshot and the events after it; of events with one seq the smallest msg_id counts."""
    newest_first = Window.partitionBy("symbol").orderBy(F.col("seq").desc(), "msg_id")
    once = events.withColumn("_above", F.lag("seq").over(newest_first)).where("_above is null or _above <> seq")
    later = F.count_if("is_snapshot").over(newest_first.rowsBetween(Window.unboundedPreceding, -1))
    return once.withColumn("_later", later).where("_later = 0").drop("_above", "_later")


def state_folders(out: str, batch_id: int) -> tuple[str, str | None]:
    """Where a micro-batch leaves its state, and where the one before did.

    Two folders take turns, so a repeated batch still finds the state that it started from.
    """
    return f"{out}/_state/{batch_id % 2}", f"{out}/_state/{(batch_id - 1) % 2}" if batch_id else None


def replay_books(frames: Iterator[pd.DataFrame], largest_sale: int | None, churn_of_batch: bool) -> Iterator[pd.DataFrame]:
    """The book after each symbol's last event; rows are sorted by symbol and seq."""
    rows = (row for pdf in frames for row in zip(*[pdf[c].tolist() for c in ("symbol", "seq", "is_new", "is_snapshot", *SIDES)]))
    found = []
    for symbol, events in groupby(rows, key=lambda row: row[0]):
        book, before, n, changed = DepthBook(), None, 0, False
        for _, seq, is_new, snapshot, *sides in events:
            if is_new and not changed:
                before, changed = (set(book.bids.vol), set(book.asks.vol)), True
            _, gone = book.apply(snapshot, *sides)
            n += 1
        if churn_of_batch:
            gone = len(before[0] - book.bids.vol.keys()) + len(before[1] - book.asks.vol.keys()) if changed else 0
        levels = [list(part) for side in (book.bids, book.asks) for part in (side.vol.keys(), side.vol.values())]
        found.append(book_fields(seq, book.bids, book.asks, n, 0, gone, largest_sale)
                     | {"symbol": symbol, "is_new": changed} | dict(zip(SIDES, levels)))
        if len(found) == FRAME:
            yield pd.DataFrame(found, dtype=object)
            found = []
    if found:
        yield pd.DataFrame(found, dtype=object)


def newest_books(events: DataFrame, largest_sale: int | None = None, churn_of_batch: bool = False) -> DataFrame:
    """Each symbol's book after its events since the last snapshot.

    ``n_removed`` counts the levels that the last event removed or, with ``churn_of_batch``,
    those that all new events did. ``largest_sale`` is the largest volume that a stress scenario sells.
    """
    fold = partial(replay_books, largest_sale=largest_sale, churn_of_batch=churn_of_batch)
    return sorted_fold(events, ["symbol"], ["seq"], fold, BOOK_SCHEMA)


def follow_events(batch: DataFrame, batch_id: int, out: str, largest_sale: int | None) -> DataFrame:
    """Books of the symbols whose newest events changed; late events are put in their place.

    The events since each symbol's last snapshot are the state.
    """
    spark = batch.sparkSession
    state, last = state_folders(out, batch_id)
    if last:
        batch = batch.unionByName(spark.read.schema(EVENT_SCHEMA).parquet(last).withColumn("is_new", F.lit(False)))
    since_snapshot(batch).write.mode("overwrite").parquet(state)
    kept = spark.read.schema(EVENT_SCHEMA).parquet(state)
    return newest_books(kept.join(kept.where("is_new").select("symbol").distinct(), "symbol", "left_semi"), largest_sale)


def follow_books(batch: DataFrame, batch_id: int, out: str, largest_sale: int | None) -> DataFrame:
    """Books that the micro-batch changed, with its churn; events older than a symbol's book are left out.

    The books are the state, and the next micro-batch takes them as snapshots.
    """
    spark = batch.sparkSession
    state, last = state_folders(out, batch_id)
    if last:
        # Before any message of the same seq, as the book has that event already.
        books = spark.read.schema(BOOK_SCHEMA).parquet(last).select(
            "symbol", F.col("last_seq").alias("seq"), F.lit(-1).cast("long").alias("msg_id"), F.lit(True).alias("is_snapshot"),
            *SIDES, F.lit(False).alias("is_new"))
        batch = batch.unionByName(books)
    newest_books(since_snapshot(batch), largest_sale, churn_of_batch=True).write.mode("overwrite").parquet(state)
    return spark.read.schema(BOOK_SCHEMA).parquet(state).where("is_new")
