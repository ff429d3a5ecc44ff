"""Classifier features of events that each hold a whole book, such as matrix samples."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numeric import safe_ratio
from tapewatch.operators.folds import DepthBook
from tapewatch.operators.orderbook import imbalance
from tapewatch.operators.replay import entry_arrays
from tapewatch.session import ship_package

BOOK_SCHEMA = "file_id string, seq bigint, bids map<double,bigint>, asks map<double,bigint>"


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The levels that each event's entries leave in an empty book."""
    for pdf in batches:
        sides = []
        for entries in zip(pdf["bid_p"], pdf["bid_v"], pdf["ask_p"], pdf["ask_v"]):
            book = DepthBook()
            book.apply(False, *entries)
            sides.append((book.bids.vol, book.asks.vol))
        yield pd.DataFrame({"file_id": pdf["file_id"], "seq": pdf["seq"], "bids": [b for b, _ in sides],
                            "asks": [a for _, a in sides]})


def full_book_features(events: DataFrame) -> DataFrame:
    """Features of every event that leaves a bid and an ask, by (file_id, seq).

    Each event replaces the book before it, so no level outlives its event. Churn
    compares the levels of neighbouring events, which meet by a join on their position:
    no task reads a file from end to end.
    """
    ship_package(events.sparkSession)
    books = events.select("file_id", "seq", *entry_arrays(events)).mapInPandas(_settle, BOOK_SCHEMA)
    before = books.select("file_id", (F.col("seq") + 1).alias("seq"), F.map_keys("bids").alias("_bids"),
                          F.map_keys("asks").alias("_asks"))
    gone = sum(F.coalesce(F.size(F.array_except(old, F.map_keys(new))), F.lit(0))
               for old, new in (("_bids", "bids"), ("_asks", "asks")))
    bid_vol, ask_vol = F.array_max(F.map_values("bids")), F.array_max(F.map_values("asks"))
    return books.join(before, ["file_id", "seq"], "left").where((F.size("bids") > 0) & (F.size("asks") > 0)).select(
        "file_id", "seq", (F.array_min(F.map_keys("asks")) - F.array_max(F.map_keys("bids"))).alias("spread"),
        bid_vol.cast("double").alias("bid_vol"), ask_vol.cast("double").alias("ask_vol"),
        imbalance(bid_vol, ask_vol).alias("imbalance"),
        safe_ratio(F.when(F.col("_bids").isNull(), 0).otherwise(gone), F.size("bids") + F.size("asks")).alias("cancel_rate"))
