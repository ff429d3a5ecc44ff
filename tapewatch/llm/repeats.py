"""Remove passages that an earlier document already holds, found by recompression.

Two rounds name pairs of neighbouring symbols, first of words, then of those
names. Whether two symbols pair up depends on them alone, so equal passages get
equal symbols inside, whatever stands around them. Any 13-word window thus holds a
symbol border fixed by its own words; borders with equal surroundings in two
documents reveal possible repeats, whose windows are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.words import IDENTITY, SPACED, Words, grams, mix, signed, texts, words
from tapewatch.session import ship_package
from tapewatch.tables import table_path

WINDOW = 13
#: A border after two rounds depends on the two words before it and the two after.
BEFORE = 2
#: Words of a border's surroundings, from ``BEFORE`` words before it.
AROUND = 7
ROUNDS = 2


def borders(found: Words) -> np.ndarray:
    """Words that begin a symbol after all rounds of pair naming."""
    names, starts = found.hashes, np.arange(len(found.hashes))
    first = np.zeros(len(starts) + 1, dtype=bool)
    first[found.first] = True
    for _ in range(ROUNDS):
        left = (mix(names) & np.uint64(1)).astype(bool)
        second = np.zeros(len(names), dtype=bool)
        second[1:] = left[:-1] & ~left[1:] & ~first[starts[1:]]
        pair = np.append(second[1:], False)[~second]
        heads = np.flatnonzero(~second)
        named = names[heads]
        named[pair] = mix(named[pair] * np.uint64(0xD1342543DE82EF95) + names[heads[pair] + 1])
        names, starts = named, starts[heads]
    return starts


def anchors(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window within a text: its first word, the border that stands for it, and that border's key."""
    _, whole = grams(found, WINDOW)
    windows = np.flatnonzero(whole)
    if not len(windows):
        return windows, windows, np.zeros(0, dtype=np.uint64)
    around, _ = grams(found, AROUND)
    rank = np.full(len(found.hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    cuts = borders(found)
    cuts = cuts[(cuts >= BEFORE) & (cuts - BEFORE < len(around))]
    rank[cuts] = around[cuts - BEFORE] >> np.uint64(1)
    reach = WINDOW - AROUND + 1
    nearest = np.lib.stride_tricks.sliding_window_view(rank[BEFORE:], reach)[windows].argmin(axis=1)
    border = windows + BEFORE + nearest
    return windows, border, rank[border]


def scan_anchors(docs: DataFrame) -> DataFrame:
    """Keys and places of the borders that stand for the windows of every document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts(batch.column(2)):
                found = words(IDENTITY[data], offsets, SPACED)
                _, border, keys = anchors(found)
                border, chosen = np.unique(border, return_index=True)
                document = np.searchsorted(found.first, border, "right") - 1
                own = pa.array(document + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(signed(keys[chosen])),
                     pa.array((border - found.first[document]).astype(np.int32))],
                    names=["doc_id", "tag", "key", "place"])

    return docs.mapInArrow(scan, f"doc_id {_kind(docs)}, tag int, key bigint, place int")


def scan_windows(docs: DataFrame) -> DataFrame:
    """Hashes and places of the windows whose border is in the column ``places``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts(batch.column(2)):
                found = words(IDENTITY[data], offsets, SPACED)
                windows, border, _ = anchors(found)
                wanted = np.zeros(len(found.hashes), dtype=bool)
                lists = batch.column(3).slice(at, len(offsets) - 1)
                counts = lists.value_lengths().fill_null(0).to_numpy()
                wanted[np.repeat(found.first[:-1], counts) + lists.flatten().to_numpy()] = True
                windows = windows[wanted[border]]
                document = np.searchsorted(found.first, windows, "right") - 1
                own = pa.array(document + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(own), batch.column(1).take(own), pa.array(signed(grams(found, WINDOW)[0][windows])),
                     pa.array((windows - found.first[document]).astype(np.int32))],
                    names=["doc_id", "tag", "key", "place"])

    return docs.mapInArrow(scan, f"doc_id {_kind(docs)}, tag int, key bigint, place int")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _tag() -> Column:
    """Tells texts under a repeated doc_id apart; small, as every border and window carries it."""
    return F.pmod(F.xxhash64("text"), F.lit(1 << 15)).cast("int")


def _by_row(found: DataFrame) -> DataFrame:
    """The places of each row, under a key that is never null, so that both joins move the texts alike."""
    places = found.groupBy("doc_id", "tag").agg(F.collect_set("place").alias("places"))
    return places.select(F.xxhash64("doc_id", "tag").alias("row"), "places")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Drop every word inside a 13-word window that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id and text. Words are split at white space and compared as
    they are; windows are judged on the input. Null texts have no words, and rows
    without a doc_id are neither earlier nor later than others. Rows equal in
    doc_id and text are treated alike. Returns doc_id, n_words, n_removed and text
    (the words kept, joined by single spaces).
    """
    ship_package(docs.sparkSession)
    own = docs.select("doc_id", _tag().alias("tag"), "text").withColumn("row", F.xxhash64("doc_id", "tag"))
    same_key = Window.partitionBy("key")
    shared = (scan_anchors(own.where("doc_id is not null").drop("row"))
              .withColumns({"low": F.min("doc_id").over(same_key), "high": F.max("doc_id").over(same_key)})
              .where("low < high").select("doc_id", "tag", "place"))
    likely = scan_windows(own.join(_by_row(shared), "row").select("doc_id", "tag", "text", "places"))
    again = _by_row(likely.withColumn("low", F.min("doc_id").over(same_key)).where("low < doc_id").select("doc_id", "tag", "place"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, places in zip(batch.column(2), batch.column(3), strict=True):
                found = (text.as_py() or "").encode().split()
                keep = np.ones(len(found), dtype=bool)
                if places.is_valid:
                    starts = places.values.to_numpy()
                    for k in range(WINDOW):
                        keep[starts + k] = False
                totals.append(len(found))
                removed.append(len(found) - int(keep.sum()))
                kept.append(b" ".join(found if keep.all() else [found[k] for k in np.flatnonzero(keep)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])

    return (own.join(again, "row", "left").select("doc_id", "tag", "text", "places")
            .mapInArrow(clean, f"doc_id {_kind(docs)}, n_words bigint, n_removed bigint, text string"))


def run_remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word counts and the digest of what is left without repeated passages."""
    cleaned = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
