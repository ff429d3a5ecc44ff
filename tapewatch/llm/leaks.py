"""Find benchmark items inside documents by q-gram counting and banded alignment.

If an item of m characters occurs with at most e edits, it shares at least
m - q + 1 - q * e character q-grams with that place, on diagonals at most e apart.
Shared q-grams are counted in overlapping diagonal bands; bands that reach the
bound are aligned, and only those within the edit budget are leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.words import ALPHANUMERIC, IDENTITY, LOWER, Ranges, texts
from tapewatch.session import ship_package
from tapewatch.tables import table_path

Q = 8
#: Edits allowed, as a share of the item's length.
MAX_EDITS = 0.1
#: Benchmark text held by a task at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 1 << 20
FILTER_BITS = 22

#: Lower case, with everything but digits, letters and non-ASCII characters as a space.
FOLD = np.where(ALPHANUMERIC[LOWER[IDENTITY]], LOWER, 32).astype(np.uint8)


class Folded(NamedTuple):
    data: np.ndarray
    offsets: np.ndarray
    source: np.ndarray


def fold(data: np.ndarray, offsets: np.ndarray) -> Folded:
    """Texts in lower case with punctuation and white space as single spaces, and where each byte came from."""
    folded = FOLD[data]
    space = folded == 32
    keep = ~space
    keep[1:] |= space[1:] & ~space[:-1]
    keep[offsets[:-1][offsets[:-1] < len(data)]] &= ~space[offsets[:-1][offsets[:-1] < len(data)]]
    source = np.flatnonzero(keep)
    return Folded(folded[source], np.searchsorted(source, offsets), source)


def qgrams(text: Folded) -> tuple[np.ndarray, np.ndarray]:
    """Start of every q-gram that lies within one text, and its hash."""
    starts = np.arange(max(len(text.data) - Q + 1, 0))
    ends = np.repeat(text.offsets[1:], np.diff(text.offsets))[: len(starts)]
    starts = starts[starts + Q <= ends]
    return starts, Ranges(text.data).hashes(starts, starts + Q)


class Items:
    """Folded benchmark items and an index of their q-grams."""

    def __init__(self, ids: list, contents: list[str]):
        self.ids, self.texts, self.edits, self.needed = ids, [], [], []
        hashes, items, places = [], [], []
        for at, data, offsets in texts(pa.array(contents, pa.string())):
            text = fold(data, offsets)
            starts, grams = qgrams(text)
            own = np.searchsorted(text.offsets, starts, "right") - 1
            hashes.append(grams)
            items.append(own + at)
            places.append(starts - text.offsets[own])
            for low, high in zip(text.offsets[:-1], text.offsets[1:], strict=True):
                high -= high > low and text.data[high - 1] == 32
                m = int(high - low)
                # A short item allows fewer edits, so that a shared q-gram always shows it.
                edits = max(0, min(int(MAX_EDITS * m), (m - Q) // Q))
                self.texts.append(text.data[low:high])
                self.edits.append(edits)
                self.needed.append(m - Q + 1 - Q * edits)
        self.edits, self.needed = np.array(self.edits, dtype=np.int64), np.array(self.needed, dtype=np.int64)
        hashes, items, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (hashes, items, places))
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items, self.places = hashes[order].astype(np.uint64), items[order], places[order]
        self.mask = np.uint64((1 << FILTER_BITS) - 1)
        self.table = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.table[self.hashes & self.mask] = True


def edit_distance(item: np.ndarray, region: np.ndarray, budget: int) -> int:
    """Fewest edits that turn ``item`` into any part of ``region``; at most ``budget`` + 1 is told apart."""
    steps = np.arange(len(region) + 1)
    row = np.zeros(len(region) + 1, dtype=np.int64)
    for k, byte in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = k
        np.minimum(row[:-1] + (region != byte), row[1:] + 1, out=new[1:])
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return budget + 1
    return int(row.min())


def search(column: pa.Array, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """Leaks in a text column: (row, item number, first and last character + 1 in the text, edits)."""
    for at, data, offsets in texts(column):
        text = fold(data, offsets)
        starts, hashes = qgrams(text)
        likely = np.flatnonzero(items.table[hashes & items.mask])
        starts, hashes = starts[likely], hashes[likely]
        low, high = np.searchsorted(items.hashes, hashes, "left"), np.searchsorted(items.hashes, hashes, "right")
        count = high - low
        if not count.sum():
            continue
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        starts, item = np.repeat(starts, count), items.items[entry]
        document = np.searchsorted(text.offsets, starts, "right") - 1
        # Bands are twice as wide as the diagonals may drift, and each diagonal is in two of them.
        diagonal = starts - text.offsets[document] - items.places[entry] + len(text.data) + BLOCK_CHARS
        band = diagonal // (items.edits[item] + 1)
        keys = np.stack((np.tile(document, 2), np.tile(item, 2), np.concatenate((band, band - 1))))
        places = np.tile(starts, 2)
        order = np.lexsort(keys[::-1])
        keys, places = keys[:, order], places[order]
        first = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        size = np.diff(np.append(first, keys.shape[1]))
        lowest, highest = np.minimum.reduceat(places, first), np.maximum.reduceat(places, first) + Q
        reached = np.flatnonzero(size >= items.needed[keys[1, first]])
        done: dict[tuple[int, int], int] = {}
        for k in reached:
            row, number = int(keys[0, first[k]]), int(keys[1, first[k]])
            if lowest[k] < done.get((row, number), -1):
                continue  # the neighbouring band has shown this place
            budget = int(items.edits[number])
            # The band's diagonals are where the item may begin.
            begin = int(keys[2, first[k]]) * (budget + 1) - len(text.data) - BLOCK_CHARS + int(text.offsets[row])
            end = min(begin + 3 * budget + 2 + len(items.texts[number]), int(text.offsets[row + 1]))
            begin = max(begin - budget, int(text.offsets[row]))
            edits = edit_distance(items.texts[number], text.data[begin:end], budget)
            if edits <= budget:
                inside = max(int(lowest[k]), begin), min(int(highest[k]), end)
                done[row, number] = inside[1]
                own = data[offsets[row] : offsets[row + 1]]
                characters = np.cumsum((own & 0xC0) != 0x80)
                span = text.source[[inside[0], inside[1] - 1]] - offsets[row]
                yield at + row, number, int(characters[span[0]]) - 1, int(characters[span[1]]), edits


def blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The benchmark in parts of about ``BLOCK_CHARS`` characters, each as item ids and texts."""
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // BLOCK_CHARS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield [r["item_id"] for r in rows], [r["text"] for r in rows]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a document holds a benchmark item, exactly or within the edit budget.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Letter case,
    punctuation and white space don't count. Null and empty texts hold nothing and
    leak nothing, nor do items under eight characters; repeated rows are reported
    as often as they occur. Returns doc_id, item_id, first and last (characters of
    the text, last excluded) and edits.
    """
    ship_package(docs.sparkSession)
    frame = docs.select("doc_id", "text")
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, first bigint, last bigint, edits bigint"
    item_type = pa.string() if kinds[1] == "string" else pa.int64() if kinds[1] == "bigint" else pa.int32()

    def finder(ids: list, contents: list[str]):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(ids, contents)
            for batch in batches:
                found = list(search(batch.column(1), items))
                rows, numbers, *rest = zip(*found, strict=True) if found else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array([ids[n] for n in numbers], item_type),
                     *(pa.array(x, pa.int64()) for x in rest)],
                    names=["doc_id", "item_id", "first", "last", "edits"])

        return find

    result = docs.sparkSession.createDataFrame([], schema)
    for ids, contents in blocks(benchmark):
        result = result.union(frame.mapInArrow(finder(ids, contents), schema))
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; rules as in :func:`find_leaks`."""
    ship_package(docs.sparkSession)

    def cleaner(ids: list, contents: list[str]):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = Items(ids, contents)
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[row for row, *_ in search(batch.column(batch.schema.get_field_index("text")), items)]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for ids, contents in blocks(benchmark):
        docs = docs.mapInArrow(cleaner(ids, contents), docs.schema)
    return docs


def run_find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(spark.read.parquet(table_path(data_dir, "documents")),
                      spark.read.parquet(table_path(data_dir, "benchmark")))
