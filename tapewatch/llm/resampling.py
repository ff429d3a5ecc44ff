"""Draw documents that resemble a target text collection (importance resampling).

Word runs are counted in a fixed number of hash buckets, once for all documents and
once for the target; an array of log ratios then scores every document, and random
noise drawn from its id turns the highest scores into a sample. The scores are
ranked by regular sampling: every sorted run gives evenly spaced samples, these give
the borders of segments, each segment is sorted by itself, and the sizes of the
segments before it turn places into exact ranks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.session import cut_lineage, ship_package
from tapewatch.tables import table_path

BUCKETS = 10_000
PERCENT = 5
MIN_WORDS = 20
SEED = 42
#: Rows that a segment should hold, and how many segments there are at least and at most.
SEGMENT_ROWS = 1_000_000
SEGMENTS = (100, 1_000)

#: Lower-cases A-Z and blanks all ASCII characters but digits and letters.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def feature_buckets(text: bytes) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its runs of one to three words."""
    words = text.translate(WORD_BYTES).split()
    following = [b" " + word for word in words]
    ones = list(map(crc32, words))
    twos = list(map(crc32, following[1:], ones))  # a checksum goes on from that of the words before
    threes = list(map(crc32, following[2:], twos))
    return len(words), np.array(ones + twos + threes, dtype=np.int64) % BUCKETS


def count_buckets(rows: DataFrame) -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py() or b"")[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])

    counted = rows.select(F.col("text").cast("binary")).mapInArrow(scan, "bucket bigint, n bigint")
    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.groupBy("bucket").sum("n").collect():  # one row for each bucket
        out[bucket] = n
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's share of the target and of the documents, rounded down."""
    s_all, t_all = int(own.sum()), int(target.sum())
    return np.array([floor(1000 * log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS))))
                     for s, t in zip(own.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Words, features and summed gains of every document."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for k, text in enumerate(batch.column(1)):
                n_words, buckets = feature_buckets(text.as_py() or b"")
                rows[:, k] = n_words, len(buckets), gains[buckets].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        scan, f"doc_id {doc_id}, n_words bigint, n_features bigint, weight bigint")


def noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on seed and doc_id alone, rounded down."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def add_ranks(scored: DataFrame, wanted: int) -> DataFrame:
    """Number the ``wanted`` highest scores from 1 in ``rank``; the other rows have none.

    ``scored`` needs score, doc_id (breaks ties, null last) and row, a number of its
    own for every row. Only segments that hold wanted rows are exchanged.
    """
    n = scored.count()
    segments = min(max(n // SEGMENT_ROWS, SEGMENTS[0]), SEGMENTS[1])
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("row")]
    runs = scored.select("score", "doc_id", "row").coalesce(segments).sortWithinPartitions(*order)
    step = max(n // segments**2, 1)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)  # counts from 0 in every run
    # At most about segments**2 samples, whatever the number of rows.
    samples = runs.withColumn("place", place).where(F.col("place") % step == step - 1).select("score", "doc_id", "row").collect()
    keys = sorted((-score, doc_id is None, doc_id, row) for score, doc_id, row in samples)
    borders = [keys[len(keys) * k // segments] for k in range(1, segments)] if keys else []

    @F.arrow_udf("int")
    def segment_of(score: pa.Array, doc_id: pa.Array, row: pa.Array) -> pa.Array:
        rows = zip(score.to_pylist(), doc_id.to_pylist(), row.to_pylist(), strict=True)
        return pa.array([bisect_right(borders, (-s, d is None, d, r)) for s, d, r in rows], pa.int32())

    dealt = cut_lineage(scored.withColumn("segment", segment_of("score", "doc_id", "row")))
    before, last, total = {}, -1, 0
    for segment, count in sorted(dealt.groupBy("segment").count().collect()):  # one row for each segment
        if total < wanted:
            before[segment], last = total, segment
        total += count
    rank = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    if before:
        rank = rank + F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("segment"))
    ranked = dealt.where(F.col("segment") <= last).withColumn("rank", rank.cast("bigint"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.union(dealt.where(F.col("segment") > last).withColumn("rank", F.lit(None).cast("bigint"))).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, favouring those like ``target``.

    ``docs`` needs doc_id and text, ``target`` needs text. Words are runs of digits,
    letters and non-ASCII characters, with A-Z in lower case; features are all runs
    of one to three of them. Returns every document's doc_id, n_features, weight
    (how much more its features belong to the target), score (weight and noise) and
    rank, which is null for documents that are not drawn. Null and empty texts have
    no features and weigh 0. Repeated rows are drawn one by one; rows without a
    doc_id share their noise and come last in ties. An empty target favours nothing
    in particular.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(count_buckets(docs), count_buckets(target))
    scored = cut_lineage(weigh(docs, gains).withColumns({
        "score": F.col("weight") + noise(seed), "row": F.monotonically_increasing_id()}))
    long_enough = F.col("n_words") >= min_words
    ranked = add_ranks(scored.where(long_enough), percent * scored.where(long_enough).count() // 100)
    return (ranked.union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("bigint")))
            .select("doc_id", "n_features", "weight", "score", "rank"))


def run_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five percent of the documents, drawn for their likeness to the benchmark items."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return resample(docs, items)
