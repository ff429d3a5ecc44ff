"""Pack tokenised documents into training sequences of bounded length.

Best-two-fit on a histogram: a sequence is filled greedily from the longest
pieces left, then its smallest piece gives way to two unpacked pieces that fill
the widened gap more tightly. Pieces of one length are interchangeable, so the
plan is made on the counts per length (at most ``max_tokens`` rows, whatever the
corpus holds) and every piece then finds its slot from its number among the
pieces of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.session import cut_lineage, ship_package
from tapewatch.tables import table_path

MAX_TOKENS = 2048
END_OF_DOCUMENT = 0

#: How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_encoder(rank_file: str):
    """The byte-level BPE of a rank file; control strings in a text are ordinary text."""
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame,
    rank_file: str,
    max_tokens: int = MAX_TOKENS,
    derive: Callable[[array], object] = lambda ids: ids,
    derived: str = "ids array<int>",
) -> DataFrame:
    """Token ids of every document, cut where they exceed ``max_tokens``.

    ``docs`` needs doc_id and text; a null text counts as empty, and every
    document ends in one end id, so empty ones give a piece of one id. Returns
    doc_id, piece (from 0), start (ids of the document before the piece), length
    and one column made by ``derive`` from the piece's ids. Only the first piece
    of a long document may be shorter than ``max_tokens``.
    """
    ship_package(docs.sparkSession)
    frame = docs.select("doc_id", "text")
    schema = f"doc_id {frame.schema['doc_id'].dataType.simpleString()}, piece int, start bigint, length bigint, {derived}"
    value_type = pa.list_(pa.int32()) if derived.endswith("array<int>") else pa.int64()
    names = ["doc_id", "piece", "start", "length", derived.split()[0]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(rank_file)
        for batch in batches:
            step = 500
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                rows, pieces, starts, lengths, values = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    ids = encoder.encode_ordinary(text.as_py() or "")
                    ids.append(END_OF_DOCUMENT)
                    start, piece = 0, 0
                    end = len(ids) % max_tokens or max_tokens
                    while start < len(ids):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(end - start)
                        values.append(derive(array("I", ids[start:end])))
                        start, end, piece = end, end + max_tokens, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(values, value_type)],
                    names=names)

    return frame.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Fill sequences from piece counts per length: (lengths in one sequence, how many such sequences)."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while True:
        lengths = np.flatnonzero(left)
        if not len(lengths):
            return plan
        filled, gap, free = [], capacity, left.copy()
        while gap:
            fits = lengths[: np.searchsorted(lengths, gap, "right")]
            fits = fits[free[fits] > 0]
            if not len(fits):
                break
            longest = int(fits[-1])
            n = min(int(free[longest]), gap // longest)
            filled += [longest] * n
            free[longest] -= n
            gap -= longest * n
        if gap and len(filled) > 1:
            widened = gap + filled[-1]
            rest = lengths[free[lengths] > 0]
            rest = rest[rest < widened]
            partner = np.searchsorted(rest, widened - rest, "right") - 1
            partner -= (partner == np.arange(len(rest))) & (free[rest] < 2)  # not the same piece twice
            total = np.where(partner >= 0, rest + rest[partner], 0)
            if len(total) and total.max() > filled[-1]:
                best = int(total.argmax())
                filled[-1:] = [int(rest[best]), int(rest[partner[best]])]
        times = min(int(left[length]) // n for length, n in Counter(filled).items())
        for length in filled:
            left[length] -= times
        plan.append((filled, times))


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` needs doc_id, piece and length (1 to ``max_tokens``); all its
    columns are kept and ``sequence_id`` and ``offset`` are added, which must not
    be taken yet. Places in a sequence follow each other without gaps from 0.
    Repeated rows are packed as often as they occur; no rows give no sequences.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    slots, number = [], Counter()
    sequence = 0
    for filled, times in plan_sequences(counts, max_tokens):
        offset = 0
        for length in filled:
            slots.append((length, number[length], sequence, offset))
            number[length] += times
            offset += length
        sequence += times
    slots = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    starts = (slots[:, 0] << 48) + slots[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column(batch.schema.get_field_index("length")).to_numpy()
            rank = batch.column(batch.num_columns - 1).to_numpy()
            at = np.searchsorted(starts, (length << 48) + rank, "right") - 1
            columns = [*batch.columns[:-1], pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    # Pieces of a length are numbered within buckets, so that a common length does not meet in one task.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in pieces.columns if c not in ("doc_id", "piece")]
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (spread.groupBy("length", "_bucket").count()
               .select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    own = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", F.xxhash64(*others))
    ranked = (spread.withColumn("_own", F.row_number().over(own))
              .join(offsets, ["length", "_bucket"])
              .select(*pieces.columns, (F.col("_before") + F.col("_own") - 1).alias("_rank")))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def ids_crc32(ids: array) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(np.frombuffer(ids, dtype=np.uint32).astype("<u4").tobytes())


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their checksums, packed into sequences of at most 2048 tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = token_pieces(docs, rank_file(), derive=ids_crc32, derived="ids_crc32 bigint")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
