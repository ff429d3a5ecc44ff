"""Byte-level BPE encoding in linear time, and decoding.

A text's encoding is the one row of tokens in which every two neighbours are what
merging their joined bytes gives. An automaton finds all tokens at every byte; the
encoder takes the longest that is compatible with the token before it, and steps
back where nothing fits. Neighbours are checked once and remembered.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.packing import SPLIT_PATTERN, rank_file
from tapewatch.session import ship_package
from tapewatch.tables import table_path

#: Matches of the split pattern up to this many characters are remembered with their tokens.
REMEMBERED = 40
#: How many of them, and of neighbouring tokens, an encoder remembers.
MEMORY = 1 << 17
#: Texts that are worked on before their results are handed on.
STEP = 500


class BytePairs:
    """Encoder for one vocabulary, given as the rank of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)  # one character for each byte
        self.automaton.make_automaton()
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(self.sizes.values())
        #: The longest token that each token begins with, apart from itself.
        self.shorter = {rank: next((ranks[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in ranks), None)
                        for token, rank in ranks.items()}
        self.edges = lru_cache(None)(self.edge)  # two entries for each token at most
        self.compatible = lru_cache(MEMORY)(self.stay_apart)
        self.remembered = lru_cache(MEMORY)(self.encode_match)

    def edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """First (0) or last (-1) part of a token while its bytes are merged, each with the rank that ends it.

        Merging takes the neighbours of lowest rank first. A token that its own
        bytes don't merge to has no parts.
        """
        text = self.tokens[token]
        parts, met = [text[k:k + 1] for k in range(len(text))], []
        while len(parts) > 1:
            found = [self.ranks.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            lowest = min(found)
            if lowest == inf:
                return []
            k = found.index(lowest)
            if k == (0 if side == 0 else len(parts) - 2):
                met.append((parts[side], lowest))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return [*met, (text, inf)]

    def stay_apart(self, before: int | None, token: int) -> bool:
        """Whether merging gives exactly these two neighbours, or this first token."""
        firsts = self.edges(token, 0)
        if before is None:
            return bool(firsts)
        lasts = self.edges(before, -1)
        i = j = 0
        while firsts:
            (left, left_ends), (right, right_ends) = lasts[i], firsts[j]
            joined = self.ranks.get(left + right, inf)
            if joined < left_ends and joined <= right_ends:  # of equal ranks, the leftmost merges first
                return False
            if left_ends == right_ends == inf:
                return True
            if left_ends <= right_ends:
                i += 1
            else:
                j += 1
        return False

    def encode_match(self, text: str) -> tuple[int, ...]:
        """Tokens of one match of the split pattern."""
        data = text.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        text = data.decode("latin-1")
        taken: list[int] = []
        at, before = 0, None
        for _, token in self.automaton.iter_long(text):
            if not self.compatible(before, token):
                break
            taken.append(token)
            at, before = at + self.sizes[token], token
        else:
            return tuple(taken)
        # Only one row of compatible tokens leads to a byte, so what failed there once need not be tried again.
        dead = bytearray(len(data) + 1)
        while True:
            while token is not None and (dead[at + self.sizes[token]] or not self.compatible(before, token)):
                token = self.shorter[token]
            if token is not None:
                taken.append(token)
                at, before = at + self.sizes[token], token
                if at == len(data):
                    return tuple(taken)
                token = self.longest_match(text, at)
            else:
                dead[at] = 1
                last = taken.pop()
                at, before, token = at - self.sizes[last], taken[-1] if taken else None, self.shorter[last]

    def longest_match(self, text: str, at: int) -> int:
        """The longest token that starts at a byte; every single byte is a token."""
        return next(self.automaton.iter_long(text[at:at + self.longest]))[1]

    def encode(self, text: str) -> array:
        matches = self.split(text)
        if max(map(len, matches), default=0) <= REMEMBERED:
            return array("I", chain.from_iterable(map(self.remembered, matches)))
        return array("I", chain.from_iterable(
            self.remembered(m) if len(m) <= REMEMBERED else self.encode_match(m) for m in matches))


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    return BytePairs(load_ranks(path))


@lru_cache(maxsize=2)
def load_tokens(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in load_ranks(path).items()}


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, STEP):
            yield batch.slice(at, STEP)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every whole text, by the vocabulary in the rank file ``path``.

    ``docs`` needs doc_id and text. Returns doc_id, n_tokens and ids, the token ids
    as little-endian unsigned 32-bit numbers, as training shards hold them. Null
    and empty texts have no ids; control strings are ordinary text. The file must
    be at ``path`` on every machine. Memory grows with the longest text of a task,
    not with their number.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_byte_pairs(path)
        for batch in slices(batches):
            ids = [np.frombuffer(pairs.encode(text.as_py() or ""), dtype=np.uint32).astype("<u4") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
                names=["doc_id", "n_tokens", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, n_tokens bigint, ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the bytes that the numbers in ``ids`` stand for; null ids give null.

    ``ids`` is as :func:`encode_texts` returns it. All other columns stay, but for
    an earlier ``decoded``. Ids that start or end within a character give bytes
    that are no valid text, so the column is binary.
    """
    ship_package(encoded.sparkSession)
    frame = encoded.drop("decoded").withColumn("decoded", F.col("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(path)
        for batch in slices(batches):
            texts = [None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
                     for ids in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.binary())], names=batch.schema.names)

    return frame.mapInArrow(decode, frame.schema)


def run_encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text they decode to."""
    path = rank_file()
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return decode_ids(encode_texts(docs, path), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
