"""Importance resampling against a plain version that sorts everything at once."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tapewatch.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain(texts, target, percent):
    own, wanted = (Counter(b for t in side for b in features(t)[1]) for side in ([t for _, t in texts], target))
    s_all, t_all = own.total(), wanted.total()
    rows = []
    for i, text in texts:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((own[b] + 1) * (t_all + 10_000)))) for b in buckets)
        h = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    long_enough = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = long_enough[:percent * len(long_enough) // 100]
    return Counter((*r[:4], next((k for k, d in enumerate(drawn, 1) if d is r), None)) for r in rows)


@pytest.mark.parametrize("percent", [5, 60, 100])
def test_sample_matches_a_plain_version(spark, short_docs, short_texts, percent):
    target = ["aa ab ba", "Same words again", None, ""]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(short_docs, frame, percent=percent)
    assert Counter(map(tuple, found.collect())) == plain(short_texts, target, percent)


def test_equal_rows_get_ranks_of_their_own(spark):
    rows = spark.range(3000).select(F.lit(7).alias("doc_id"), F.lit("one two " * 20).alias("text"))
    ranks = [r["rank"] for r in resampling.resample(rows, rows.limit(1), percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 1501)) and len(ranks) == 3000


def test_empty_tables(short_docs, no_docs):
    assert resampling.resample(no_docs, short_docs).count() == 0
    assert resampling.resample(short_docs, no_docs).where("rank is not null").count() == 5 * short_docs.where(
        F.size(F.regexp_extract_all("text", F.lit(r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"), F.lit(0))) >= 20).count() // 100
