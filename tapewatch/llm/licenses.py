"""Find license statements by diagonal voting between documents and templates.

Every word pair of a document is looked up among the word pairs of all
templates. Matches of one template that keep their distance lie on one diagonal;
full diagonals are exact statements, and neighbouring diagonals together are
statements with words added, lost or changed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.columns import row_key
from tapewatch.llm.words import ALPHANUMERIC, LOWER, grams, signed, texts, words
from tapewatch.session import cut_lineage, ship_package
from tapewatch.tables import table_path

#: Phrases that count wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License statements that may also be worded a little differently, and their labels.
STATEMENTS = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

GRAM = 2
#: Share of a statement's word pairs that must be found, and how far its length may differ.
MIN_SCORE = 0.8
SLACK = 0.3
#: Diagonals at most this far apart belong to one occurrence.
NEAR = 2
#: A diagonal counts if it holds more than this share of a statement's word pairs; chance matches of long ones are scattered.
MIN_VOTES = 0.02
FILTER_BITS = 20


def template_grams(templates: list[str]) -> list[tuple[int, int, int, int]]:
    """Word pairs of the templates as (hash, template number, place, pairs of the template); a single word stands for itself."""
    _, data, offsets = next(texts(pa.array(templates)))
    found = words(data, offsets, ALPHANUMERIC)
    pairs, _ = grams(found, GRAM)
    out = []
    for t, (first, last) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True)):
        own = signed(pairs[first:last - GRAM + 1] if last - first >= GRAM else found.hashes[first:last])
        out += [(int(h), t, k, len(own)) for k, h in enumerate(own)]
    return out


def template_hits(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Word count of each document and its words and word pairs that pass a bit table of the wanted hashes.

    The bit table only spares the join rows that can't match; it lets some others through.
    """
    ship_package(docs.sparkSession)
    mask = np.uint64((1 << FILTER_BITS) - 1)
    table = np.zeros(1 << FILTER_BITS, dtype=bool)
    table[wanted.view(np.uint64) & mask] = True
    frame = docs.select("doc_id", row_key().alias("row_key"), "text")
    hit = pa.struct([("place", pa.int64()), ("gram", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts(batch.column(2)):
                found = words(LOWER[data], offsets, ALPHANUMERIC)
                hashes, whole = grams(found, GRAM)
                pairs, singles = np.flatnonzero(whole & table[hashes & mask]), np.flatnonzero(table[found.hashes & mask])
                hits, values = np.concatenate((pairs, singles)), np.concatenate((hashes[pairs], found.hashes[singles]))
                order = np.argsort(hits, kind="stable")
                hits, values = hits[order], values[order]
                lists = np.searchsorted(hits, found.first)
                document = np.searchsorted(found.first, hits, "right") - 1
                values = pa.StructArray.from_arrays(
                    [pa.array(hits - found.first[document]), pa.array(signed(values))], fields=list(hit))
                own = batch.slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), own.column(1), pa.array(np.diff(found.first)),
                     pa.ListArray.from_arrays(pa.array(lists, pa.int32()), values)],
                    names=["doc_id", "row_key", "n_words", "hits"])

    doc_id = frame.schema["doc_id"].dataType.simpleString()
    return frame.mapInArrow(
        scan, f"doc_id {doc_id}, row_key bigint, n_words bigint, hits array<struct<place:bigint,gram:bigint>>")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, statements: dict[str, str] = STATEMENTS,
                  min_score: float = MIN_SCORE) -> DataFrame:
    """Phrases and license statements of every document.

    ``docs`` needs doc_id and text; a null text is empty, repeated rows are
    treated alike, and no rows give none. Texts and templates may have any length.
    Words are runs of digits, letters and non-ASCII characters,
    with A-Z in lower case. Returns doc_id, n_words, n_base (places of all
    phrases), first_word and last_word (smallest and largest of them), base_labels,
    labels, score (share found of the best occurrence, 0 without any) and spans
    (label, first and last word, score of every occurrence).
    """
    spark = docs.sparkSession
    templates = list(phrases.items()) + list(statements.items())
    places = template_grams([text for text, _ in templates])
    index = spark.createDataFrame(
        [(h, t, k, n, min(len(templates[t][0].split()), GRAM), templates[t][1], t < len(phrases)) for h, t, k, n in places],
        "gram bigint, template int, at int, grams int, width int, label string, phrase boolean")
    scanned = cut_lineage(template_hits(docs, np.array([h for h, *_ in places], dtype=np.int64)))
    hits = (scanned.select("row_key", F.inline("hits")).join(F.broadcast(index), "gram").distinct()
            .withColumn("diagonal", F.col("place") - F.col("at")))
    own = ["row_key", "template", "label", "phrase", "grams", "width"]
    diagonals = hits.groupBy(*own, "diagonal").agg(
        F.collect_set("at").alias("found"), F.min("place").alias("first"), F.max("place").alias("last"))
    exact = diagonals.where("phrase and size(found) = grams").select(
        *own, F.col("first"), (F.col("last") + F.col("width") - 1).alias("last"), F.lit(1.0).alias("score"))
    order = Window.partitionBy("row_key", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > NEAR).cast("int"), F.lit(0))
    loose = (diagonals.where(~F.col("phrase") & (F.size("found") > MIN_VOTES * F.col("grams"))).withColumn("apart", apart)
             .withColumn("occurrence", F.sum("apart").over(order))
             .groupBy(*own, "occurrence")
             .agg(F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"), F.min("first").alias("first"),
                  (F.max("last") + F.col("width") - 1).alias("last"))
             .withColumn("score", F.col("found") / F.col("grams"))
             .where((F.col("score") >= min_score) & (F.col("last") - F.col("first") <= (1 + SLACK) * F.col("grams")))
             .withColumn("best", F.max("score").over(Window.partitionBy("row_key", "first")))  # similar statements: the closest
             .where("score = best").select(*exact.columns))

    def joined(labels: Column | str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    base = F.col("phrase")
    found = exact.union(loose).groupBy("row_key").agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first"))).alias("first_word"),
        F.max(F.when(base, F.col("first"))).alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"), F.max("score").alias("score"),
        F.array_sort(F.collect_list(F.struct("first", "last", "label", "score"))).alias("spans"))
    return scanned.select("doc_id", "row_key", "n_words").join(found, "row_key", "left").na.fill(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}).drop("row_key")


def run_find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements of every document."""
    return find_licenses(spark.read.parquet(table_path(data_dir, "documents"))).drop("spans")
