"""Ranked lexical search of many queries, term at a time with limited accumulators.

Documents are cut into blocks, and each block answers all queries by itself: terms
are taken rarest first, each document that holds one gets an accumulator, and once
the terms still to come cannot lift a new document to the k-th partial score, only
accumulators that can still reach it are carried on. The blocks' best documents
are then ranked together. Scores are whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.llm.words import ALPHANUMERIC, LOWER, signed, texts, words
from tapewatch.session import cut_lineage, ship_package
from tapewatch.tables import table_path

TOP = 50
#: Documents, and queries, that one task holds at a time.
DOC_BLOCK = 5_000
QUERY_BLOCK = 1_000
FILTER_BITS = 20


def count_terms(rows: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Replace ``text``, the last column, by n_terms and the distinct terms (hashes) with their counts.

    With ``wanted``, a table of 2**FILTER_BITS marks, terms that it does not mark are left out of the lists.
    """
    ship_package(rows.sparkSession)
    mask = np.uint64((1 << FILTER_BITS) - 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in texts(batch.column(batch.num_columns - 1)):
                found = words(LOWER[data], offsets, ALPHANUMERIC)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(found.first))
                hashes = found.hashes
                if wanted is not None:
                    hits = wanted[hashes & mask]
                    owner, hashes = owner[hits], hashes[hits]
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                new = np.flatnonzero(np.concatenate((
                    [True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])))[: len(owner)])
                lists = pa.array(np.searchsorted(owner[new], np.arange(len(offsets))), pa.int32())
                own = batch.slice(at, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:-1], pa.array(np.diff(found.first), pa.int64()),
                     pa.ListArray.from_arrays(lists, pa.array(signed(hashes[new]))),
                     pa.ListArray.from_arrays(lists, pa.array(np.diff(np.append(new, len(owner))), pa.int64()))],
                    names=[*batch.schema.names[:-1], "n_terms", "terms", "counts"])

    own = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(scan, f"{own}n_terms bigint, terms array<bigint>, counts array<bigint>")


def best_of_block(docs: np.ndarray, scores: np.ndarray, starts: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Best documents of a block for one query, and their scores; ties go to the smaller document.

    The lists of the query's terms follow each other, rarest first: list i holds
    ``docs`` and ``scores`` from ``starts[i]`` to ``starts[i + 1]``.
    """
    bounds = np.maximum.reduceat(scores, starts[:-1])
    to_come = np.append(np.cumsum(bounds[::-1])[::-1], 0)
    size = int(docs.max()) + 1
    total, alive = np.zeros(max(size, top), dtype=np.int64), None
    for i, (first, last) in enumerate(zip(starts[:-1], starts[1:], strict=True)):
        if alive is None:
            limit = np.partition(total, -top)[-top]
            if limit > to_come[i]:
                alive = total + to_come[i] >= limit
        own, add = docs[first:last], scores[first:last]
        if alive is not None:
            keep = alive[own]
            own, add = own[keep], add[keep]
        total[own] += add
    if alive is not None:
        total[~alive] = 0
    reached = np.flatnonzero(total >= max(1, np.partition(total, -top)[-top]))
    best = reached[np.argsort(-total[reached], kind="stable")][:top]
    return best, total[best]


def search(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents of every query, with their ranks.

    ``docs`` needs doc_id and text, ``queries`` item_id and text. Terms are runs of
    digits, letters and non-ASCII characters, with A-Z in lower case. A rare term
    weighs more, and repeats and long documents count for less and less. Documents
    without any term of the query are left out, so a query without terms, or one
    that no document matches, gives no row. Returns item_id, rank (from 1), doc_id
    and score; equal scores rank by doc_id, null last. Repeated documents rank one by
    one; repeated queries are answered once, and different texts of one item_id
    are ranked apart.
    """
    # The checkpoint fixes the row numbers, so blocks stay the same when a task is run again.
    asked = cut_lineage(count_terms(queries.select("item_id", "text").distinct().select(
        "item_id", F.monotonically_increasing_id().alias("query"), "text")))
    terms = asked.select("query", F.explode("terms").alias("term"))
    marks = np.zeros(1 << FILTER_BITS, dtype=bool)  # at most this many numbers reach the driver, however many queries
    marks[terms.select(F.expr(f"term & {len(marks) - 1}").alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True
    found = cut_lineage(count_terms(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text"), marks))
    n_docs, n_all = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holders = found.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log((F.lit(2.0) * n_docs + 2) / (2 * F.col("count") + 1)))
    weighted = terms.join(holders, "term").select("query", "term", weight.alias("weight"))

    doc_blocks, query_blocks = (-(-frame.count() // size) or 1 for frame, size in ((found, DOC_BLOCK), (asked, QUERY_BLOCK)))
    length = F.expr(f"50 + (50 * n_terms * {n_docs}L) div {max(n_all, 1)}L").alias("length")

    def blocks(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = (found.where("size(terms) > 0")
            .select(F.pmod(F.xxhash64("row"), F.lit(doc_blocks)).cast("int").alias("docs"), blocks(query_blocks).alias("queries"),
                    "doc_id", "row", length, "terms", "counts"))
    right = weighted.select(blocks(doc_blocks).alias("docs"), F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("queries"),
                            "query", "term", "weight")
    doc_id = found.schema["doc_id"].dataType.simpleString()

    def answer(block: pa.Table, asked: pa.Table) -> pa.Table:
        block = block.take(pc.sort_indices(block, [("doc_id", "ascending"), ("row", "ascending")])).combine_chunks()
        held = pc.list_parent_indices(block["terms"]).to_numpy()
        terms, tf = (pc.list_flatten(block[c]).to_numpy() for c in ("terms", "counts"))
        order = np.argsort(terms, kind="stable")
        held, terms, tf = held[order], terms[order], tf[order]
        impact = 1_000_000_000 * tf // (1000 * tf + 20 * block["length"].to_numpy()[held])
        asked = asked.sort_by([("query", "ascending"), ("weight", "descending"), ("term", "ascending")])
        query, term, weight = (asked[c].to_numpy() for c in ("query", "term", "weight"))
        first, last = np.searchsorted(terms, term), np.searchsorted(terms, term, "right")
        here = last > first
        query, weight, first, last = query[here], weight[here], first[here], last[here]
        names, begins, sizes = np.unique(query, return_index=True, return_counts=True)
        rows, queries, scores = [], [], []
        for name, a, b in zip(names, begins, begins + sizes, strict=True):
            spans = [slice(x, y) for x, y in zip(first[a:b], last[a:b], strict=True)]
            best, score = best_of_block(
                np.concatenate([held[s] for s in spans]),
                np.concatenate([w * impact[s] for w, s in zip(weight[a:b], spans, strict=True)]),
                np.cumsum([0, *(last[a:b] - first[a:b])]), top)
            rows.append(best)
            queries.append(np.full(len(best), name))
            scores.append(score)
        none = np.zeros(0, dtype=np.int64)
        best = block.select(["doc_id", "row"]).take(pa.array(np.concatenate([none, *rows])))
        return pa.table({"query": np.concatenate([none, *queries]), "doc_id": best["doc_id"], "row": best["row"],
                         "score": np.concatenate([none, *scores])})

    best = left.groupBy("docs", "queries").cogroup(right.groupBy("docs", "queries")).applyInArrow(
        answer, f"query bigint, doc_id {doc_id}, row bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def run_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return search(docs, items)
