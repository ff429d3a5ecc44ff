"""Ranked search against scoring every document for every query."""

import math
import re
from collections import Counter

import numpy as np

from tapewatch.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scan(texts, query, top):
    """Scores of all documents, without an index."""
    counts = [(i, Counter(terms(t))) for i, t in texts]
    n_docs, n_all = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    found = []
    for i, own in counts:
        score = 0
        for term in sorted(set(terms(query))):
            df, tf = sum(term in c for _, c in counts), own[term]
            if df:
                m = 50 + 50 * own.total() * n_docs // n_all
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1000000000 * tf // (1000 * tf + 20 * m))
        if score:
            found.append((-score, i is None, i, score))
    return [(rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(found)[:top], 1)]


QUERIES = [(1, "aa ab, BA bb a"), (2, "same words"), (3, None), (4, "unknown"), (5, "a b aa aaa abab 2000 é"), (6, "x"), (1, "aa ab, BA bb a")]


def answers(frame):
    out = {}
    for r in frame.collect():
        out.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"], r["score"]))
    return {i: sorted(rows) for i, rows in out.items()}


def test_best_documents_match_a_full_scan(spark, short_docs, short_texts, monkeypatch):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    wanted = {i: rows for i, q in QUERIES if (rows := scan(short_texts, q, 9))}
    assert answers(search.search(short_docs, queries, top=9)) == wanted
    monkeypatch.setattr(search, "DOC_BLOCK", 20)  # many blocks give the same as one
    monkeypatch.setattr(search, "QUERY_BLOCK", 2)
    assert answers(search.search(short_docs, queries, top=9)) == wanted


def test_no_documents_or_queries_give_no_rows(spark, short_docs, no_docs):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    assert search.search(no_docs, queries).count() == 0
    assert search.search(short_docs, queries.limit(0)).count() == 0


def test_accumulators_are_limited_without_loss():
    # One rare term decides; the common one that follows can't lift a new document to the second place.
    docs = np.array([3, 5, 0, 1, 2, 3, 4, 5, 6])
    scores = np.array([900, 800, 50, 60, 70, 10, 80, 30, 90])
    best, score = search.best_of_block(docs, scores, np.array([0, 2, 9]), 2)
    assert (best.tolist(), score.tolist()) == ([3, 5], [910, 830])
    best, score = search.best_of_block(docs, scores, np.array([0, 2, 9]), 4)
    assert (best.tolist(), score.tolist()) == ([3, 5, 6, 4], [910, 830, 90, 80])
