"""License phrases against a plain search, and templates of any length."""

import re

import numpy as np

from tapewatch.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "free": "free", "a a b": "aab", "all rights reserved": "reserved"}


def plain_places(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(words), [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                        if words[k:k + len(phrase.split())] == phrase.split()]


def test_phrases_match_a_plain_search(spark):
    draw = np.random.default_rng(3)
    parts = ["cc", "by", "CC-BY", "free", "a", "b", "all rights", "reserved", "All Rights Reserved.", "é", "\n"]
    texts = [" ".join(draw.choice(parts, draw.integers(0, 60))) for _ in range(200)] + [None, "", "free " * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: r for r in licenses.find_licenses(frame, PHRASES, {}).collect()}
    for i, text in enumerate(texts):
        n_words, places = plain_places(text)
        starts = [k for k, _ in places]
        assert (found[i]["n_words"], found[i]["n_base"]) == (n_words, len(places))
        assert (found[i]["first_word"], found[i]["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert found[i]["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_long_statements_are_found_with_some_words_changed(spark):
    draw = np.random.default_rng(4)
    prose = [" ".join(draw.choice(["of", "the", "software", *(f"w{k}" for k in range(200))], 300)) for _ in range(3)]
    edited = prose[0].split()
    for k in (40, 120, 121, 200, 260):
        edited[k] = "changed"
    edited.insert(150, "added")
    rows = [(1, "Before. " + prose[0].upper() + " after"), (2, " ".join(edited)), (3, prose[1]), (4, " ".join(edited[:100]))]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r["doc_id"]: r for r in licenses.find_licenses(frame, {}, {prose[0]: "long", prose[2]: "other"}).collect()}
    assert {i: r["labels"] for i, r in found.items()} == {1: "long", 2: "long", 3: "", 4: ""}
    assert found[1]["score"] == 1 and 0.9 < found[2]["score"] < 1
    assert [(s["first"], s["last"]) for s in found[1]["spans"]] == [(1, 300)]
