"""Byte-pair encoding against the tokenizer library, and back to the text."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm import byte_pairs, packing

PARTS = ["a", "ab", "the", "ing", "un", "re", " ", "  ", "\n", "\t", "'s", "'", "é", "日本", "😀", "12", "-", "==", "\x1c", "\xa0"]


@pytest.fixture(scope="module")
def path():
    return packing.rank_file(os.environ["TOKENIZER_DIR"])


def decoded(ids, path):
    return b"".join(map(byte_pairs.load_tokens(path).__getitem__, ids))


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=40), st.text("abcdehilnorst", max_size=60), st.lists(st.sampled_from(PARTS), max_size=30).map("".join)))
def test_ids_are_those_of_the_library(text):
    file = packing.rank_file(os.environ["TOKENIZER_DIR"])
    pairs = byte_pairs.load_byte_pairs(file)
    ids = pairs.encode(text)
    assert list(ids) == packing.load_encoder(file).encode_ordinary(text)
    assert decoded(ids, file) == text.encode()


def test_steps_back_from_a_longest_match_that_merging_would_not_give():
    # "abc" starts with the token "ab", but "bc" merges first.
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"bc": 4, b"ab": 5, b"cd": 6, b"abcd": 7}
    pairs = byte_pairs.BytePairs(ranks)
    assert [list(pairs.encode(t)) for t in ("abc", "abd", "bcd", "abab", "cdab")] == [[0, 4], [5, 3], [4, 3], [5, 5], [6, 5]]


def test_texts_come_back_whole(short_docs, no_docs, short_texts, path):
    encoded = byte_pairs.encode_texts(short_docs, path)
    rows = byte_pairs.decode_ids(encoded, path).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted([(r["doc_id"], bytes(r["decoded"])) for r in rows], key=key) == sorted(
        [(i, (t or "").encode()) for i, t in short_texts], key=key)
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in rows)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(no_docs, path), path).count() == 0


def test_very_long_words_take_linear_time(path):
    pairs = byte_pairs.load_byte_pairs(path)
    for text in ("ab" * 200_000, " " * 300_000):
        assert decoded(pairs.encode(text), path) == text.encode()
