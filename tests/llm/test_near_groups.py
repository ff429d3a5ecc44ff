"""Near-duplicate groups against comparing every two documents."""

from itertools import combinations

import numpy as np
import pytest

from tapewatch.llm import near


def prose(seed, n):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), 5)) for _ in range(n))


def shingles(text):
    words = text.split()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def plain_groups(texts, percent):
    """Smallest document reachable over similar pairs, found by comparing all of them."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in texts}


@pytest.fixture(scope="module")
def edited_copies():
    """Two large groups of copies with one to four words changed, many only similar to other copies, and one common passage."""
    draw, texts = np.random.default_rng(5), {}
    passage = prose(50, 40)
    for group in range(2):
        base = prose(51 + group, 130).split()
        for k in range(260):
            words = list(base)
            for at in draw.choice(12, draw.integers(1, 5), replace=False):
                words[10 * at + 5] = f"edit{at}x{draw.integers(3)}"
            texts[len(texts)] = " ".join(words)
    for k in range(200):
        texts[len(texts)] = passage + " " + prose(100 + k, 60)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_large_groups_of_edited_copies_are_found_whole(spark, edited_copies, percent):
    frame = spark.createDataFrame(list(edited_copies.items()), "doc_id int, text string").repartition(8)
    found = {r["doc_id"]: r["component_id"] for r in near.group_near_duplicates(frame, percent).collect()}
    wanted = plain_groups(edited_copies, percent)
    assert len(set(wanted.values())) > 200
    assert found == wanted
