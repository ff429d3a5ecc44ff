"""Texts made up for the corpus tests, odd rows included."""

import numpy as np
import pytest

DOCUMENTS = "doc_id bigint, text string, row bigint, rank string, score string"


def prose(seed: int, n: int, letters: str = "abcdefgh", size: int = 5) -> str:
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list(letters), size)) for _ in range(n))


@pytest.fixture(scope="module")
def short_texts():
    """Few different words, so that texts share many; nulls, repeats, ties and one very long text."""
    texts = [(k, prose(k, 5 + k % 60, "ab", 1 + k % 4)) for k in range(150)]
    texts += [(200 + k, "Same WORDS, same words; again " * 5) for k in range(30)]
    return texts + [(300, None), (301, ""), (302, " .,\n"), (303, "é ü 2000 x" * 9), (304, prose(7, 40_000, "abc", 3)),
                    (7, "a repeated id"), (None, "aa b without an id"), (None, None)]


@pytest.fixture(scope="module")
def short_docs(spark, short_texts):
    # The last columns clash with names that the jobs use.
    return spark.createDataFrame([(i, t, 0, "x", "y") for i, t in short_texts], DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
