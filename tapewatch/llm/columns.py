"""Small column helpers that the corpus jobs share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACES = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def row_key() -> Column:
    """Identifies a document row by its content, so that null and repeated ids do no harm.

    Rows equal in doc_id and text share a key and are treated alike.
    """
    return F.xxhash64("doc_id", "text")


def keep_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is among the rows of ``judged`` with a true ``kept``."""
    wanted = judged.where("kept").select(F.col("row_key").alias("_wanted"))
    return docs.join(wanted, row_key() == F.col("_wanted"), "left_semi")
