"""Columns added to whole rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once a row, however often later steps use them."""
    return rows.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))
