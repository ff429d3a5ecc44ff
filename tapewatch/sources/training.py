"""Feature CSV rows (read as text) into typed training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.functions.numeric import finite_double

FEATURES = ["spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate"]


def read_feature_table(rows: DataFrame) -> DataFrame:
    """Rows whose five features parse as finite doubles and whose label is 0 or 1."""
    label = F.trim("label")
    parsed = rows.select("row_id", "file_name", *[finite_double(c).alias(c) for c in FEATURES],
                         F.when(label.isin("0", "1"), label.cast("int")).alias("label"))
    return parsed.dropna(subset=FEATURES + ["label"])
