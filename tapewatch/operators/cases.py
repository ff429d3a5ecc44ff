"""Accounts worth an investigation, over all symbols together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_case_list(suspects: DataFrame, shapley: DataFrame, leaders: DataFrame) -> DataFrame:
    """One row per account that owns a suspected order or trades in a wash-trading ring.

    ``suspects`` are the suspected orders with their ``suspect_account``, ``shapley``
    every ring member's share of its ring's volume, ``leaders`` the ringleaders. A
    suspect without an account counts nowhere. ``linked_symbols`` lists, in order, the
    symbols in which an account both owns the suspect and belongs to a ring.
    """
    owned = suspects.where(F.col("suspect_account").isNotNull()).select(
        F.col("suspect_account").alias("account"), "symbol", F.lit(1).alias("suspects"),
        F.col("volume").alias("suspect_volume"), F.lit(0).alias("rings"), F.lit(0.0).alias("ring_volume"),
        F.lit(0).alias("rings_led"))
    member = shapley.join(leaders.select("symbol", "ring_id", F.col("ringleader").alias("account"), F.lit(1).alias("_led")),
                          ["symbol", "ring_id", "account"], "left").select(
        "account", "symbol", F.lit(0).alias("suspects"), F.lit(0).cast("long").alias("suspect_volume"),
        F.lit(1).alias("rings"), F.col("shapley_value").alias("ring_volume"), F.coalesce("_led", F.lit(0)).alias("rings_led"))
    sums = [F.sum(c).alias(c) for c in ("suspects", "suspect_volume", "rings", "ring_volume", "rings_led")]
    # Sums per symbol first, so that an account active everywhere arrives as a row a symbol.
    per_symbol = owned.unionByName(member).groupBy("account", "symbol").agg(*sums)
    linked = F.when((F.col("suspects") > 0) & (F.col("rings") > 0), F.col("symbol"))
    return per_symbol.groupBy("account").agg(*sums, F.sort_array(F.collect_list(linked)).alias("linked_symbols"))
