"""How far live feature values lie from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of values that running counts are split into, so that no task holds a whole feature.
RANGES = 200


def counted_up_to(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``up_to``, the count of all values up to each one; ``counts`` has the keys, range, value and n."""
    within = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("in_range")).select(
        *keys, "range", F.coalesce(F.sum("in_range").over(lower), F.lit(0)).alias("before"))
    return (counts.withColumn("up_to", F.sum("n").over(within)).join(ranges, [*keys, "range"])
            .withColumn("up_to", F.col("up_to") + F.col("before")).drop("before"))


def feature_drift(live: DataFrame, trained: DataFrame, features: list[str]) -> DataFrame:
    """Per symbol and feature, the Kolmogorov-Smirnov distance between live and training values.

    ``outside`` is the share of live values beyond the smallest or largest training
    value. Both are null without training rows.
    """
    def long(frame: DataFrame, *keys: str) -> DataFrame:
        values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]))
        return frame.select(*keys, values.alias("v")).select(*keys, "v.*").groupBy(*keys, "feature", "value").agg(F.count("*").alias("n"))

    now, then = long(live, "symbol"), long(trained)
    bounds = long(live.unionByName(trained, allowMissingColumns=True)).groupBy("feature").agg(
        F.percentile_approx("value", [k / RANGES for k in range(1, RANGES)]).alias("bounds"))

    def ranged(counts: DataFrame) -> DataFrame:
        return counts.join(F.broadcast(bounds), "feature").withColumn(
            "range", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")

    points = then.union(now.select("feature", "value", F.lit(0))).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    known = counted_up_to(ranged(points), ["feature"]).select(
        "feature", "value", F.col("up_to").alias("train_up_to"), (F.col("up_to") - F.col("n")).alias("train_below"))
    sizes = then.groupBy("feature").agg(F.sum("n").alias("train_rows"))
    totals = now.groupBy("symbol", "feature").agg(F.sum("n").alias("live_rows"))
    placed = (counted_up_to(ranged(now), ["symbol", "feature"]).join(known, ["feature", "value"])
              .join(totals, ["symbol", "feature"]).join(F.broadcast(sizes), "feature", "left"))
    # Between two live values only the training share grows, so the largest difference lies at or just below a live value.
    at = F.abs(F.col("up_to") / F.col("live_rows") - F.col("train_up_to") / F.col("train_rows"))
    below = F.abs((F.col("up_to") - F.col("n")) / F.col("live_rows") - F.col("train_below") / F.col("train_rows"))
    beyond = (F.col("train_up_to") == 0) | (F.col("train_below") == F.col("train_rows"))
    return placed.groupBy("symbol", "feature").agg(
        F.first("live_rows").alias("live_rows"), F.coalesce(F.first("train_rows"), F.lit(0)).cast("long").alias("train_rows"),
        F.max(F.greatest(at, below)).alias("distance"),
        F.when(F.first("train_rows").isNotNull(), F.sum(F.when(beyond, F.col("n")).otherwise(0)) / F.first("live_rows")).alias("outside"))
