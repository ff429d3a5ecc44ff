"""How well the filter catches known spoofing episodes in replayed sessions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.operators import ml
from tapewatch.operators.replay import feature_table


def replay_backtest(events: DataFrame, episodes: DataFrame, model: PipelineModel, p: Params = DEFAULT) -> DataFrame:
    """One row per episode, and one with ``episode_id`` 0 for the rest of each file.

    ``events`` are the sessions with the episodes injected. An event is scored if it
    leaves a bid and an ask, and flagged if its probability also reaches the gate's
    threshold; flagged events of episode 0 are false alarms. ``first_flag`` counts the
    events from an episode's start to its first flagged one.
    """
    scores = ml.score(model, feature_table(events)).select("file_id", "seq", "probability")
    flagged = F.col("probability") >= p.gate_threshold
    found = events.select("file_id", "seq", F.coalesce("episode_id", F.lit(0)).alias("episode_id")).join(
        scores, ["file_id", "seq"], "left").groupBy("file_id", "episode_id").agg(
        F.count("*").alias("events"), F.count("probability").alias("scored"), F.count_if(flagged).alias("flagged"),
        F.min(F.when(flagged, F.col("seq"))).alias("_first"), F.max("probability").alias("max_probability"))
    rest = events.select("file_id").distinct().select(
        "file_id", F.lit(0).alias("episode_id"), F.lit(None).cast("long").alias("start"),
        F.lit(None).cast("int").alias("length"), F.lit(None).cast("string").alias("side"))
    spans = episodes.select("file_id", "episode_id", "start", "length", "side").unionByName(rest)
    return spans.join(found, ["file_id", "episode_id"], "left").fillna(0, ["events", "scored", "flagged"]).select(
        "file_id", "episode_id", "start", "length", "side", "events", "scored", "flagged",
        (F.col("_first") - F.col("start")).alias("first_flag"), "max_probability")
