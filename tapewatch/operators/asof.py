"""Feed books as of given points of the feed, with the latest update winning.

Each level entry is valid from its own seq until the next update of the
same level or the next snapshot, whichever comes first. A book at point P
is the set of entries valid at P with a positive volume, so every entry
maps to a contiguous range of probe points; ranges are found by merging
entries and probes in seq order, then exploded and equi-joined to the
probes. The work grows with the size of the answer, never with pairs of
entries and probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INF = 2**62


def level_validity(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries with ``end``: the first seq at which they no longer hold.

    Entries superseded by a later entry of the same level inside the same
    event never hold and are dropped.
    """
    w_after = Window.partitionBy("symbol").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    nxt_snap = events.select("symbol", "seq", F.min(F.when(F.col("is_snapshot"), F.col("seq"))).over(w_after).alias("_snap"))
    wl = Window.partitionBy("symbol", "side", "price").orderBy("seq", "pos")
    e = entries.join(nxt_snap, ["symbol", "seq"]).select(
        "symbol", "seq", "side", "pos", "price", "volume", "_snap", F.lead("seq").over(wl).alias("_next"))
    e = e.filter(F.col("_next").isNull() | (F.col("_next") > F.col("seq")))
    end = F.least(F.coalesce("_next", F.lit(INF)), F.coalesce("_snap", F.lit(INF)))
    return e.select("symbol", "seq", "side", "pos", "price", "volume", end.cast("long").alias("end"))


def minute_probes(events: DataFrame) -> DataFrame:
    """Largest seq of each symbol's events per UTC minute, numbered in seq order."""
    t = F.coalesce("event_ms", "recv_ms")
    p = events.groupBy("symbol", (F.floor(t / 60000) * 60000).cast("long").alias("minute_ms")).agg(
        F.max("seq").alias("probe_seq"))
    return p.withColumn("idx", F.row_number().over(Window.partitionBy("symbol").orderBy("probe_seq")))


def _probe_ranges(valid: DataFrame, probes: DataFrame) -> DataFrame:
    """Adds [i_from, i_to]: the probes P with seq <= P < end."""
    ent = valid.filter(F.col("volume") > 0)
    key_cols = ["symbol", "seq", "side", "pos"]
    pr = probes.select("symbol", F.col("probe_seq").alias("_k"), F.lit(1).alias("_kind"), "idx",
                       *[F.lit(None).cast(t).alias(c) for c, t in (("seq", "long"), ("side", "string"), ("pos", "int"))])
    lo = ent.select("symbol", F.col("seq").alias("_k"), F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("idx"),
                    "seq", "side", "pos")
    # Walking keys downward, the last probe seen at or above an entry's key is
    # the first probe at or after it; a running frame keeps this linear.
    w1 = Window.partitionBy("symbol").orderBy(F.col("_k").desc(), F.col("_kind").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    first = lo.unionByName(pr).select(*key_cols, "_kind", F.last("idx", ignorenulls=True).over(w1).alias("i_from")) \
        .filter(F.col("_kind") == 0).drop("_kind")
    hi = ent.select("symbol", F.col("end").alias("_k"), F.lit(0).alias("_kind"), F.lit(None).cast("int").alias("idx"),
                    "seq", "side", "pos")
    pr2 = pr.withColumn("_kind", F.lit(1))
    w2 = Window.partitionBy("symbol").orderBy("_k", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At equal keys entries sort first, so a probe at exactly ``end`` is excluded.
    last = hi.unionByName(pr2).select(*key_cols, "_kind", F.last("idx", ignorenulls=True).over(w2).alias("i_to")) \
        .filter(F.col("_kind") == 0).drop("_kind")
    return ent.join(first, key_cols).join(last, key_cols)


def book_as_of(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Each symbol's book at the end of every minute in which it had events."""
    probes = minute_probes(events)
    ranged = _probe_ranges(level_validity(events, entries), probes)
    hits = ranged.filter(F.col("i_from").isNotNull() & F.col("i_to").isNotNull() & (F.col("i_from") <= F.col("i_to"))) \
        .select("symbol", "side", "price", "volume", F.explode(F.sequence("i_from", "i_to")).alias("idx"))
    return hits.join(probes, ["symbol", "idx"]).select("symbol", "minute_ms", "probe_seq", "side", "price", "volume")


def books_at(valid: DataFrame, points: DataFrame, point: str) -> DataFrame:
    """Levels valid at one point per symbol (``points`` has one row per symbol)."""
    t = valid.join(points.select("symbol", F.col(point).alias("_p")), "symbol")
    return t.filter((F.col("seq") <= F.col("_p")) & (F.col("_p") < F.col("end")) & (F.col("volume") > 0)).select(
        "symbol", "side", "price", "volume")
