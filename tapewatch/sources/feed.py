"""Depth-feed messages: parsing, normalisation, level entries and traffic.

Raw messages arrive as JSON text: deltas (``depthUpdate``), full snapshots
(``bids``/``asks``), either wrapped in a ``{stream, data}`` envelope, or other
traffic. Everything here is column expressions and keyed aggregates, so it
runs the same on a batch table or inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT
from tapewatch.functions.levels import first_two_items, typed_entries
from tapewatch.functions.rows import with_once

SIDES = "array<array<string>>"
_PAYLOAD = (
    "struct<e:string,E:string,b:array<array<string>>,a:array<array<string>>,"
    "bids:array<array<string>>,asks:array<array<string>>>"
)
# The keys 'e' and 'E' differ only by case; the cast renames the fields by
# position so that the analyzer never has to tell them apart.
_PAYLOAD_NAMED = (
    "struct<event_type:string,event_ms_text:string,b:array<array<string>>,"
    "a:array<array<string>>,bids:array<array<string>>,asks:array<array<string>>>"
)
EVENT_COLUMNS = ["symbol", "seq", "recv_ms", "kind", "event_ms", "is_snapshot", "bids", "asks"]


def _has(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, key), F.lit(False))


def _with_payload(messages: DataFrame) -> DataFrame:
    """Messages with the keys of their text, the keys of its payload, and the payload as a struct."""
    keyed = with_once(messages, _keys=F.json_object_keys("data"))
    wrapped = _has(F.col("_keys"), "stream") & _has(F.col("_keys"), "data")
    envelope = F.from_json("data", "struct<stream:string,data:string>")
    texts = with_once(keyed, _text=F.when(wrapped, envelope["data"]).otherwise(F.col("data")))
    # Most payloads are the whole text, whose keys are known by now.
    keys = F.when(wrapped, F.json_object_keys("_text")).otherwise(F.col("_keys"))
    return with_once(texts, _k=keys, _p=F.from_json("_text", _PAYLOAD).cast(_PAYLOAD_NAMED))


def parse_depth_events(messages: DataFrame) -> DataFrame:
    """Every message with its JSON parsed into typed depth-event fields.

    Keeps all messages, one row per ``msg_id``; ``parsed`` is false for text
    that is not a JSON object, and then every parsed field is null.
    """
    staged = _with_payload(messages).withColumn("parsed", F.col("_keys").isNotNull())
    p, k = F.col("_p"), F.col("_k")
    ok = F.col("parsed") & k.isNotNull()

    def side(short: str, long: str) -> Column:
        return (
            F.when(~ok, F.lit(None).cast(SIDES))
            .when(_has(k, short), p[short])
            .when(_has(k, long), p[long])
        )

    return staged.select(
        "msg_id", "symbol", "seq", "recv_ms", "parsed",
        F.when(ok, p["event_type"]).alias("event_type"),
        F.when(ok, p["event_ms_text"].try_cast("bigint")).alias("event_ms"),
        side("b", "bids").alias("bids"),
        side("a", "asks").alias("asks"),
        F.when(F.col("parsed"), _has(k, "bids") & _has(k, "asks")).alias("is_snapshot"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with their depth event fields and ``kind``.

    ``kind`` is 'depthSnapshot' for a payload holding both ``bids`` and
    ``asks``, 'depthUpdate' for a payload whose ``e`` is exactly that, and
    null for anything else (other events, bad or empty text). ``reason``
    names why a message is not a depth event.
    """
    staged = _with_payload(messages)
    p, k = F.col("_p"), F.col("_k")
    snapshot = _has(k, "bids") & _has(k, "asks")
    delta = ~snapshot & (F.coalesce(p["event_type"], F.lit("")) == "depthUpdate")
    empty = F.array().cast(SIDES)
    kind = F.when(snapshot, F.lit("depthSnapshot")).when(delta, F.lit("depthUpdate"))
    return staged.select(
        *[c for c in messages.columns],
        kind.alias("kind"),
        F.when(snapshot, F.col("recv_ms"))
        .when(delta, p["event_ms_text"].try_cast("bigint"))
        .alias("event_ms"),
        F.when(kind.isNotNull(), snapshot).alias("is_snapshot"),
        F.when(snapshot, first_two_items(F.coalesce(p["bids"], empty)))
        .when(delta, first_two_items(F.coalesce(p["b"], empty)))
        .alias("bids"),
        F.when(snapshot, first_two_items(F.coalesce(p["asks"], empty)))
        .when(delta, first_two_items(F.coalesce(p["a"], empty)))
        .alias("asks"),
        F.when(F.col("_keys").isNull(), F.lit("UNPARSABLE"))
        .when(kind.isNull(), F.lit("OTHER_EVENT"))
        .alias("reason"),
    )


def normalize_feed(messages: DataFrame) -> DataFrame:
    """One typed depth event per (symbol, seq); repeats keep the smallest msg_id.

    Snapshots take ``recv_ms`` as their event time; deltas take ``E``. Entries
    keep their first two items as the original strings.
    """
    events = classify_messages(messages).filter(F.col("kind").isNotNull())
    keep = F.struct(
        "msg_id", "recv_ms", "kind", "event_ms", "is_snapshot", "bids", "asks"
    )
    # (symbol, seq) is fine-grained, so the dedupe spreads even a hot symbol
    # over all tasks; partial aggregation trims repeats before the shuffle.
    first = events.groupBy("symbol", "seq").agg(F.min_by(keep, F.col("msg_id")).alias("m"))
    return first.select(
        "symbol", "seq", "m.recv_ms", "m.kind", "m.event_ms", "m.is_snapshot", "m.bids", "m.asks"
    )


def explode_levels(events: DataFrame, volume_scale: float = DEFAULT.volume_scale) -> DataFrame:
    """One typed row per valid entry of every event; volume <= 0 is a delete."""
    both = F.concat(
        F.transform(typed_entries(F.col("bids"), volume_scale), lambda x: x.withField("side", F.lit("BID"))),
        F.transform(typed_entries(F.col("asks"), volume_scale), lambda x: x.withField("side", F.lit("ASK"))),
    )
    return events.select("symbol", "seq", F.inline(both)).select(
        "symbol", "seq", "side", F.col("pos").cast("int").alias("pos"), "price", "volume",
        (F.col("volume") <= 0).alias("is_delete"),
    )


def cut_at_snapshot(
    events: DataFrame, batch_ms: int = DEFAULT.batch_ms, keep_later_deltas: bool = True
) -> DataFrame:
    """Drop events superseded by the last snapshot of their micro-batch.

    ``batch_id`` is ``floor(recv_ms / batch_ms)``. Within a (symbol, batch)
    holding a snapshot, events before the last snapshot are dropped; later
    deltas are kept unless ``keep_later_deltas`` is false.
    """
    with_batch = events.withColumn("batch_id", F.floor(F.col("recv_ms") / F.lit(batch_ms)).cast("long"))
    last_snap = with_batch.filter("is_snapshot").groupBy("symbol", "batch_id").agg(
        F.max("seq").alias("_snap_seq")
    )
    joined = with_batch.join(last_snap, ["symbol", "batch_id"], "left")
    keep = F.col("_snap_seq").isNull() | (
        (F.col("seq") >= F.col("_snap_seq")) if keep_later_deltas else (F.col("seq") == F.col("_snap_seq"))
    )
    return joined.filter(keep).select(
        "symbol", "seq", "batch_id", "recv_ms", "kind", "event_ms", "is_snapshot", "bids", "asks"
    )


def minute_traffic(messages: DataFrame) -> DataFrame:
    """Messages, accepted depth events and bytes per UTC minute of ``recv_ms``."""
    kinds = classify_messages(messages.select("symbol", "seq", "recv_ms", "data"))
    return count_traffic(kinds.withColumn("n_bytes", F.octet_length("data")))


def count_traffic(kinds: DataFrame) -> DataFrame:
    """Traffic per minute of classified messages that carry their size as ``n_bytes``."""
    return kinds.groupBy(
        (F.floor(F.col("recv_ms") / 60000) * 60000).cast("long").alias("minute_ms")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("kind").isNotNull()).alias("depth_updates"),
        F.sum("n_bytes").cast("long").alias("bytes_in"),
    )


def feed_stats(messages: DataFrame) -> DataFrame:
    """Per-minute and cumulative feed traffic counters.

    The running totals are taken over the per-minute table, whose size grows
    with the covered time span, not with the data volume.
    """
    per_minute = minute_traffic(messages)
    w = Window.orderBy("minute_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select(
        "minute_ms", "messages", "depth_updates", "bytes_in",
        (F.col("bytes_in") / F.col("messages")).alias("mean_size"),
        (F.col("messages") / 60.0).alias("msgs_per_sec"),
        (F.col("bytes_in") / 60.0).alias("bytes_per_sec"),
        F.sum("messages").over(w).cast("long").alias("cum_messages"),
        F.sum("depth_updates").over(w).cast("long").alias("cum_depth_updates"),
        F.sum("bytes_in").over(w).cast("long").alias("cum_bytes_in"),
    )


def retain_latest(messages: DataFrame, n: int = 10000, key: str = "symbol", order: str = "msg_id") -> DataFrame:
    """Keep the ``n`` newest rows of each key (largest ``order`` value).

    The rank filter lets Spark cut each key to ``n`` rows inside every map
    task before the shuffle, so a hot key never ships more than ``n`` rows.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return messages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def latest_snapshot(events: DataFrame) -> DataFrame:
    """The snapshot with the largest seq of each symbol, with level counts."""
    snaps = events.filter("is_snapshot")
    latest = snaps.groupBy("symbol").agg(
        F.max_by(F.struct("seq", "recv_ms", "bids", "asks"), F.col("seq")).alias("s")
    ).select("symbol", "s.*")
    bids = F.filter(typed_entries(F.col("bids")), lambda x: x["volume"] > 0)
    asks = F.filter(typed_entries(F.col("asks")), lambda x: x["volume"] > 0)
    return latest.select(
        "symbol", "seq", "recv_ms",
        F.size(bids).cast("int").alias("bid_levels"),
        F.size(asks).cast("int").alias("ask_levels"),
        F.array_max(F.transform(bids, lambda x: x["price"])).alias("best_bid"),
        F.array_min(F.transform(asks, lambda x: x["price"])).alias("best_ask"),
        "bids", "asks",
    )
