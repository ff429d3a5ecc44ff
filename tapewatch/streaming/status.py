"""Continuously maintained boards: component health and feed traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapewatch.streaming.capture import message_stream
from tapewatch.streaming.sources import run_stream, table_stream


def latest_status(reports: DataFrame) -> DataFrame:
    """The last report of each component: largest ts, ties by report_id."""
    agg = reports.groupBy("component").agg(
        F.max_by(F.struct("status", "ts", "details", "report_id"), F.struct("ts", "report_id")).alias("x"),
        F.count(F.lit(1)).alias("reports_seen"))
    return agg.select("component", "x.status", "x.ts", "x.details", "x.report_id", "reports_seen")


def status_board_stream(reports: DataFrame) -> DataFrame:
    """Streaming board: a keyed aggregate whose state is the latest report so far.

    ``max_by`` on (ts, report_id) keeps the newest report regardless of
    arrival order, so a late report with an older ts never wins.
    """
    return latest_status(reports)


def run_status_board(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> DataFrame:
    stream = status_board_stream(table_stream(spark, source, "status_reports", files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("micro_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/board/micro_batch={batch_id}")

    run_stream(stream.writeStream.outputMode("update").foreachBatch(write), f"{out}/_board_checkpoint")
    t = spark.read.parquet(f"{out}/board")
    w = Window.partitionBy("component").orderBy(F.col("micro_batch").desc())
    return t.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "component", "status", "ts", "details", "report_id", "reports_seen")


def traffic_stream(messages: DataFrame) -> DataFrame:
    """Per-minute message, depth-update and byte counts over a message stream.

    The state is one row per minute, so it has no watermark: however late a
    message comes, its minute counts it.
    """
    from tapewatch.sources.feed import classify_messages

    kinds = classify_messages(messages.select("symbol", "seq", "recv_ms", "data")).withColumn(
        "_t", F.timestamp_millis("recv_ms"))
    agg = kinds.groupBy(F.window("_t", "1 minute")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("kind").isNotNull()).alias("depth_updates"),
        F.sum(F.octet_length("data")).cast("long").alias("bytes_in"))
    return agg.select(
        F.unix_millis(F.col("window.start")).alias("minute_ms"), "messages", "depth_updates", "bytes_in",
        (F.col("bytes_in") / F.col("messages")).alias("mean_size"))


def run_traffic_stream(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Per-minute traffic counters kept in checkpointed window state.

    Windows are emitted in update mode; the last emitted row of a minute is
    its final count.
    """
    stream = traffic_stream(message_stream(spark, source, files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("micro_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/traffic/micro_batch={batch_id}")

    run_stream(stream.writeStream.outputMode("update").foreachBatch(write), f"{out}/_traffic_checkpoint")
    t = spark.read.parquet(f"{out}/traffic")
    w = Window.partitionBy("minute_ms").orderBy(F.col("micro_batch").desc())
    return t.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "minute_ms", "messages", "depth_updates", "bytes_in", "mean_size")
