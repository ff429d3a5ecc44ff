"""The live alert board: every symbol's newest depth book, scored by a stored filter.

Each symbol's events since its last snapshot are kept and replayed whenever more arrive,
so that neither late events nor the cut into micro-batches change a book or its churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.operators import ml
from tapewatch.plans.stress import max_sale
from tapewatch.streaming.detect import detect_batch, follow, kept_rings
from tapewatch.streaming.live_books import book_events, follow_events
from tapewatch.streaming.sources import run_stream

BOARD_COLUMNS = ["symbol", "last_seq", "best_bid", "best_ask", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate",
                 "prob_spoofing", "avg_risk", "max_risk", "ring_id", "ringleader", "status", "severity"]


def run_alert_board(spark: SparkSession, feed_source: str, out: str, filter_path: str, scenarios: DataFrame,
                    executions: DataFrame, files_per_trigger: int | None = 1, p: Params = DEFAULT) -> DataFrame:
    """Follow the feed until it is drained; returns one row per symbol with a two-sided book.

    The filter is loaded from ``filter_path``; a missing one is an error. Each micro-batch
    writes its board rows, alerts with their quotes, detections and flagged books to
    folders of its own, which a repeated batch overwrites. A further run with the same
    ``out`` goes on where the last one stopped.
    """
    model, _ = ml.load_filter(filter_path)
    top_rings, shapley, members = kept_rings(executions)
    scenarios = scenarios.persist()
    largest_sale = max_sale(scenarios, p.market_volume)

    def write(batch: DataFrame, batch_id: int) -> None:
        books = follow_events(batch, batch_id, out, largest_sale).persist()
        # All tables below read the books at once; without this, their tasks would wait for each other.
        books.count()
        two_sided = books.where("best_bid is not null and best_ask is not null")
        found = detect_batch(two_sided, model, scenarios, top_rings, shapley, members, p)
        quotes = two_sided.select("symbol", "best_bid", "best_ask", (F.col("best_ask") - F.col("best_bid")).alias("spread"))
        features = found["scores"].select("symbol", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate")
        board = (books.select("symbol", "last_seq", "best_bid", "best_ask").join(features, "symbol", "left")
                 .join(found["verdicts"], "symbol", "left").select(*BOARD_COLUMNS))
        tables = {"board": board, "alerts": found["alerts"].join(quotes, "symbol"), "detections": found["detections"],
                  "snapshots": found["snapshots"]}
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")
        for kept in (found["scores"], found["verdicts"], books):
            kept.unpersist()

    run_stream(book_events(spark, feed_source, files_per_trigger).writeStream.foreachBatch(write), f"{out}/_checkpoint")
    for kept in (shapley, members, top_rings, scenarios):
        kept.unpersist()
    newest = spark.read.parquet(f"{out}/board").groupBy("symbol").agg(
        F.max_by(F.struct(*BOARD_COLUMNS[1:]), "batch_id").alias("b"))
    return newest.select("symbol", "b.*").where("best_bid is not null and best_ask is not null")


def deliver_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Follow the board's alerts into ``{out}/delivered``, each once, however often this runs.

    A batch that was repeated after a failure may show its alerts in two files; the
    state knows them by batch, symbol and type.
    """
    alerts = follow(spark, out, "alerts").dropDuplicates(["batch_id", "symbol", "type"])
    run_stream(alerts.writeStream.format("parquet").option("path", f"{out}/delivered").outputMode("append"),
               f"{out}/_delivered_checkpoint")
    return spark.read.parquet(f"{out}/delivered")
