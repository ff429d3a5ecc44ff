"""Jobs over the order log: resting books and everything read from them.

Each ``run_*`` function takes a session and the folder holding the input
tables and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import orderbook as ob
from tapewatch.operators.order_history import book_as_of_orders
from tapewatch.tables import load


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "order_actions")


def run_validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.validate_orders(_log(spark, data_dir))


def run_apply_cancels(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.apply_cancels(_log(spark, data_dir))


def run_depth_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.depth_ladder(ob.apply_cancels(_log(spark, data_dir)))


def run_order_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.order_queue(ob.apply_cancels(_log(spark, data_dir)))


def run_top_of_book(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ob.top_of_book(ob.apply_cancels(log), log.select("symbol").distinct())


def run_volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ob.volume_at_price(log, ob.apply_cancels(log))


def run_sweep_book(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ob.sweep_book(log, ob.apply_cancels(log))


def book_inputs(spark: SparkSession, data_dir: str):
    """(log, resting book, counters, symbols, per-symbol side statistics)."""
    log = _log(spark, data_dir)
    book, counters = ob.resting_book_and_counters(log)
    symbols = log.select("symbol").distinct()
    stats = ob.side_stats(ob.depth_ladder(book), symbols)
    return log, book, counters, symbols, stats


def run_book_features(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, counters, _, stats = book_inputs(spark, data_dir)
    return ob.book_features(stats, counters)


def run_depth_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, _, stats = book_inputs(spark, data_dir)
    return ob.depth_imbalance(stats)


def run_book_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, counters, _, stats = book_inputs(spark, data_dir)
    return ob.book_risk(stats, counters)


def run_quiet_books(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    return ob.quiet_books(ob.top_of_book(ob.apply_cancels(log), log.select("symbol").distinct()))


def run_suspect_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ob.suspect_orders(ob.apply_cancels(_log(spark, data_dir))).drop("suspect_seq", "suspect_account")


def run_book_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir)
    book, counters = ob.resting_book_and_counters(log)
    return ob.book_snapshots(book, counters, log.select("symbol").distinct())


def run_book_as_of_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return book_as_of_orders(_log(spark, data_dir))
