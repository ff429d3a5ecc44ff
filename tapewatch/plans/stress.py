"""Jobs that stress-test suspicious books under the scenario table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.operators import orderbook as ob
from tapewatch.operators import stress as st
from tapewatch.session import new_output_dir
from tapewatch.tables import load


def max_sale(scenarios: DataFrame, default: int) -> int:
    """Largest market order any scenario sells (bounds book trimming)."""
    m = scenarios.agg(F.max("market_volume")).first()[0]
    return int(max(m or 0, default))


def suspicious_books(spark: SparkSession, data_dir: str, scenarios: DataFrame | None = None,
                     symbols: DataFrame | None = None, require_suspect: bool = True) -> DataFrame:
    """Two-sided books (with a suspect by default) ready for stress scoring."""
    log = load(spark, data_dir, "order_actions")
    book, counters = ob.resting_book_and_counters(log)
    if symbols is not None:
        book = book.join(symbols.select("symbol"), "symbol", "left_semi")
    sus = ob.suspect_orders(book)
    limit = max_sale(scenarios, st.DEFAULT.market_volume) if scenarios is not None else st.DEFAULT.market_volume
    return st.stress_books(book, counters, sus, limit, require_suspect=require_suspect)


def _scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "scenarios")


def run_perturb_books(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = _scenarios(spark, data_dir)
    return st.perturb_books(suspicious_books(spark, data_dir, sc, require_suspect=False), sc)


def run_settled_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.settled_risk(suspicious_books(spark, data_dir))


def run_adversarial_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.adversarial_risk(suspicious_books(spark, data_dir))


def run_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    sc = _scenarios(spark, data_dir)
    return st.stress_test(suspicious_books(spark, data_dir, sc), sc)


def run_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.risk_summary(run_stress_test(spark, data_dir))


def run_top_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.top_scenarios(run_stress_test(spark, data_dir))


def run_hashed_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash draws for every scenario id of the scenario table."""
    return st.hashed_scenarios(_scenarios(spark, data_dir).select("scenario_id"))


def run_stress_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-scenario results and top five written; per-book summaries returned."""
    sc = _scenarios(spark, data_dir)
    books = suspicious_books(spark, data_dir, sc).persist()
    results = st.stress_test(books, sc)
    out = out_dir or new_output_dir(spark, "stress")
    results.write.mode("overwrite").parquet(f"{out}/scenario_results")
    written = spark.read.parquet(f"{out}/scenario_results")
    st.top_scenarios(written).write.mode("overwrite").parquet(f"{out}/top_scenarios")
    base = st.adversarial_risk(books).select("symbol", "book_risk", "adversarial_risk")
    summary = st.risk_summary(written).join(base, "symbol")
    summary.write.mode("overwrite").parquet(f"{out}/risk_summary")
    books.unpersist()
    return spark.read.parquet(f"{out}/risk_summary").select(
        "symbol", "book_risk", "adversarial_risk", "scenarios", "avg_risk", "max_risk", "min_risk", "std_risk",
        "p95_risk", "total_risk")
