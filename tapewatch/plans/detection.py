"""The detection cascade over all books and trades, and the recorded batch run.

Cheap stages run on every book; the costly ones only on what passes the
gate: books are scored by the filter, gated books are stress-tested under
every scenario, and rings are looked up only for red-flagged books.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.operators import graph as g
from tapewatch.operators import ml
from tapewatch.operators import orderbook as ob
from tapewatch.operators import stress as st
from tapewatch.operators import verdicts as vd
from tapewatch.operators.cases import account_case_list
from tapewatch.operators.order_history import suspicion_timeline
from tapewatch.plans.filter import FilterRun
from tapewatch.plans.graph import RingInputs, ring_attribution_tables
from tapewatch.plans.stress import max_sale
from tapewatch.session import new_output_dir
from tapewatch.tables import load

DETECT_COLUMNS = ["symbol", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "suspect_id", "prob_spoofing",
                  "avg_risk", "max_risk", "ring_id", "ringleader", "status", "severity"]


SCORE_COLUMNS = ["symbol", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "probability"]


class Cascade:
    """The stages of one detection run; each is built when it is first asked for, and only then reads its tables.

    ``table`` gives an input table by its name.
    """

    def __init__(self, table: Callable[[str], DataFrame], model: PipelineModel, p: Params = DEFAULT):
        self.table, self.model, self.p = table, model, p
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        self._kept.append(df.persist())
        return df

    @cached_property
    def _book_and_counters(self) -> tuple[DataFrame, DataFrame]:
        book, counters = ob.resting_book_and_counters(self.table("order_actions"))
        return self._keep(book), counters

    @property
    def book(self) -> DataFrame:
        return self._book_and_counters[0]

    @property
    def counters(self) -> DataFrame:
        return self._book_and_counters[1]

    @cached_property
    def symbols(self) -> DataFrame:
        return self.table("order_actions").select("symbol").distinct()

    @cached_property
    def features(self) -> DataFrame:
        stats = ob.side_stats(ob.depth_ladder(self.book), self.symbols)
        return self._keep(ob.book_features(stats, self.counters, self.p))

    @cached_property
    def scored(self) -> DataFrame:
        return self._keep(ml.score(self.model, self.features).drop("prediction"))

    @cached_property
    def suspects(self) -> DataFrame:
        return ob.suspect_orders(self.book, self.p)

    @cached_property
    def results(self) -> DataFrame:
        scenarios = self.table("scenarios")
        gated = vd.gate_books(self.scored, self.p.gate_threshold).select("symbol")
        books = st.stress_books(self.book.join(gated, "symbol", "left_semi"), self.counters, self.suspects,
                                max_sale(scenarios, self.p.market_volume))
        return self._keep(st.stress_test(books, scenarios, self.p))

    @cached_property
    def summary(self) -> DataFrame:
        return st.risk_summary(self.results)

    @cached_property
    def top(self) -> DataFrame:
        return st.top_scenarios(self.results)

    @cached_property
    def _ring_inputs(self) -> RingInputs:
        return RingInputs(self.table("executions"))

    @cached_property
    def rings(self) -> DataFrame:
        return self._keep(self._ring_inputs.rings)

    @cached_property
    def shapley(self) -> DataFrame:
        return self._keep(g.shapley_exact(self.rings, self._ring_inputs.trades))

    @cached_property
    def verdicts(self) -> DataFrame:
        leaders = g.ringleaders(self.shapley, g.rank_rings(self.rings, self._ring_inputs.trades))
        top_rings = leaders.filter(F.col("ring_rank") == 1).select("symbol", "ring_id", "ringleader")
        return self._keep(vd.verdicts(self.scored, self.summary, top_rings, self.p))

    @property
    def alerts(self) -> DataFrame:
        return vd.alerts(self.verdicts, self.shapley)

    @property
    def log(self) -> DataFrame:
        return vd.detection_log(self.verdicts, self.rings)

    @property
    def detect(self) -> DataFrame:
        t = (self.features.join(self.suspects.select("symbol", "suspect_id"), "symbol", "left")
             .join(self.verdicts, "symbol"))
        return t.select(*DETECT_COLUMNS)

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()


def cascade(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> Cascade:
    return Cascade(lambda name: load(spark, data_dir, name), model or FilterRun(spark, data_dir).model)


def run_score_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade(spark, data_dir).scored.select(*SCORE_COLUMNS)


def run_gate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return vd.gate_books(cascade(spark, data_dir).scored).select(*SCORE_COLUMNS)


def run_suspicion_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the filter makes of every book at the end of every minute."""
    timeline = suspicion_timeline(load(spark, data_dir, "order_actions"))
    return ml.score(FilterRun(spark, data_dir).model, timeline).select(
        "symbol", "minute_ms", "probe_seq", "spread", "bid_vol", "ask_vol", "imbalance", "cancel_rate", "risk_score",
        "suspect_id", "suspect_volume", "suspect_account", "suspect_pulled", "probability")


def run_account_case_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accounts behind suspected orders and in wash-trading rings, over all symbols."""
    rings = ring_attribution_tables(RingInputs(load(spark, data_dir, "executions")))
    suspects = ob.suspect_orders(ob.apply_cancels(load(spark, data_dir, "order_actions")))
    return account_case_list(suspects, rings["shapley"], rings["leaders"])


def run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade(spark, data_dir).verdicts


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade(spark, data_dir).alerts


def run_detection_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade(spark, data_dir).log


def run_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    return cascade(spark, data_dir).detect


def run_static_surveillance(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            model_path: str | None = None) -> DataFrame:
    """The recorded batch run: every stage written under one run id.

    With ``model_path`` the stored filter is loaded (a missing model is an
    error); otherwise the filter is trained and stored with the run.
    """
    run_id = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
    base = out_dir or new_output_dir(spark, "surveillance")
    run = f"{base}/run_id={run_id}"
    if model_path is not None:
        model, _ = ml.load_filter(model_path)
    else:
        fr = FilterRun(spark, data_dir)
        model = fr.model
        ml.save_filter(model, f"{run}/model", {"num_trees": 80, "max_depth": 8, "seed": 42,
                                               "features": list(ml.FEATURES)})
    c = cascade(spark, data_dir, model)
    stages = {
        "book_snapshots": ob.book_snapshots(c.book, c.counters, c.symbols, c.p),
        "features": c.scored,
        "scenario_results": c.results,
        "risk_summary": c.summary,
        "top_scenarios": c.top,
        "rings": c.rings,
        "shapley_values": c.shapley,
        "verdicts": c.verdicts,
    }
    written = []
    for name, df in stages.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        written.append(name)
    c.alerts.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{base}/alerts")
    c.log.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{base}/detection_log")
    manifest = {"run_id": run_id, "stages": written, "appended": ["alerts", "detection_log"]}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{run}/manifest")
    c.detect.write.mode("overwrite").parquet(f"{run}/detect")
    c.release()
    return spark.read.parquet(f"{run}/detect").select(*DETECT_COLUMNS)
