"""Jobs over the trades table: edges, components, rings and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapewatch.operators import graph as g
from tapewatch.tables import load


class RingInputs:
    """Valid trades, edges, components and rings of one trades table.

    Components come out of an iterative job; they are computed once and
    reused by every query that needs rings.
    """

    def __init__(self, executions: DataFrame):
        self.trades = g.valid_trades(executions)
        self.edges = g.trade_edges(self.trades)
        self._components = None
        self._rings = None

    @property
    def components(self) -> DataFrame:
        if self._components is None:
            self._components = g.strong_components(self.edges).persist()
        return self._components

    @property
    def rings(self) -> DataFrame:
        if self._rings is None:
            self._rings = g.wash_rings(self.components, self.edges).persist()
        return self._rings


def ring_inputs(spark: SparkSession, data_dir: str) -> RingInputs:
    return RingInputs(load(spark, data_dir, "executions"))


def run_trade_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_inputs(spark, data_dir).edges


def run_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_inputs(spark, data_dir).components


def run_wash_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ring_inputs(spark, data_dir).rings


def run_rank_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ring_inputs(spark, data_dir)
    return g.rank_rings(r.rings, r.trades)


def run_coalition_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ring_inputs(spark, data_dir)
    return g.coalition_volume(r.rings, r.trades)


def run_shapley_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ring_inputs(spark, data_dir)
    return g.shapley_exact(r.rings, r.trades)


def run_shapley_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ring_inputs(spark, data_dir)
    return g.shapley_sampled(r.rings, r.trades)


def run_ringleaders(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ring_inputs(spark, data_dir)
    return g.ringleaders(g.shapley_exact(r.rings, r.trades), g.rank_rings(r.rings, r.trades))


def ring_attribution_tables(r: RingInputs) -> dict[str, DataFrame]:
    ranked = g.rank_rings(r.rings, r.trades)
    shap = g.shapley_exact(r.rings, r.trades)
    leaders = g.ringleaders(shap, ranked)
    return {
        "rings": r.rings,
        "ranked": ranked,
        "shapley": shap,
        "leaders": leaders,
        "attribution": g.ring_attribution(shap, ranked, leaders),
    }
