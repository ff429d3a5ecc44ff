"""Stress scoring of suspicious books under perturbation scenarios.

A book's bid queue is an array of orders in priority order; three moves
change it: ``C`` cancels the suspect, ``W`` sells the market volume, ``T``
sells exactly the best bid level. The risk a suspect can guarantee over
three moves is a fixed min/max expression over 14 reachable states, so the
whole search is a sequence of column projections: every state is derived
once from its parent with array higher-order functions, then scored.
Scenarios are joined to books as a broadcast nested-loop join, so each book
is scored under every scenario without shuffling the expanded rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.config import DEFAULT, Params
from tapewatch.functions.numeric import round_half_even
from tapewatch.operators.orderbook import risk_score

ORDER = "struct<price:double,volume:bigint,sus:boolean>"
LEVEL = "struct<price:double,volume:bigint>"
KEPT = "array<struct<side:string,price:double,volume:bigint>>"
# Scenario tables up to this many rows are broadcast to every book task.
SCENARIO_BROADCAST_LIMIT = 100_000


def round_scaled(x: Column, decimals: int) -> Column:
    """Round half away from zero on the scaled double (as C's ``round``)."""
    scale = float(10**decimals)
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


# ---------------------------------------------------------------- books


def stress_books(book: DataFrame, counters: DataFrame, suspects: DataFrame | None,
                 max_sale: Column | int, require_suspect: bool = True) -> DataFrame:
    """One row per two-sided book with its bid queue and five best ask levels.

    The bid queue is trimmed without changing any score: the moves remove at
    most ``max_sale`` of non-suspect volume, two whole levels and the
    suspect, and scores read only the five best remaining levels, so orders
    beyond eight levels past the one that covers ``max_sale`` never matter.
    The suspect itself is always kept.
    """
    sus = (suspects.select("symbol", "suspect_id", "suspect_seq") if suspects is not None
           else book.select("symbol").distinct().withColumns(
               {c: F.lit(None).cast("long") for c in ("suspect_id", "suspect_seq")}))
    bids = book.filter(F.col("side") == "BID").join(sus, "symbol", "left")
    wq = Window.partitionBy("symbol").orderBy(F.col("price").desc(), "seq", "order_id")
    is_sus = F.coalesce(F.col("seq") == F.col("suspect_seq"), F.lit(False))
    ranked = bids.select(
        "symbol", "price", "volume", "seq", "order_id", is_sus.alias("sus"),
        F.dense_rank().over(Window.partitionBy("symbol").orderBy(F.col("price").desc())).alias("lvl"),
        F.sum(F.when(~is_sus, F.col("volume")).otherwise(0)).over(
            wq.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum_ns"),
    )
    limit = F.lit(max_sale) if isinstance(max_sale, int) else max_sale
    cover = ranked.groupBy("symbol").agg(
        F.coalesce(F.min(F.when(F.col("cum_ns") >= limit, F.col("lvl"))), F.max("lvl")).alias("_cover")
    )
    kept = ranked.join(cover, "symbol").filter((F.col("lvl") <= F.col("_cover") + 8) | F.col("sus"))
    bid_q = kept.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("price")).alias("k"), "seq", "order_id",
                                             "price", "volume", "sus"))).alias("_q"),
        F.max(F.col("sus").cast("int")).alias("_has_sus"),
    ).select(
        "symbol",
        F.transform("_q", lambda o: F.struct(o["price"], o["volume"], o["sus"])).cast(f"array<{ORDER}>").alias("bids"),
        (F.col("_has_sus") == 1).alias("has_suspect"),
    )
    asks = book.filter(F.col("side") == "ASK").groupBy("symbol", "price").agg(F.sum("volume").alias("volume"))
    top5 = asks.withColumn("_r", F.row_number().over(Window.partitionBy("symbol").orderBy("price"))).filter("_r <= 5")
    ask_q = top5.groupBy("symbol").agg(
        F.array_sort(F.collect_list(F.struct("price", F.col("volume").cast("long").alias("volume")))).alias("asks")
    )
    out = bid_q.join(ask_q, "symbol").join(counters, "symbol").join(sus, "symbol", "left")
    if require_suspect:
        out = out.filter("has_suspect")
    return out.select("symbol", "suspect_id", "bids", F.col("asks").cast(f"array<{LEVEL}>").alias("asks"),
                      F.col("n_added").cast("long").alias("n_added"),
                      F.col("n_removed").cast("long").alias("n_removed"))


# ---------------------------------------------------------------- noise


def _insert(arr: Column, item: Column, price: Column) -> Column:
    """Insert ``item`` behind every element priced at or above ``price``."""
    return F.concat(F.filter(arr, lambda o: o["price"] >= price), F.array(item),
                    F.filter(arr, lambda o: o["price"] < price))


def _insert_ask(arr: Column, item: Column, price: Column) -> Column:
    return F.concat(F.filter(arr, lambda o: o["price"] <= price), F.array(item),
                    F.filter(arr, lambda o: o["price"] > price))


def add_noise(df: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Apply each row's noise orders in array order to its book.

    Before each noise order the current best prices are re-read. A bid is
    placed in ``[floor x b, b]`` and an ask in ``[a, cap x a]`` at fraction
    ``u``, rounded to ``noise_decimals`` (ties to even); one that would cross
    is skipped, the rest join the back of their level and count as added.
    """
    init = F.struct(
        F.col("bids").alias("bids"), F.col("asks").alias("asks"), F.col("n_added").alias("n_added"),
        F.array().cast(KEPT).alias("kept"), F.lit(0).alias("skipped"),
    )

    def step(acc: Column, x: Column) -> Column:
        b = F.get(acc["bids"], 0)["price"]
        a = F.get(acc["asks"], 0)["price"]
        lo_b = F.when(b > 0, b * p.noise_bid_floor).otherwise(F.lit(95.0))
        hi_b = F.when(b > 0, b).otherwise(F.lit(100.0))
        lo_a = F.when(a > 0, a).otherwise(F.lit(110.0))
        hi_a = F.when(a > 0, a * p.noise_ask_cap).otherwise(F.lit(115.0))
        is_bid = x["side"] == "BID"
        price = round_half_even(
            F.when(is_bid, lo_b + (hi_b - lo_b) * x["u"]).otherwise(lo_a + (hi_a - lo_a) * x["u"]),
            p.noise_decimals,
        )
        crosses = F.when(is_bid, F.coalesce((a > 0) & (price >= a), F.lit(False))).otherwise(
            F.coalesce((b > 0) & (price <= b), F.lit(False)))
        order = F.struct(price.alias("price"), x["volume"].alias("volume"), F.lit(False).alias("sus"))
        level = F.struct(price.alias("price"), x["volume"].alias("volume"))
        kept = F.struct(
            F.when(is_bid, _insert(acc["bids"], order, price)).otherwise(acc["bids"]).alias("bids"),
            F.when(is_bid, acc["asks"]).otherwise(_insert_ask(acc["asks"], level, price)).alias("asks"),
            (acc["n_added"] + 1).alias("n_added"),
            F.concat(acc["kept"], F.array(F.struct(x["side"].alias("side"), price.alias("price"),
                                                   x["volume"].alias("volume")))).alias("kept"),
            acc["skipped"].alias("skipped"),
        )
        skipped = acc.withField("skipped", acc["skipped"] + 1)
        return F.when(crosses, skipped).otherwise(kept)

    return df.withColumn("_nz", F.aggregate(F.coalesce("noise", F.array()), init, step)).select(
        *[c for c in df.columns if c not in ("bids", "asks", "n_added")],
        F.col("_nz.bids").alias("bids"), F.col("_nz.asks").alias("asks"),
        F.col("_nz.n_added").alias("n_added"), F.col("_nz.kept").alias("kept"),
        F.col("_nz.skipped").alias("skipped"),
    )


# ---------------------------------------------------------------- moves and scores


def _top5_sql(arr: str) -> str:
    """Total volume of the five best distinct prices of a priority-ordered array."""
    n = "CASE WHEN o.price = acc.last THEN acc.n ELSE acc.n + 1 END"
    return (f"aggregate({arr}, named_struct('n', 0, 'last', CAST(NULL AS DOUBLE), 'sum', CAST(0 AS BIGINT)), "
            f"(acc, o) -> named_struct('n', {n}, 'last', o.price, "
            f"'sum', CASE WHEN {n} <= 5 THEN acc.sum + o.volume ELSE acc.sum END)).sum")


def _sell_fold_sql(src: str, volume: str) -> str:
    """How many orders a market sell of ``volume`` consumes, and what is left of the next."""
    return (f"aggregate({src}.bids, named_struct('rem', CAST({volume} AS BIGINT), 'k', 0, 'part', CAST(-1 AS BIGINT)), "
            "(acc, o) -> CASE WHEN acc.rem <= 0 THEN acc "
            "WHEN acc.rem >= o.volume THEN named_struct('rem', acc.rem - o.volume, 'k', acc.k + 1, 'part', acc.part) "
            "ELSE named_struct('rem', CAST(0 AS BIGINT), 'k', acc.k, 'part', o.volume - acc.rem) END)")


def _sold_sql(src: str, acc: str) -> str:
    """The state after a sell: consumed orders dropped, the next one reduced."""
    return (f"named_struct('bids', transform(slice({src}.bids, {acc}.k + 1, greatest(size({src}.bids) - {acc}.k, 0)), "
            f"(o, i) -> CASE WHEN i = 0 AND {acc}.part >= 0 "
            f"THEN named_struct('price', o.price, 'volume', {acc}.part, 'sus', o.sus) ELSE o END), "
            f"'nr', {src}.nr + {acc}.k)")


def _best_level_sql(src: str) -> str:
    return (f"coalesce(aggregate(filter({src}.bids, o -> o.price = get({src}.bids, 0).price), CAST(0 AS BIGINT), "
            "(a, o) -> a + o.volume), CAST(0 AS BIGINT))")


def _cancel_sql(src: str) -> str:
    return (f"named_struct('bids', filter({src}.bids, o -> NOT o.sus), "
            f"'nr', {src}.nr + CASE WHEN exists({src}.bids, o -> o.sus) THEN 1 ELSE 0 END)")


class _States:
    """Builds the move states of each row as staged SQL projections.

    States are added breadth-first: every projection derives all states
    whose parent already exists, so the 14 states need a handful of stages.
    """

    def __init__(self, df: DataFrame, p: Params):
        self.df = df
        self.p = p
        self.pending: dict[str, str] = {}
        self.drop: set[str] = set()
        self.sells: dict[str, str] = {}

    def flush(self) -> None:
        if self.pending:
            keep = [f"`{c}`" for c in self.df.columns if c not in self.drop]
            self.df = self.df.selectExpr(*keep, *[f"{e} AS {n}" for n, e in self.pending.items()])
            self.pending = {}
            self.drop = set()

    def _need(self, *names: str) -> None:
        if any(n in self.pending for n in names):
            self.flush()

    def base(self) -> None:
        self.pending["s"] = "named_struct('bids', bids, 'nr', n_removed)"

    def cancel(self, src: str, dst: str) -> None:
        self._need(src)
        self.pending[dst] = _cancel_sql(src)

    def sell(self, src: str, dst: str, volume_sql: str) -> None:
        self._need(src)
        self.pending[f"_{dst}_acc"] = _sell_fold_sql(src, volume_sql)
        self.sells[dst] = src

    def sell_best_level(self, src: str, dst: str) -> None:
        self._need(src)
        self.sell(src, dst, _best_level_sql(src))

    def finish_sell(self, dst: str) -> None:
        acc = f"_{dst}_acc"
        self._need(acc)
        self.pending[dst] = _sold_sql(self.sells.pop(dst), acc)
        self.drop.add(acc)

    def score_sql(self, st: str) -> tuple[str, str, str]:
        """(E, quiet, suspect gone) of a state, as SQL."""
        p = self.p
        bb, ba = f"get({st}.bids, 0).price", "get(asks, 0).price"
        b5 = _top5_volume_col(st)
        imb = f"(CASE WHEN {b5} + _a5 = 0 THEN 0.0 ELSE abs({b5} - _a5) / ({b5} + _a5) END)"
        cancel = f"coalesce(try_divide(CAST({st}.nr AS DOUBLE), CAST(n_added AS DOUBLE)), 0.0)"
        e = (f"CASE WHEN {bb} IS NULL AND {ba} IS NULL THEN 0.0 "
             f"WHEN {bb} IS NULL OR {ba} IS NULL THEN {p.one_sided_score} "
             f"WHEN {bb} >= {ba} THEN {p.crossed_score} "
             f"ELSE {p.spread_weight} * ({ba} - {bb}) + {p.imbalance_weight} * {imb} + {p.cancel_weight} * {cancel} END")
        quiet = f"({bb} IS NULL OR {ba} IS NULL OR ({ba} - {bb}) >= {p.quiet_spread})"
        gone = f"(NOT exists({st}.bids, o -> o.sus))"
        return e, quiet, gone


def _top5_volume_col(st: str) -> str:
    return f"_b5_{st}"


def _with_risks(df: DataFrame, volume: Column, p: Params) -> DataFrame:
    """Adds book_risk, settled_risk and adversarial_risk columns."""
    st = _States(df.withColumn("_mv", volume).selectExpr("*", f"{_top5_sql('asks')} AS _a5"), p)
    st.base()
    st.sell_best_level("s", "sT")
    st.cancel("s", "sC")
    st.sell("s", "sW", "_mv")
    st.finish_sell("sT")
    st.finish_sell("sW")
    st.sell_best_level("sC", "sCT")
    st.sell("sC", "sCW", "_mv")
    st.cancel("sT", "sTC")
    st.sell_best_level("sW", "sWT")
    st.cancel("sW", "sWC")
    st.finish_sell("sCT")
    st.finish_sell("sCW")
    st.finish_sell("sWT")
    st.sell_best_level("sTC", "sTCT")
    st.sell_best_level("sWC", "sWCT")
    st.sell_best_level("sCW", "sCWT")
    st.cancel("sWT", "sWTC")
    st.finish_sell("sTCT")
    st.finish_sell("sWCT")
    st.finish_sell("sCWT")
    st.sell_best_level("sWTC", "sWTCT")
    st.finish_sell("sWTCT")
    st.flush()
    names = ["s", "sT", "sTC", "sTCT", "sC", "sCT", "sW", "sWT", "sWTC", "sWTCT", "sWC", "sWCT", "sCW", "sCWT"]
    # Top-five bid volume of every state first, then the scores that read it.
    staged = st.df.selectExpr("*", *[f"{_top5_sql(n + '.bids')} AS {_top5_volume_col(n)}" for n in names])
    cols = []
    for n in names:
        e, q, g = st.score_sql(n)
        cols += [f"{e} AS E_{n}", f"{q} AS q_{n}", f"{g} AS g_{n}"]
    scored = staged.selectExpr(*[f"`{c}`" for c in df.columns], *cols)

    def q2(z: str, zt: str) -> str:
        return f"CASE WHEN q_{z} THEN E_{z} ELSE least(E_{z}, E_{zt}) END"

    def m(y: str, yc: str, yct: str) -> str:
        return f"CASE WHEN q_{y} OR g_{y} THEN E_{y} ELSE greatest(E_{y}, {q2(yc, yct)}) END"

    def qx(x: str, inner: str) -> str:
        return f"CASE WHEN q_{x} THEN E_{x} ELSE least(E_{x}, {inner}) END"

    Q = {
        "s": qx("s", m("sT", "sTC", "sTCT")),
        "C": qx("sC", "E_sCT"),
        "W": qx("sW", m("sWT", "sWTC", "sWTCT")),
        "WC": qx("sWC", "E_sWCT"),
        "CW": qx("sCW", "E_sCWT"),
    }
    staged_q = scored.selectExpr("*", *[f"{e} AS held_{k}" for k, e in Q.items()])
    risk = "greatest(least(greatest(held_s, held_C), greatest(held_W, held_WC)), least(held_C, held_CW))"
    return staged_q.selectExpr(*[f"`{c}`" for c in df.columns], "E_s AS book_risk", "q_s AS quiet",
                               "held_s AS settled_risk", f"{risk} AS adversarial_risk")


# ---------------------------------------------------------------- public jobs


def _spread_books(books: DataFrame) -> DataFrame:
    """Spread book rows over the cluster before they fan out to scenarios.

    A few small book rows expand into books x scenarios rows of work, so the
    books are hash-distributed over an explicit partition count that the
    adaptive planner keeps, instead of riding in one tiny partition.
    """
    spark = books.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return books.repartition(n, "symbol")


def with_scenarios(books: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Every book crossed with every scenario.

    The scenario table is broadcast once its row count is checked against
    ``SCENARIO_BROADCAST_LIMIT``; beyond it the product is planned without a
    broadcast.
    """
    sc = scenarios.select("scenario_id", "market_volume", "noise")
    n = sc.count()
    right = F.broadcast(sc) if n <= SCENARIO_BROADCAST_LIMIT else sc
    return _spread_books(books).crossJoin(right)


def perturb_books(books: DataFrame, scenarios: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """One perturbed copy of every two-sided book per scenario."""
    noisy = add_noise(with_scenarios(books, scenarios), p)
    return noisy.select("symbol", "scenario_id", "market_volume", "n_added",
                        F.col("kept").cast(KEPT).alias("kept"), F.col("skipped").cast("int").alias("skipped"))


def book_risks(books: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Unperturbed risk, settled risk and adversarial risk of every book."""
    base = books.withColumn("market_volume", F.lit(p.market_volume).cast("long"))
    return _with_risks(base, F.col("market_volume"), p)


def settled_risk(books: DataFrame, p: Params = DEFAULT) -> DataFrame:
    r = book_risks(books, p)
    return r.select("symbol", "suspect_id", "book_risk", "quiet", "settled_risk")


def adversarial_risk(books: DataFrame, p: Params = DEFAULT) -> DataFrame:
    r = book_risks(books, p)
    return r.select("symbol", "suspect_id", "book_risk", "settled_risk", "adversarial_risk")


def stress_test(books: DataFrame, scenarios: DataFrame, p: Params = DEFAULT) -> DataFrame:
    """Adversarial risk of every suspicious book under every scenario."""
    noisy = add_noise(with_scenarios(books, scenarios), p)
    scored = _with_risks(noisy, F.col("market_volume"), p)
    return scored.select("symbol", "scenario_id", "market_volume",
                         F.size("kept").cast("int").alias("noise_kept"),
                         F.col("adversarial_risk").alias("risk_score"))


def risk_summary(results: DataFrame) -> DataFrame:
    """Count, mean, extremes, sample deviation and nearest-rank p95 per book."""
    agg = results.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("scenarios"),
        F.avg("risk_score").alias("avg_risk"),
        F.max("risk_score").alias("max_risk"),
        F.min("risk_score").alias("min_risk"),
        F.stddev_samp("risk_score").alias("std_risk"),
        F.percentile_disc(0.95).withinGroup(F.col("risk_score")).alias("p95_risk")
        if hasattr(F, "percentile_disc") else F.expr("percentile_disc(0.95) within group (order by risk_score)").alias("p95_risk"),
        F.sum("risk_score").alias("total_risk"),
    )
    return agg.select(
        "symbol", "scenarios",
        *[round_scaled(F.col(c), 2).alias(c) for c in ("avg_risk", "max_risk", "min_risk", "std_risk", "p95_risk")],
        "total_risk",
    )


def top_scenarios(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` riskiest scenarios of each book by 2-decimal risk, ties by id."""
    rounded = results.select("symbol", "scenario_id", "market_volume",
                             round_scaled(F.col("risk_score"), 2).alias("risk_score"))
    w = Window.partitionBy("symbol").orderBy(F.col("risk_score").desc(), "scenario_id")
    return rounded.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k).select(
        "symbol", "rank", "scenario_id", "risk_score", "market_volume")


def hashed_scenarios(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Scenario draws that are a function of (seed, scenario_id, position) only.

    ``ids`` holds the scenario ids to draw; each value comes from an md5
    hash of the seed, the id, the position and a tag, so rows never depend
    on partitioning and a larger id range extends a smaller one.
    """
    from tapewatch.functions.numeric import hash_int, hash_unit

    sid = F.col("scenario_id")
    count = hash_int(1, 5, F.lit(seed), sid, F.lit("count"))
    noise = F.transform(
        F.sequence(F.lit(0), (count - 1).cast("int")),
        lambda j: F.struct(
            F.when(hash_unit(F.lit(seed), sid, j, F.lit("side")) < 0.5, F.lit("BID")).otherwise(F.lit("ASK")).alias("side"),
            hash_unit(F.lit(seed), sid, j, F.lit("u")).alias("u"),
            hash_int(10, 500, F.lit(seed), sid, j, F.lit("volume")).alias("volume"),
        ),
    )
    return ids.select(
        sid.cast("long").alias("scenario_id"),
        hash_int(500, 2000, F.lit(seed), sid, F.lit("market_volume")).alias("market_volume"),
        noise.cast("array<struct<side:string,u:double,volume:bigint>>").alias("noise"),
    )
