"""Wash-trading rings in the per-symbol trade graph, and who leads them.

Accounts are vertices keyed by (symbol, account); a trade is a directed edge
from buyer to seller. Rings are strongly connected components, found with an
iterated forward-colouring / backward-reach scheme made of joins and keyed
aggregates. Attribution uses the closed form of the Shapley value of the
"volume traded inside the coalition" game: every in-ring trade is split
evenly between its two ends, self-trades go in full to their account.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapewatch.operators.folds import sorted_fold
from tapewatch.session import cut_lineage


def valid_trades(executions: DataFrame, *more: str) -> DataFrame:
    """Trades with both sides named, with ``more`` of their columns; copies of a trade_id count once."""
    return (
        executions.filter(F.col("buyer").isNotNull() & F.col("seller").isNotNull())
        .select("trade_id", "symbol", "buyer", "seller", "volume", *more)
        .dropDuplicates(["trade_id"])
    )


def trade_edges(trades: DataFrame) -> DataFrame:
    """Directed buyer-to-seller edges with total volume and trade count."""
    return trades.groupBy("symbol", "buyer", "seller").agg(
        F.sum("volume").cast("long").alias("volume"),
        F.count_distinct("trade_id").alias("trades"),
    )


class _Steps:
    """Materialises the frames of an iterative job.

    Each step is persisted and counted in one job; every ``every`` steps the
    frame is also written to the shared checkpoint folder, which cuts the
    lineage so a lost executor never replays the whole iteration.
    """

    def __init__(self, every: int = 1):
        self.every = every
        self.n = 0
        self.held: list[DataFrame] = []

    def settle(self, df: DataFrame) -> tuple[DataFrame, int]:
        self.n += 1
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.held.append(df)
        if self.n % self.every == 0:
            df = df.checkpoint(eager=True)
        return df, df.count()

    def release(self) -> None:
        for df in self.held:
            df.unpersist()
        self.held.clear()


def distributed_components(edges: DataFrame) -> DataFrame:
    """Label every account with its strongly connected component.

    The label is the smallest account name in the component. Each round
    (1) trims accounts with no incoming or no outgoing edge left, which are
    components of their own; (2) spreads the smallest reachable-from label
    forward to a fixed point, so every account gets the smallest account
    that reaches it; (3) walks backward from each label's own account within
    its colour: what it reaches is exactly that account's component. Found
    components leave the graph and the next round starts. Every step works on
    the frontier of changed rows. Labels only fall and every round removes at
    least one component, so the iteration ends for paths and rings of any length.
    """
    steps = _Steps()
    links = edges.select("symbol", F.col("buyer").alias("src"), F.col("seller").alias("dst")).distinct()
    vertices = (
        links.select("symbol", F.col("src").alias("v"))
        .union(links.select("symbol", F.col("dst").alias("v")))
        .distinct()
    )
    arcs, _ = steps.settle(links.filter(F.col("src") != F.col("dst")))
    active, n_active = steps.settle(vertices)
    done = []
    while n_active:
        # (1) trim sources and sinks of the remaining graph.
        outdeg = arcs.select("symbol", F.col("src").alias("v")).distinct().withColumn("_o", F.lit(True))
        indeg = arcs.select("symbol", F.col("dst").alias("v")).distinct().withColumn("_i", F.lit(True))
        deg = active.join(outdeg, ["symbol", "v"], "left").join(indeg, ["symbol", "v"], "left")
        trimmed, _ = steps.settle(
            deg.filter(F.col("_o").isNull() | F.col("_i").isNull()).select("symbol", "v", F.col("v").alias("c"))
        )
        done.append(cut_lineage(trimmed))
        active, n_active = steps.settle(active.join(trimmed, ["symbol", "v"], "left_anti"))
        if n_active == 0:
            break
        arcs, _ = steps.settle(
            arcs.join(trimmed.select("symbol", F.col("v").alias("src")), ["symbol", "src"], "left_anti")
            .join(trimmed.select("symbol", F.col("v").alias("dst")), ["symbol", "dst"], "left_anti")
        )
        # (2) forward colouring: colour = smallest account reaching v.
        colour = active.select("symbol", "v", F.col("v").alias("c"))
        frontier = colour
        while True:
            pushed = (
                arcs.join(frontier.select("symbol", F.col("v").alias("src"), F.col("c").alias("_c")), ["symbol", "src"])
                .groupBy("symbol", F.col("dst").alias("v")).agg(F.min("_c").alias("_c"))
            )
            merged = colour.join(pushed, ["symbol", "v"], "left").select(
                "symbol", "v",
                F.least("c", F.coalesce("_c", "c")).alias("c"),
                F.coalesce(F.col("_c") < F.col("c"), F.lit(False)).alias("_chg"),
            )
            merged, _ = steps.settle(merged)
            frontier, n_changed = steps.settle(merged.filter("_chg").select("symbol", "v", "c"))
            colour = merged.select("symbol", "v", "c")
            if n_changed == 0:
                break
        # (3) backward reach from each colour's own account, inside the colour.
        coloured_arcs, _ = steps.settle(
            arcs.join(colour.select("symbol", F.col("v").alias("src"), F.col("c").alias("cs")), ["symbol", "src"])
            .join(colour.select("symbol", F.col("v").alias("dst"), F.col("c").alias("cd")), ["symbol", "dst"])
            .filter(F.col("cs") == F.col("cd"))
            .select("symbol", "src", "dst", F.col("cs").alias("c"))
        )
        reached, _ = steps.settle(colour.filter(F.col("v") == F.col("c")))
        frontier = reached
        while True:
            step, n_new = steps.settle(
                coloured_arcs.join(frontier.select("symbol", F.col("v").alias("dst"), "c"), ["symbol", "dst", "c"])
                .select("symbol", F.col("src").alias("v"), "c").distinct()
                .join(reached, ["symbol", "v", "c"], "left_anti")
            )
            if n_new == 0:
                break
            reached, _ = steps.settle(reached.unionByName(step))
            frontier = step
        done.append(cut_lineage(reached))
        active, n_active = steps.settle(active.join(reached, ["symbol", "v"], "left_anti"))
        arcs, _ = steps.settle(
            arcs.join(reached.select("symbol", F.col("v").alias("src")), ["symbol", "src"], "left_anti")
            .join(reached.select("symbol", F.col("v").alias("dst")), ["symbol", "dst"], "left_anti")
        )
    labels = done[0]
    for part in done[1:]:
        labels = labels.unionByName(part)
    labels = cut_lineage(labels)
    steps.release()
    sizes = labels.groupBy("symbol", "c").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, ["symbol", "c"]).select(
        "symbol", F.col("v").alias("account"), F.col("c").alias("component"), F.col("size").cast("long")
    )


COMPONENT_SCHEMA = "symbol string, account string, component string, size bigint"
_COMPONENT_COLS = [c.strip().split(" ")[0] for c in COMPONENT_SCHEMA.split(",")]


def _tarjan(symbol: str, edges: list[tuple[str, str]]) -> list[tuple[str, str, str, int]]:
    """Strongly connected components of one symbol's edges, as rows of ``COMPONENT_SCHEMA``."""
    nodes = sorted({account for edge in edges for account in edge})
    index = {a: i for i, a in enumerate(nodes)}
    adj = [[] for _ in nodes]
    for b, s_ in edges:
        if b != s_:
            adj[index[b]].append(index[s_])
    n = len(nodes)
    order, low, on_stack = [-1] * n, [0] * n, [False] * n
    stack, comp, counter = [], [-1] * n, 0
    for root in range(n):
        if order[root] != -1:
            continue
        work = [(root, 0)]
        while work:
            v, pos = work.pop()
            if pos == 0:
                order[v] = low[v] = counter
                counter += 1
                stack.append(v)
                on_stack[v] = True
            if pos < len(adj[v]):
                work.append((v, pos + 1))
                w = adj[v][pos]
                if order[w] == -1:
                    work.append((w, 0))
                elif on_stack[w]:
                    low[v] = min(low[v], order[w])
                continue
            if low[v] == order[v]:
                members = []
                while True:
                    w = stack.pop()
                    on_stack[w] = False
                    members.append(w)
                    if w == v:
                        break
                label = min(members)
                for w in members:
                    comp[w] = label
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[v])
    sizes = {}
    for c in comp:
        sizes[c] = sizes.get(c, 0) + 1
    return [(symbol, account, nodes[c], sizes[c]) for account, c in zip(nodes, comp)]


def solve_symbols(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Components of many symbols in a row; their edges come sorted by symbol."""
    edges = (edge for pdf in frames for edge in zip(*[pdf[c].tolist() for c in ("symbol", "buyer", "seller")]))
    found = []
    for symbol, own in groupby(edges, key=lambda edge: edge[0]):
        found += _tarjan(symbol, [edge[1:] for edge in own])
        if len(found) >= 50000:
            yield pd.DataFrame(found, columns=_COMPONENT_COLS)
            found = []
    if found:
        yield pd.DataFrame(found, columns=_COMPONENT_COLS)


def strong_components(edges: DataFrame, local_limit: int = 200_000) -> DataFrame:
    """Label every account with its strongly connected component.

    The label is the smallest account name of the component (the node order
    is sorted, so the smallest index is the smallest name). A symbol whose
    graph has at most ``local_limit`` edges is solved exactly in one task by
    an iterative Tarjan pass over its edge list; the limit bounds that task's
    memory. Larger graphs go through :func:`distributed_components`, which
    never gathers a graph in one place.
    """
    links = edges.select("symbol", "buyer", "seller")
    sizes = links.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    sized = links.join(sizes, "symbol")
    small = sized.filter(F.col("_n") <= local_limit).drop("_n")
    large = sized.filter(F.col("_n") > local_limit).drop("_n")
    local = sorted_fold(small, ["symbol"], [], solve_symbols, COMPONENT_SCHEMA)
    if local_limit is not None and large.isEmpty():
        return local
    return local.unionByName(distributed_components(large))


def wash_rings(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Components of two or more accounts, or one account trading with itself."""
    self_traders = edges.filter(F.col("buyer") == F.col("seller")).select(
        "symbol", F.col("buyer").alias("account")
    ).distinct().withColumn("_self", F.lit(True))
    tagged = components.join(self_traders, ["symbol", "account"], "left")
    in_ring = tagged.filter((F.col("size") >= 2) | F.col("_self").isNotNull())
    return in_ring.groupBy("symbol", F.col("component").alias("ring_id")).agg(
        F.sort_array(F.collect_list("account")).alias("members"),
        F.count(F.lit(1)).alias("size"),
    )


def ring_membership(rings: DataFrame) -> DataFrame:
    """(symbol, ring_id, account) for every ring member."""
    return rings.select("symbol", "ring_id", F.explode("members").alias("account"))


def in_ring_trades(trades: DataFrame, members: DataFrame) -> DataFrame:
    """Valid trades whose buyer and seller are members of the same ring."""
    b = members.select("symbol", F.col("account").alias("buyer"), F.col("ring_id"))
    s = members.select("symbol", F.col("account").alias("seller"), F.col("ring_id").alias("_rs"))
    return (
        trades.join(b, ["symbol", "buyer"]).join(s, ["symbol", "seller"])
        .filter(F.col("ring_id") == F.col("_rs")).drop("_rs")
    )


def rank_rings(rings: DataFrame, trades: DataFrame) -> DataFrame:
    """Volume traded inside each ring, ranked within its symbol (1 = largest)."""
    inside = in_ring_trades(trades, ring_membership(rings))
    vol = inside.groupBy("symbol", "ring_id").agg(
        F.sum("volume").cast("long").alias("volume"), F.count_distinct("trade_id").alias("trades")
    )
    t = rings.select("symbol", "ring_id").join(vol, ["symbol", "ring_id"], "left").fillna(0, ["volume", "trades"])
    w = Window.partitionBy("symbol").orderBy(F.col("volume").desc(), F.col("ring_id"))
    return t.select("symbol", "ring_id", "volume", "trades", F.row_number().over(w).cast("int").alias("rank"))


def _member_touch(rings: DataFrame, trades: DataFrame) -> DataFrame:
    """Per member: volume of its in-ring trades with others, and of self-trades."""
    inside = in_ring_trades(trades, ring_membership(rings))
    ends = inside.select(
        "symbol", "ring_id", "volume",
        F.explode(F.array_distinct(F.array("buyer", "seller"))).alias("account"),
        (F.col("buyer") == F.col("seller")).alias("_self"),
    )
    return ends.groupBy("symbol", "ring_id", "account").agg(
        F.sum(F.when(~F.col("_self"), F.col("volume")).otherwise(0)).cast("long").alias("pair_volume"),
        F.sum(F.when(F.col("_self"), F.col("volume")).otherwise(0)).cast("long").alias("self_volume"),
    )


def shapley_exact(rings: DataFrame, trades: DataFrame) -> DataFrame:
    """Each member's exact Shapley share of its ring's internal volume."""
    touch = _member_touch(rings, trades)
    return ring_membership(rings).join(touch, ["symbol", "ring_id", "account"], "left").select(
        "symbol", "ring_id", "account",
        (F.coalesce("pair_volume", F.lit(0)) / 2.0 + F.coalesce("self_volume", F.lit(0))).alias("shapley_value"),
    )


def coalition_volume(rings: DataFrame, trades: DataFrame) -> DataFrame:
    """Value of each whole ring, and of each ring minus one member.

    Leaving a member out removes exactly the in-ring trades it takes part in,
    so both values follow from per-member totals with no subset enumeration.
    """
    ranked = rank_rings(rings, trades).select("symbol", "ring_id", F.col("volume").alias("_ring"))
    touch = _member_touch(rings, trades)
    whole = ranked.select("symbol", "ring_id", F.lit(None).cast("string").alias("left_out"),
                          F.col("_ring").alias("volume"))
    minus = (
        ring_membership(rings).join(touch, ["symbol", "ring_id", "account"], "left")
        .join(ranked, ["symbol", "ring_id"])
        .select(
            "symbol", "ring_id", F.col("account").alias("left_out"),
            (F.col("_ring") - F.coalesce("pair_volume", F.lit(0)) - F.coalesce("self_volume", F.lit(0)))
            .cast("long").alias("volume"),
        )
    )
    return whole.unionByName(minus)


def shapley_sampled(rings: DataFrame, trades: DataFrame, permutations: int = 3000, seed: int = 42) -> DataFrame:
    """Mean marginal contribution over reproducible random member orderings.

    Ordering ``p`` of a ring ranks members by a 64-bit hash of (seed, ring,
    p, account). A member's marginal contribution in an ordering is the
    volume of its in-ring trades with members placed before it, plus its
    self-trades; so each trade between two members is credited, per ordering,
    to whichever end comes later. Work is one row per (in-ring edge,
    ordering), reduced by a keyed sum: it grows with edges, never with pairs
    of members.
    """
    inside = in_ring_trades(trades, ring_membership(rings))
    pair_edges = inside.filter(F.col("buyer") != F.col("seller")).groupBy(
        "symbol", "ring_id", "buyer", "seller"
    ).agg(F.sum("volume").alias("volume"))
    draws = pair_edges.select("*", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))).alias("p"))
    hb = F.xxhash64(F.lit(seed), "symbol", "ring_id", "p", "buyer")
    hs = F.xxhash64(F.lit(seed), "symbol", "ring_id", "p", "seller")
    later = F.when(F.struct(hb, F.col("buyer")) > F.struct(hs, F.col("seller")), F.col("buyer")).otherwise(F.col("seller"))
    credited = draws.groupBy("symbol", "ring_id", later.alias("account")).agg(
        F.sum("volume").alias("_credit")
    )
    selfs = inside.filter(F.col("buyer") == F.col("seller")).groupBy(
        "symbol", "ring_id", F.col("buyer").alias("account")
    ).agg(F.sum("volume").alias("_self"))
    return (
        ring_membership(rings)
        .join(credited, ["symbol", "ring_id", "account"], "left")
        .join(selfs, ["symbol", "ring_id", "account"], "left")
        .select(
            "symbol", "ring_id", "account",
            F.round(F.coalesce("_credit", F.lit(0)) / F.lit(float(permutations)) + F.coalesce("_self", F.lit(0)), 6)
            .alias("shapley_value"),
        )
    )


def ringleaders(shapley: DataFrame, ranked: DataFrame) -> DataFrame:
    """The member with the highest value in each ring; ties by account."""
    best = shapley.groupBy("symbol", "ring_id").agg(
        F.min_by(F.struct("account", "shapley_value"), F.struct((-F.col("shapley_value")).alias("nv"), "account")).alias("x")
    )
    return best.join(ranked, ["symbol", "ring_id"]).select(
        "symbol", "ring_id", F.col("x.account").alias("ringleader"), F.col("x.shapley_value").alias("value"),
        F.col("volume").alias("ring_volume"),
        F.when(F.col("volume") != 0, F.col("x.shapley_value") / F.col("volume")).alias("share"),
        F.col("rank").alias("ring_rank"),
    )


def ring_attribution(shapley: DataFrame, ranked: DataFrame, leaders: DataFrame) -> DataFrame:
    """Every ring member with its value, share of ring volume and leader flag."""
    return (
        shapley.join(ranked.select("symbol", "ring_id", F.col("rank").alias("ring_rank"),
                                   F.col("volume").alias("ring_volume")), ["symbol", "ring_id"])
        .join(leaders.select("symbol", "ring_id", "ringleader"), ["symbol", "ring_id"], "left")
        .select(
            "symbol", "ring_id", "ring_rank", "ring_volume", "account", "shapley_value",
            F.when(F.col("ring_volume") != 0, F.col("shapley_value") / F.col("ring_volume")).alias("share"),
            F.coalesce(F.col("account") == F.col("ringleader"), F.lit(False)).alias("is_leader"),
        )
    )
