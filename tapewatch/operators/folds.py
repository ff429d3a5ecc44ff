"""Ordered folds over keyed, sorted streams of rows.

Two jobs are sequential by nature: price-time matching of an order log and
replay of a depth feed whose updates can cross the book. Both run as a
streaming fold: rows are hash-partitioned by their key, sorted inside each
partition, and a Python function walks the partition's Arrow batches in
order, holding only the live book of the current key. Memory is bounded by
the book, not by the length of a key's history, and the output is one row
per input event.
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tapewatch.session import ship_package


def sorted_fold(df: DataFrame, keys: list[str], order: list[str], fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                schema: str) -> DataFrame:
    """Run ``fn`` over each partition's rows, sorted by ``keys`` then ``order``.

    The partition count is explicit so that the adaptive planner does not
    merge partitions after the shuffle; every key stays within one partition.
    """
    spark = df.sparkSession
    ship_package(spark)
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, *keys).sortWithinPartitions(*keys, *order).mapInPandas(fn, schema)


def snap(price: float, decimals: int = 8) -> float:
    """Round half away from zero at ``decimals`` places on the scaled value."""
    scale = 10.0**decimals
    v = price * scale
    f = math.floor(v)
    r = f + 1.0 if v - f >= 0.5 else f
    return r / scale


class _Side:
    """One side of a book: price levels with FIFO queues and a lazy heap."""

    def __init__(self, is_bid: bool):
        self.is_bid = is_bid
        self.levels: dict[float, deque] = {}
        self.heap: list[float] = []

    def best(self) -> float | None:
        while self.heap:
            p = -self.heap[0] if self.is_bid else self.heap[0]
            if p in self.levels:
                return p
            heapq.heappop(self.heap)
        return None

    def push(self, price: float, entry: list) -> None:
        q = self.levels.get(price)
        if q is None:
            q = deque()
            self.levels[price] = q
            heapq.heappush(self.heap, -price if self.is_bid else price)
        q.append(entry)


ORDER_FOLD_SCHEMA = (
    "rec string, symbol string, action_id bigint, order_id bigint, accepted boolean, "
    "taken_on_entry bigint, rested boolean, filled_resting bigint, cancelled boolean, remaining bigint, "
    "side string, price double, volume bigint, seq bigint, account string, "
    "n_added bigint, n_removed bigint, n_cancelled bigint, n_filled bigint"
)
_ORDER_COLS = [c.strip().split(" ")[0] for c in ORDER_FOLD_SCHEMA.split(",")]


def _valid_add(side, price, volume) -> bool:
    return (
        side in ("BID", "ASK")
        and volume is not None and not pd.isna(volume) and volume > 0
        and price is not None and not pd.isna(price) and math.isfinite(price) and price > 0
    )


TRADE_SCHEMA = (
    "taker_id bigint, maker_id bigint, symbol string, seq bigint, price double, volume bigint, "
    "buyer string, seller string, buy_order_id bigint, sell_order_id bigint"
)
_TRADE_COLS = [c.strip().split(" ")[0] for c in TRADE_SCHEMA.split(",")]


def match_orders(batches: Iterator[pd.DataFrame], tape: list[tuple] | None = None) -> Iterator[pd.DataFrame]:
    """Price-time priority matching of each symbol's order log.

    Input rows are sorted by (symbol, seq). Emits one 'ADD' row per ADD
    (when its outcome is final), one 'REST' row per order still resting at
    the end, and one 'SYM' row of counters per symbol. Trades go to ``tape``,
    which the caller may empty after every frame.
    """
    out: list[tuple] = []
    state = None

    def flush_symbol(st) -> None:
        sym = st["symbol"]
        for side in (st["bids"], st["asks"]):
            for price, q in side.levels.items():
                for e in q:
                    rec = st["open"].pop(e[0])
                    out.append(("ADD", sym, e[0], rec[0], True, rec[1], True, rec[2], False, e[2],
                                None, None, None, None, None, None, None, None, None))
                    out.append(("REST", sym, e[0], e[1], None, None, None, None, None, None,
                                "BID" if side.is_bid else "ASK", price, e[2], e[3], e[4],
                                None, None, None, None))
        c = st["n"]
        out.append(("SYM", sym, None, None, None, None, None, None, None, None, None, None, None, None, None,
                    c[0], c[1] + c[2], c[1], c[2]))

    def take(st, book_side: _Side, limit: float | None, qty: int, taker: tuple) -> int:
        """Consume up to qty from book_side at prices within limit; returns taken.

        ``taker`` is the arriving action: its id, seq, account and order id.
        """
        taken = 0
        while qty > 0:
            best = book_side.best()
            if best is None:
                break
            if limit is not None and (best > limit if not book_side.is_bid else best < limit):
                break
            q = book_side.levels[best]
            while q and qty > 0:
                e = q[0]
                fill = min(qty, e[2])
                e[2] -= fill
                qty -= fill
                taken += fill
                if tape is not None:
                    buy, sell = ((e[4], e[1]), taker[2:]) if book_side.is_bid else (taker[2:], (e[4], e[1]))
                    tape.append((taker[0], e[0], st["symbol"], taker[1], best, fill, buy[0], sell[0], buy[1], sell[1]))
                rec = st["open"][e[0]]
                rec[2] += fill
                if e[2] == 0:
                    q.popleft()
                    del st["resting"][e[5]]
                    st["n"][2] += 1
                    st["open"].pop(e[0])
                    out.append(("ADD", st["symbol"], e[0], rec[0], True, rec[1], True, rec[2], False, 0,
                                None, None, None, None, None, None, None, None, None))
            if not q:
                del book_side.levels[best]
        return taken

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("symbol", "seq", "action_id", "action", "order_id", "side", "price", "volume", "account")]
        for sym, seq, aid, action, oid, side, price, volume, account in zip(*cols):
            if state is None or state["symbol"] != sym:
                if state is not None:
                    flush_symbol(state)
                state = {"symbol": sym, "bids": _Side(True), "asks": _Side(False), "resting": {}, "open": {},
                         "n": [0, 0, 0], "anon": 0}
            aid, oid = (None if pd.isna(x) else int(x) for x in (aid, oid))
            if action == "ADD":
                key = oid if oid is not None else ("anon", aid)
                if not _valid_add(side, price, volume) or (oid is not None and oid in state["resting"]):
                    out.append(("ADD", sym, aid, oid, False, 0, False, 0, False, 0,
                                None, None, None, None, None, None, None, None, None))
                    continue
                px = snap(float(price))
                qty = int(volume)
                if side == "BID":
                    taken = take(state, state["asks"], px, qty, (aid, int(seq), account, oid))
                    own = state["bids"]
                else:
                    taken = take(state, state["bids"], px, qty, (aid, int(seq), account, oid))
                    own = state["asks"]
                rest = qty - taken
                if rest > 0:
                    state["open"][aid] = [oid, taken, 0]
                    entry = [aid, oid, rest, int(seq), account, key]
                    own.push(px, entry)
                    state["resting"][key] = (own, px, entry)
                    state["n"][0] += 1
                else:
                    out.append(("ADD", sym, aid, oid, True, taken, False, 0, False, 0,
                                None, None, None, None, None, None, None, None, None))
            elif action == "CANCEL":
                if oid is not None and oid in state["resting"]:
                    own, px, entry = state["resting"].pop(oid)
                    q = own.levels[px]
                    q.remove(entry)
                    if not q:
                        del own.levels[px]
                    rec = state["open"].pop(entry[0])
                    state["n"][1] += 1
                    out.append(("ADD", sym, entry[0], rec[0], True, rec[1], True, rec[2], True, 0,
                                None, None, None, None, None, None, None, None, None))
            elif action == "MARKET":
                if side in ("BID", "ASK") and volume is not None and not pd.isna(volume) and volume > 0:
                    take(state, state["asks"] if side == "BID" else state["bids"], None, int(volume),
                         (aid, int(seq), account, None))
        if len(out) + len(tape or ()) >= 50000:
            yield pd.DataFrame(out, columns=_ORDER_COLS, dtype=object)
            out = []
    if state is not None:
        flush_symbol(state)
    if out:
        yield pd.DataFrame(out, columns=_ORDER_COLS, dtype=object)


def match_trades(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The trades that matching each symbol's order log produces."""
    tape: list[tuple] = []
    for _ in match_orders(batches, tape):
        yield pd.DataFrame(tape, columns=_TRADE_COLS, dtype=object)
        tape.clear()


DEPTH_FOLD_SCHEMA = (
    "key_a string, key_b bigint, seq bigint, best_bid double, best_bid_volume bigint, "
    "best_ask double, best_ask_volume bigint, bid_levels int, ask_levels int, bid_total bigint, "
    "ask_total bigint, n_added int, n_removed int, before_levels int, bid_max bigint, ask_max bigint"
)
_DEPTH_COLS = [c.strip().split(" ")[0] for c in DEPTH_FOLD_SCHEMA.split(",")]


def replay_levels(batches: Iterator[pd.DataFrame], reset_on_snapshot: bool = True,
                  with_max: bool = False) -> Iterator[pd.DataFrame]:
    """Replay depth events of each key in order, letting crossing entries trade.

    Input columns: key_a, key_b (the grouping key), seq, is_snapshot and the
    typed entries bid_p, bid_v, ask_p, ask_v. Emits one row per event with
    best prices, level counts, side totals and churn against the previous
    book of the key.
    """
    out: list[tuple] = []
    cur = None
    book = DepthBook()

    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("key_a", "key_b", "seq", "is_snapshot", "bid_p", "bid_v", "ask_p", "ask_v")]
        for ka, kb, seq, snapflag, bp, bv, ap, av in zip(*cols):
            if cur != (ka, kb):
                cur = (ka, kb)
                book = DepthBook()
            before, n_removed = book.apply(reset_on_snapshot and snapflag is True, bp, bv, ap, av)
            bids, asks = book.bids, book.asks
            bb, ba = bids.best(), asks.best()
            out.append((
                ka, kb, seq, bb, bids.vol[bb] if bb is not None else None,
                ba, asks.vol[ba] if ba is not None else None,
                len(bids.vol), len(asks.vol), bids.total, asks.total,
                len(bids.vol) + len(asks.vol), n_removed, before,
                max(bids.vol.values()) if with_max and bids.vol else None,
                max(asks.vol.values()) if with_max and asks.vol else None,
            ))
        if len(out) >= 50000:
            yield pd.DataFrame(out, columns=_DEPTH_COLS)
            out = []
    if out:
        yield pd.DataFrame(out, columns=_DEPTH_COLS)


class _Levels:
    """Aggregated price levels of one side with a lazy best-price heap."""

    def __init__(self, is_bid: bool):
        self.is_bid = is_bid
        self.vol: dict[float, int] = {}
        self.heap: list[float] = []
        self.total = 0

    def clear(self) -> None:
        self.vol.clear()
        self.heap.clear()
        self.total = 0

    def best(self) -> float | None:
        while self.heap:
            p = -self.heap[0] if self.is_bid else self.heap[0]
            if p in self.vol:
                return p
            heapq.heappop(self.heap)
        return None

    def remove(self, p: float) -> bool:
        v = self.vol.pop(p, None)
        if v is None:
            return False
        self.total -= v
        return True

    def set(self, p: float, v: int) -> None:
        old = self.vol.get(p)
        if old is None:
            heapq.heappush(self.heap, -p if self.is_bid else p)
            self.total += v
        else:
            self.total += v - old
        self.vol[p] = v


class DepthBook:
    """Both sides of a depth book; entries that cross the other side trade with it."""

    def __init__(self):
        self.bids, self.asks = _Levels(True), _Levels(False)

    def apply(self, empty_first: bool, bid_p, bid_v, ask_p, ask_v) -> tuple[int, int]:
        """Apply one event's entries, bids first; (levels before, how many of them are gone)."""
        bids, asks = self.bids, self.asks
        if empty_first:
            bids.clear()
            asks.clear()
        before = len(bids.vol) + len(asks.vol)
        gone: set = set()
        created: set = set()
        for own, other, prices, vols in ((bids, asks, bid_p, bid_v), (asks, bids, ask_p, ask_v)):
            if prices is None:
                continue
            for p, v in zip(prices, vols):
                p = float(p)
                v = int(v)
                if own.remove(p) and (own.is_bid, p) not in created:
                    gone.add((own.is_bid, p))
                if v <= 0:
                    continue
                while v > 0:
                    best = other.best()
                    if best is None or (best > p if own.is_bid else best < p):
                        break
                    have = other.vol[best]
                    fill = min(v, have)
                    v -= fill
                    if fill == have:
                        other.remove(best)
                        if (other.is_bid, best) not in created:
                            gone.add((other.is_bid, best))
                    else:
                        other.set(best, have - fill)
                if v > 0:
                    own.set(p, v)
                    created.add((own.is_bid, p))
        return before, sum(p not in (bids if is_bid else asks).vol for is_bid, p in gone)


def replay_feed_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return replay_levels(batches, reset_on_snapshot=True, with_max=False)


def replay_file_levels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return replay_levels(batches, reset_on_snapshot=False, with_max=True)


def replay_feed_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return replay_levels(batches, reset_on_snapshot=True, with_max=True)


WALL_SCHEMA = (
    "symbol string, start_seq bigint, end_seq bigint, price double, events bigint, max_volume bigint, "
    "ask_start double, ask_end double, ending string"
)
_WALL_COLS = [c.strip().split(" ")[0] for c in WALL_SCHEMA.split(",")]


def wall_runs(batches: Iterator[pd.DataFrame], band: float) -> Iterator[pd.DataFrame]:
    """Runs of events after which the largest bid within ``band`` of the best one has the same price.

    Takes the rows of ``replay_levels``. ``ending`` is null for a run that lasts until its key's last event.
    """
    out: list[list] = []
    cur, book, run = None, DepthBook(), None
    for pdf in batches:
        cols = [pdf[c].tolist() for c in ("key_a", "key_b", "seq", "bid_p", "bid_v", "ask_p", "ask_v")]
        for symbol, segment, seq, bp, bv, ap, av in zip(*cols):
            if cur != (symbol, segment):
                if run:
                    out.append(run)
                cur, book, run = (symbol, segment), DepthBook(), None
            book.apply(False, bp, bv, ap, av)
            bids, ask = book.bids, book.asks.best()
            best = bids.best()
            volume, price = max(((v, p) for p, v in bids.vol.items() if p >= (1 - band) * best), default=(None, None))
            if run and run[3] != price:
                entries = [v for p, v in zip(bp, bv) if p == run[3]]
                run[8] = "OUTRANKED" if run[3] in bids.vol else "PULLED" if entries and entries[-1] <= 0 else "TRADED"
                out.append(run)
                run = None
            if price is not None:
                run = run or [symbol, seq, seq, price, 0, volume, ask, ask, None]
                run[2], run[4], run[5], run[7] = seq, run[4] + 1, max(run[5], volume), ask
        if len(out) >= 50000:
            yield pd.DataFrame(out, columns=_WALL_COLS)
            out = []
    if run:
        out.append(run)
    if out:
        yield pd.DataFrame(out, columns=_WALL_COLS)
