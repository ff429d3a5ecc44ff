"""Recorded and derived values of hand-built books, rings and feeds."""

import math

import pytest
from pyspark.sql import functions as F

from tapewatch.operators import graph as g
from tapewatch.operators import ml
from tapewatch.operators import orderbook as ob
from tapewatch.operators import replay as rp
from tapewatch.operators import stress as st

BOOK_SCHEMA = "symbol string, order_id long, side string, price double, volume long, seq long, account string"


def spoofed_books(spark):
    rows = []
    for book, prices in [("WIDE", [100.0, 99.5, 100.0, 110.0, 111.0]), ("TIGHT", [100.0, 99.75, 100.0, 100.25, 100.5])]:
        ids, sides = [1, 2, 99999, 3, 4], ["BID", "BID", "BID", "ASK", "ASK"]
        vols, seqs = [50, 100, 50000, 10, 20], [1000, 1001, 1004, 1002, 1003]
        rows += [(book, ids[i], sides[i], prices[i], vols[i], seqs[i], None) for i in range(5)]
    book = spark.createDataFrame(rows, BOOK_SCHEMA)
    counters = spark.createDataFrame([("WIDE", 5, 0), ("TIGHT", 100, 90)], "symbol string, n_added long, n_removed long")
    return book, counters


def test_spoofed_book_features_and_risks(spark):
    book, counters = spoofed_books(spark)
    symbols = book.select("symbol").distinct()
    stats = ob.side_stats(ob.depth_ladder(book), symbols)
    feats = {r["symbol"]: r for r in ob.book_features(stats, counters).collect()}
    assert feats["WIDE"]["spread"] == 10.0 and feats["WIDE"]["bid_vol"] == 50050 and feats["WIDE"]["ask_vol"] == 20
    assert math.isclose(feats["WIDE"]["imbalance"], 0.9992011184341921, rel_tol=1e-12)
    assert math.isclose(feats["TIGHT"]["cancel_rate"], 0.9)
    books = st.stress_books(book, counters, ob.suspect_orders(book), 2000)
    risks = {r["symbol"]: r for r in st.adversarial_risk(books).collect()}
    assert math.isclose(risks["WIDE"]["book_risk"], 149.94021522518932, rel_tol=1e-12)
    assert math.isclose(risks["TIGHT"]["book_risk"], 79.44021522518932, rel_tol=1e-12)
    assert math.isclose(risks["TIGHT"]["adversarial_risk"], 59.52307692307693, rel_tol=1e-12)
    assert math.isclose(risks["WIDE"]["adversarial_risk"], 149.94021522518932, rel_tol=1e-12)


def _u_for_bid(price, best=100.0):
    return (price - 0.95 * best) / (best - 0.95 * best)


def _u_for_ask(price, best=100.25):
    return (price - best) / (best * 1.05 - best)


@pytest.mark.parametrize("sid, mv, noise, expected", [
    (0, 1809, [("BID", 98.7, 135)], 71.0059779562862),
    (1, 578, [("BID", 99.8, 199), ("BID", 97.3, 265), ("BID", 97.6, 305)], 77.95907534801346),
    (2, 1336, [("BID", 95.9, 125), ("ASK", 100.4, 69), ("BID", 95.5, 406), ("ASK", 103.7, 203), ("ASK", 104.1, 353)],
     32.21884025772051),
    (3, 1056, [("ASK", 101.5, 165), ("ASK", 100.4, 257), ("BID", 95.6, 423), ("BID", 99.8, 447)], 49.25224494211839),
])
def test_recorded_scenarios_on_tight_book(spark, sid, mv, noise, expected):
    book, counters = spoofed_books(spark)
    books = st.stress_books(book.filter("symbol = 'TIGHT'"), counters, ob.suspect_orders(book), 2000)
    # Fractions chosen so that each noise order lands on its recorded price.
    structs = [(s, _u_for_bid(p) if s == "BID" else _u_for_ask(p), v) for s, p, v in noise]
    sc = spark.createDataFrame([(sid, mv, structs)],
                               "scenario_id long, market_volume long, noise array<struct<side:string,u:double,volume:long>>")
    r = st.stress_test(books, sc).first()
    assert r["noise_kept"] == len(noise)
    assert math.isclose(r["risk_score"], expected, rel_tol=1e-9)


def test_trade_ring_shapley(spark):
    # Made-up accounts forming one ring and one open chain.
    trades = [("ACC_1", "ACC_2", 100), ("ACC_2", "ACC_RINGLEADER", 150), ("ACC_RINGLEADER", "ACC_1", 200),
              ("ACC_3", "ACC_RINGLEADER", 300), ("ACC_RINGLEADER", "ACC_3", 250), ("USER_A", "USER_B", 50),
              ("USER_B", "USER_C", 30)]
    ex = spark.createDataFrame([(i, "X", b, s, 1.0, v) for i, (b, s, v) in enumerate(trades)],
                               "trade_id long, symbol string, buyer string, seller string, price double, volume long")
    t = g.valid_trades(ex)
    rings = g.wash_rings(g.strong_components(g.trade_edges(t)), g.trade_edges(t))
    assert [r["members"] for r in rings.collect()] == [["ACC_1", "ACC_2", "ACC_3", "ACC_RINGLEADER"]]
    exact = {r["account"]: r["shapley_value"] for r in g.shapley_exact(rings, t).collect()}
    assert exact == {"ACC_RINGLEADER": 450.0, "ACC_3": 275.0, "ACC_1": 150.0, "ACC_2": 125.0}
    sampled = {r["account"]: r["shapley_value"] for r in g.shapley_sampled(rings, t).collect()}
    assert math.isclose(sum(sampled.values()), 1000.0, abs_tol=4e-6)
    for acc, v in exact.items():
        assert abs(sampled[acc] - v) <= 0.05 * 2 * v + 1e-6
    leader = g.ringleaders(g.shapley_exact(rings, t), g.rank_rings(rings, t)).first()
    assert leader["ringleader"] == "ACC_RINGLEADER" and leader["ring_volume"] == 1000


def test_distributed_components_match_local(spark):
    # Made-up accounts: two cycles joined one way, a self-loop and a chain.
    arcs = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "d"), ("f", "f"), ("g", "h")]
    edges = spark.createDataFrame([("S", b, s, 1, 1) for b, s in arcs],
                                  "symbol string, buyer string, seller string, volume long, trades long")
    local = sorted(map(tuple, g.strong_components(edges).collect()))
    dist = sorted(map(tuple, g.distributed_components(edges).collect()))
    assert local == dist
    comp = {r[1]: r[2] for r in local}
    assert comp["a"] == comp["b"] == comp["c"] == "a" and comp["d"] == comp["e"] == "d" and comp["g"] == "g"


def test_four_phase_spoof_replay(spark):
    phases = [(range(0, 10), [("100.00", "5.2"), ("99.50", "12"), ("99.00", "20")],
               [("100.50", "4.8"), ("101.00", "15"), ("101.50", "25")]),
              (range(10, 20), [("100.20", "6.5"), ("99.80", "500"), ("99.50", "12")],
               [("100.60", "3"), ("101.00", "10"), ("101.50", "15")]),
              (range(20, 25), [("100.50", "8"), ("99.80", "500"), ("99.50", "12")],
               [("102.00", "1.5"), ("102.50", "8"), ("103.00", "10")]),
              (range(25, 30), [("99.00", "1"), ("98.00", "10"), ("99.80", "0")], [("100.10", "40"), ("100.50", "50")])]
    rows = []
    for seqs, b, a in phases:
        for i in seqs:
            rows.append((0, i, [list(x) for x in b], [list(x) for x in a], None))
    ev = spark.createDataFrame(rows, "file_id long, seq long, bids array<array<string>>, asks array<array<string>>, label int")
    out = {r["seq"]: r for r in rp.feature_table(ev).collect()}
    assert out[0]["bid_vol"] == 2000 and out[0]["ask_vol"] == 2500
    assert out[15]["bid_vol"] == 50000 and out[15]["ask_vol"] == 1500
    assert math.isclose(out[20]["cancel_rate"], 1 / 12)
    assert math.isclose(out[25]["cancel_rate"], 3 / 12)
    assert out[26]["bid_vol"] == 1200 and out[26]["ask_vol"] == 5000
    assert math.isclose(out[26]["imbalance"], 0.612903, abs_tol=1e-6)


def test_metrics_from_recorded_confusion_matrix(spark):
    cm = spark.createDataFrame([(10000, 240, 6869, 2891, 19, 221)],
                               "test_rows long, positives long, tn long, fp long, fn long, tp long")
    m = {r["scope"]: r for r in ml.classification_metrics(cm).collect()}
    assert round(m["1"]["precision"], 4) == 0.0710 and round(m["1"]["recall"], 4) == 0.9208
    assert round(m["1"]["f1"], 4) == 0.1319 and round(m["weighted"]["precision"], 4) == 0.9750
    assert round(m["weighted"]["f1"], 4) == 0.8086 and round(m["0"]["accuracy"], 4) == 0.7090


def test_one_class_training_is_refused(spark):
    rows = spark.createDataFrame([(i, "features_train.csv", 1.0, 2.0, 3.0, 0.1, 0.2, 0) for i in range(10)],
                                 "row_id long, file_name string, spread double, bid_vol double, ask_vol double, "
                                 "imbalance double, cancel_rate double, label int")
    with pytest.raises(ml.OneClassError):
        ml.train_filter(rows)
