"""Order matching and episode planning on small inputs with rows worked out by hand."""
from tapewatch.operators.replay import OrderReplay

BIG = 2**53 + 1


def test_matching_keeps_large_ids_and_priority(spark):
    log = spark.createDataFrame([
        (BIG, "AUSDT", 1, "ADD", BIG + 2, "BID", 10.0, 5, "x"),
        (BIG + 1, "AUSDT", 2, "ADD", BIG + 4, "BID", 10.0, 7, "y"),
        (BIG + 2, "AUSDT", 3, "MARKET", None, "ASK", None, 6, None),
        (BIG + 3, "AUSDT", 4, "ADD", BIG + 6, "ASK", 11.0, 3, None),
        (BIG + 4, "AUSDT", 5, "CANCEL", BIG + 6, None, None, None, None),
    ], "action_id long, symbol string, seq long, action string, order_id long, side string, price double, "
       "volume long, account string")
    replay = OrderReplay(log)
    adds = {r["action_id"]: r for r in replay.adds.collect()}
    assert {a: r["order_id"] for a, r in adds.items()} == {BIG: BIG + 2, BIG + 1: BIG + 4, BIG + 3: BIG + 6}
    # The sale of 6 takes the older order whole and one unit of the younger.
    assert [(adds[a]["filled_resting"], adds[a]["remaining"], adds[a]["cancelled"]) for a in (BIG, BIG + 1, BIG + 3)] == [
        (5, 0, False), (1, 6, False), (0, 0, True)]
    assert [(r["order_id"], r["volume"], r["action_id"]) for r in replay.resting.collect()] == [(BIG + 4, 6, BIG + 1)]
