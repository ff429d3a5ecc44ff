"""Live books between micro-batches: only events since the last snapshot are carried and replayed."""

from tapewatch.operators.graph import strong_components
from tapewatch.streaming import live_books

SNAPSHOT, DELTA = True, False


def events(spark, *rows):
    """Rows (seq, msg_id, is_snapshot, bids, asks) of one symbol; sides are {price: volume}."""
    sides = [[x for side in row[3:] for x in ([float(p) for p in side], list(side.values()))] for row in rows]
    return spark.createDataFrame([("S", *row[:3], *arrays, True) for row, arrays in zip(rows, sides)], live_books.EVENT_SCHEMA)


def test_events_before_the_last_snapshot_are_left_out(spark):
    batch = events(spark, (1, 1, SNAPSHOT, {9: 1}, {}), (2, 2, DELTA, {8: 1}, {}), (3, 3, SNAPSHOT, {7: 1}, {}),
                   (4, 5, DELTA, {6: 1}, {}), (4, 6, DELTA, {5: 1}, {}), (5, 8, SNAPSHOT, {4: 1}, {}), (5, 7, DELTA, {3: 1}, {}))
    # The snapshot of seq 5 repeats an earlier message, so the one of seq 3 is the last.
    assert sorted(r["msg_id"] for r in live_books.since_snapshot(batch).collect()) == [3, 5, 7]


def book(row):
    return row["last_seq"], {b["price"]: b["volume"] for b in row["bids"]}, row["best_ask"], row["n_removed"]


def test_books_go_on_from_the_last_micro_batch(spark, scratch_dir):
    batches = [events(spark, (1, 1, SNAPSHOT, {9: 5, 8: 5}, {10: 5}), (3, 2, DELTA, {7: 5}, {})),
               # Late, then two deletes and a sale to the best bid.
               events(spark, (2, 3, DELTA, {6: 5}, {}), (4, 4, DELTA, {8: 0}, {}), (5, 5, DELTA, {7: 0}, {9: 2})),
               # A repeat changes nothing.
               events(spark, (2, 6, DELTA, {5: 5}, {})),
               events(spark, (6, 7, SNAPSHOT, {4: 5}, {11: 5}))]
    kept = [[book(r) for r in live_books.follow_books(b, i, f"{scratch_dir}/books", None).collect()] for i, b in enumerate(batches)]
    assert kept == [[(3, {9: 5, 8: 5, 7: 5}, 10, 0)], [(5, {9: 3}, 10, 2)], [], [(6, {4: 5}, 11, 0)]]
    # A repeated micro-batch starts from the same books again.
    again = live_books.follow_books(batches[3], 3, f"{scratch_dir}/books", None).collect()
    assert [book(r) for r in again] == kept[3]
    # With all events kept, late ones take their place and churn is that of the last event.
    placed = [[book(r) for r in live_books.follow_events(b, i, f"{scratch_dir}/events", None).collect()] for i, b in enumerate(batches)]
    assert placed == [[(3, {9: 5, 8: 5, 7: 5}, 10, 0)], [(5, {9: 3, 6: 5}, 10, 1)], [], [(6, {4: 5}, 11, 0)]]


def test_one_task_solves_many_symbols(spark):
    edges = spark.createDataFrame([(s, a, b) for s in ("S", "T") for a, b in (("x", "y"), ("y", "x"), ("y", "z"))],
                                  "symbol string, buyer string, seller string")
    found = strong_components(edges)
    assert "FlatMapGroupsInPandas" not in found._jdf.queryExecution().toString()
    assert sorted(map(tuple, found.collect())) == [
        (s, a, c, n) for s in ("S", "T") for a, c, n in (("x", "x", 2), ("y", "x", 2), ("z", "z", 1))]
