"""Case lists over accounts, backtests of the filter, and training rows from whole books."""

import os

from pyspark.sql import functions as F

from tapewatch.operators.cases import account_case_list
from tapewatch.operators.full_books import full_book_features
from tapewatch.plans import detection, graph, runs
from tapewatch.tables import load


def test_case_list_joins_suspects_and_rings_by_account(spark):
    # The accounts are made up for the test.
    suspects = spark.createDataFrame([("S", 50, "a"), ("T", 7, "a"), ("U", 9, None), ("V", 3, "A")],
                                     "symbol string, volume bigint, suspect_account string")
    shapley = spark.createDataFrame([("S", 1, "a", 4.0), ("S", 1, "b", 6.0), ("S", 2, "b", 1.0), ("U", 1, "a", 2.5)],
                                    "symbol string, ring_id int, account string, shapley_value double")
    leaders = spark.createDataFrame([("S", 1, "b"), ("S", 2, "b"), ("U", 1, "a")], "symbol string, ring_id int, ringleader string")
    assert sorted(map(tuple, account_case_list(suspects, shapley, leaders).collect())) == [
        ("A", 1, 3, 0, 0.0, 0, []), ("a", 2, 57, 2, 6.5, 1, ["S"]), ("b", 0, 0, 2, 7.0, 2, [])]


def test_ring_volume_of_all_accounts_is_the_rings_volume(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    total = detection.run_account_case_list(spark, folder).agg(F.sum("ring_volume")).first()[0]
    assert total == graph.run_rank_rings(spark, folder).agg(F.sum("volume")).first()[0] > 0


def test_no_level_outlives_its_event(spark):
    rows = [("f", 0, [["10", "1"], ["9", "5"]], [["11", "2"]]), ("f", 1, [["10", "3"]], [["12", "1"], ["11", "0"]]),
            ("f", 2, [["10", "0"]], [["12", "1"]]), ("f", 3, [["10", "1"], ["9", "1"]], [["9.5", "0.4"], ["13", "1"]]),
            ("g", 1, [["10", "1"]], [["11", "1"]])]
    events = spark.createDataFrame(rows, "file_id string, seq bigint, bids array<array<string>>, asks array<array<string>>")
    found = {(r[0], r[1]): tuple(r)[2:] for r in full_book_features(events).collect()}
    assert found == {
        ("f", 0): (1.0, 500.0, 200.0, 3 / 7, 0.0),
        ("f", 1): (2.0, 300.0, 100.0, 0.5, 2 / 2),  # bid 9 and ask 11 are gone
        ("f", 3): (3.0, 100.0, 100.0, 0.0, 1 / 3),  # the ask at 9.5 trades with the bid at 10; ask 12 is gone
        ("g", 1): (1.0, 100.0, 100.0, 0.0, 0.0)}


def test_matrix_training_set(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.01")
    rows = runs.run_matrix_training_set(spark, folder, scratch_dir)
    events = runs.run_matrix_to_events(spark, folder)
    assert 0 < rows.count() <= events.count() and rows.where("label = 1").count() == rows.where("episode_id is not null").count() > 0
    assert rows.select("file_name", "sample_idx").distinct().count() == rows.count()
    summary = spark.read.parquet(f"{scratch_dir}/label_summary").first()
    assert (summary["total"], summary["positives"]) == (rows.count(), rows.where("label = 1").count())
    assert spark.read.parquet(f"{scratch_dir}/rejected").where("reason is null").count() == 0
