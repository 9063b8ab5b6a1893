"""The stored order history under late, repeated and deleting changes, made up for the test."""

from __future__ import annotations

from datetime import datetime

from shoplens.sinks.history import add_changes, read_history


def test_late_changes_and_replays(spark, tmp_path):
    at = lambda hour: datetime(2026, 3, 1, hour)
    path = str(tmp_path / "history")
    rows = lambda *r: spark.createDataFrame(
        r, "id string, seq bigint, order_status string, total_amount string, deleted boolean, valid_from timestamp")
    late, first, gone, back = (("1", 2, "paid", "", False, at(2)), ("1", 1, "new", None, False, at(1)),
                               ("1", 3, "paid", "", True, at(3)), ("1", 5, "new", "7", False, at(5)))
    assert add_changes(rows(first, gone, ("2", 4, "new", "1", False, at(4))), path) > 0
    assert add_changes(rows(late, back, gone), path) == 1
    want = [("1", 1, "new", None, at(1), at(2)), ("1", 2, "paid", "", at(2), at(3)), ("1", 5, "new", "7", at(5), None),
            ("2", 4, "new", "1", at(4), None)]
    assert sorted(map(tuple, read_history(spark, path).collect()), key=lambda r: r[:2]) == want
    assert add_changes(rows(late, first), path) == 0
    assert read_history(spark, path).count() == 4
