"""Recommendations on small groups of users, made up for the test."""

from __future__ import annotations

from collections import defaultdict

from shoplens.operators import recommendations


def test_own_group_first_and_full_lists(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASTE", 2)
    monkeypatch.setattr(recommendations, "NEAREST", 1)
    # All of group a share item 1, all of group b item 101; "all" has seen every item of its group.
    seen = {f"a{i}": {1, 2 + i, 3 + i} for i in range(12)} | {f"b{i}": {101, 102 + i % 3} for i in range(6)}
    seen["all"] = set().union(*(items for uid, items in seen.items() if uid[0] == "a"))
    group = {item: item > 100 for items in seen.values() for item in items}
    rows = [(uid, item, 1 + item % 3) for uid, items in seen.items() for item in items]
    got = defaultdict(list)
    for r in sorted(recommendations.recommend(spark.createDataFrame(rows, "uid string, itemid bigint, n bigint")).collect()):
        got[r.uid].append(r.itemid)
        assert r.rank == len(got[r.uid])
    for uid, items in seen.items():
        unseen = set(group) - items
        own = {i for i in unseen if group[i] == (uid[0] == "b")}
        assert len(set(got[uid])) == len(got[uid]) == min(10, len(unseen)) and set(got[uid]) <= unseen
        assert set(got[uid][:len(own)]) <= own


def test_one_user_with_every_item_gets_none(spark):
    uses = spark.createDataFrame([("u", 1, 1), ("u", 2, 5)], "uid string, itemid bigint, n bigint")
    assert recommendations.recommend(uses).count() == 0
    assert recommendations.recommend(uses.limit(0)).count() == 0
