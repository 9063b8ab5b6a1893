"""The launch each event followed, against a plain search. The logs are made up for the test."""

from __future__ import annotations

import random

from shoplens.operators.engagement import HOUR_MS, engagement_by_channel, last_launches


def test_last_launch_equals_a_plain_search(spark):
    pick = random.Random(4)
    # One device sends a third of all rows; times repeat, and hours pass without a launch.
    device = lambda: "busy" if pick.random() < 0.33 else pick.choice(["a", "b", "c", None])
    time = lambda: pick.randrange(-2, 40) * HOUR_MS // 4 + pick.choice([0, 0, 1])
    launches = [(device(), time(), pick.choice(["x", "y", None])) for _ in range(120)]
    events = [(device(), time(), pick.choice(["cart", None])) for _ in range(600)]

    def expected(mid, ts):
        before = [(t, ch is not None, ch) for m, t, ch in launches if mid is not None and m == mid and t <= ts]
        if not before:
            return None
        last = max(t for t, _, _ in before)
        return last, min((ch for t, known, ch in before if t == last and known), default=None)

    got = last_launches(spark.createDataFrame(launches, "mid string, ts bigint, ch string"),
                        spark.createDataFrame(events, "mid string, ts bigint, evid string")).collect()
    key = lambda row: tuple((x is None, str(x)) for x in row)
    assert sorted(((r.mid, r.ts, r.evid, tuple(r.launch) if r.launch else None) for r in got), key=key) == \
        sorted(((m, t, e, expected(m, t)) for m, t, e in events), key=key)


def test_no_launches_and_no_events(spark):
    none = spark.createDataFrame([], "mid string, ts bigint, ch string, evid string")
    one = spark.createDataFrame([("a", 1, "x", "cart")], "mid string, ts bigint, ch string, evid string")
    assert engagement_by_channel(one, none).count() == 0
    assert [tuple(r) for r in engagement_by_channel(none, one).collect()] == [(False, None, "cart", 1, 1)]
