"""Sessions, page paths and user ranges against plain Python. The logs are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from shoplens.operators.paths import common_paths, page_steps
from shoplens.streaming.sessions import read_sessions, store_sessions


def test_sessions_do_not_depend_on_batches(spark, tmp_path):
    pick = random.Random(7)
    gap, found = 100, defaultdict(list)
    rows = []
    for _ in range(400):
        # One device sends a third of all messages; times repeat.
        mid = "busy" if pick.random() < 0.33 else pick.choice(["a", "b", 7])
        ts, topic = pick.randrange(-300, 9000) // 3 * 3, pick.choice(["app_startup", "app_event"])
        rows.append((topic, json.dumps({"mid": mid, "ts": pick.choice([ts, str(ts)]) if ts >= 0 else ts})))
        found[str(mid)].append((ts, topic))
    rows += [("app_event", x) for x in (None, "", "[1]", '{"mid":null,"ts":1}', '{"mid":"a"}', '{"mid":"a","ts":1.5}')]
    expected = []
    for mid, times in found.items():
        times.sort()
        for i, (ts, topic) in enumerate(times):
            if not i or ts - times[i - 1][0] > gap:
                expected.append([mid, ts, ts, 0, 0])
            expected[-1][2] = ts
            expected[-1][3 if topic == "app_startup" else 4] += 1
    pick.shuffle(rows)
    for i, sizes in enumerate(([406], [50, 200, 156])):
        path, start = f"{tmp_path}/{i}", 0
        for n, size in enumerate(sizes):
            batch = spark.createDataFrame(rows[start:start + size], "topic string, value string")
            for _ in range(2):  # a replay adds nothing
                store_sessions(path, gap)(batch, f"b-{n}")
            start += size
        assert sorted(list(r) for r in read_sessions(spark, path, gap).collect()) == sorted(expected)
    assert read_sessions(spark, f"{tmp_path}/none").count() == 0


def test_common_paths_equal_a_plain_search(spark):
    pick = random.Random(3)
    user = lambda: "busy" if pick.random() < 0.33 else pick.choice("abcdef")
    visits = [(user(), pick.randrange(-50, 1500), pick.randrange(3)) for _ in range(300)]
    # Three users walk the same long way.
    visits += [(u, 5000 + 7 * i, i * i % 5) for u in "xyz" for i in range(9)]
    walked = defaultdict(set)
    for u in {v[0] for v in visits}:
        own = sorted({v[1:] for v in visits if v[0] == u})
        for i in range(len(own)):
            for j in range(i + 1, len(own)):
                if own[j][0] - own[j - 1][0] > 20:
                    break
                walked[">".join(str(p) for _, p in own[i:j + 1])].add(u)
    expected = {(path, path.count(">") + 1, len(users)) for path, users in walked.items() if len(users) >= 3}
    got = common_paths(spark.createDataFrame(visits + visits[:40], "uid string, ts bigint, page bigint"), 3, 20)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert max(pages for _, pages, _ in expected) == 9


def test_common_paths_are_joined_without_sending_a_table_to_every_task(spark, monkeypatch):
    plans = []
    visits = spark.createDataFrame([(u, 7 * i, i) for u in "xyz" for i in range(4)], "uid string, ts long, page int")
    checkpoint = type(visits).checkpoint
    monkeypatch.setattr(type(visits), "checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or checkpoint(df))
    assert common_paths(visits).count() == 6
    assert len(plans) == 4 and not any("Broadcast" in plan for plan in plans)


def test_page_steps_read_and_shuffle_the_visits_once(spark, tmp_path):
    spark.createDataFrame([("x", 7 * i, i) for i in range(4)], "uid string, ts long, page long").write.parquet(f"{tmp_path}/visits")
    plan = page_steps(spark.read.parquet(f"{tmp_path}/visits"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_common_paths_follow_walks_over_long_times(spark):
    # Every pause is as long as it may be; repeated visits and a page that follows itself do not break the walk.
    visits = [(u, start + 20 * i, p) for u, start in (("x", -1), ("y", 139), ("z", 160)) for i, p in enumerate([4, 4, 2, 7, 1, 3])]
    visits += visits[:5] + [("x", 120, 9)]
    pages = ["4", "4", "2", "7", "1", "3"]
    expected = sorted((">".join(pages[i:j]), j - i, 3) for i in range(6) for j in range(i + 2, 7))
    got = common_paths(spark.createDataFrame(visits, "uid string, ts long, page long"), 3, 20)
    assert sorted(tuple(r) for r in got.collect()) == expected
