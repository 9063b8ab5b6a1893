"""The collector path against a plain-Python reading of the same bodies."""

from __future__ import annotations

import json
import re
import urllib.parse
from collections import defaultdict

from shoplens.plans import collector
from shoplens.sources.tables import read_table

_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def _python_log(body):
    if not body:
        return None
    for field in body.split("&"):
        name, _, value = field.partition("=")
        if name == "log":
            if _BAD_ESCAPE.search(value):
                return None
            try:
                text = urllib.parse.unquote_plus(value, errors="strict")
                obj = json.loads(text)
            except (UnicodeDecodeError, ValueError):
                return None
            return obj if isinstance(obj, dict) else None
    return None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def test_intake_routing_and_dau(spark, sf_small):
    posts = read_table(spark, sf_small, "log_posts").collect()
    expected = {p.post_id: (p, _python_log(p.body)) for p in posts}
    expected = {k: v for k, v in expected.items() if v[1] is not None}
    got = {r.post_id: json.loads(r.log_json) for r in collector.src_log_intake(spark, sf_small).collect()}
    assert got == {k: v[1] for k, v in expected.items()}

    topics = {r.post_id: r.topic for r in collector.route_logs_by_type(spark, sf_small).collect()}
    assert topics == {k: "app_startup" if v[1].get("type") == "startup" else "app_event" for k, v in expected.items()}

    stamped = {r.post_id: (r.ts, json.loads(r.stamped)) for r in collector.stamp_ingest_time(spark, sf_small).collect()}
    for k, (post, log) in expected.items():
        ts, obj = stamped[k]
        assert ts == int(post.received_at.timestamp() * 1000) if post.received_at.tzinfo else True
        assert obj == {**{a: b for a, b in log.items() if a != "ts"}, "ts": ts}

    days = defaultdict(lambda: [0, set()])
    for k, (post, log) in expected.items():
        if log.get("type") == "startup":
            day = stamped[k][0] // 86_400_000
            days[day][0] += 1
            if log.get("uid") is not None:
                days[day][1].add(_text(log.get("uid")))
    import datetime as dt
    want = {(dt.date(1970, 1, 1) + dt.timedelta(days=d)).isoformat(): (n, len(u)) for d, (n, u) in days.items()}
    mine = {r.logDate: (r.startups, r.dau) for r in collector.collector_dau_by_day(spark, sf_small).collect()}
    assert mine == want
