"""Generated messages: the parsers agree with a plain-Python reading of the same text."""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators.collector import classify_posts, route
from shoplens.operators.logs import classify_startups
from shoplens.operators.orders import classify_orders

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)
TS = st.one_of(st.integers(min_value=0, max_value=2_000_000_000_000),
               st.integers(min_value=0, max_value=2_000_000_000_000).map(str),
               st.sampled_from(["", "12a", "1.5", None, -3, 1.5, True]))
UID = st.one_of(st.none(), TEXT, st.integers(min_value=0, max_value=10**12))
AMOUNT = st.one_of(st.none(), st.sampled_from(["", "12.50", "abc", "12,50", "+3", "-0.5", "7", "1e3", " 5"]),
                   st.decimals(min_value=0, max_value=10**6, places=2, allow_nan=False).map(lambda d: float(d)))


@st.composite
def startup_texts(draw):
    obj = {}
    for key in ("type", "mid", "os", "area", "ch", "vs", "appid"):
        if draw(st.booleans()):
            obj[key] = draw(st.one_of(st.none(), TEXT))
    if draw(st.booleans()):
        obj["uid"] = draw(UID)
    if draw(st.integers(0, 4)):
        obj["ts"] = draw(TS)
    if draw(st.booleans()):
        obj["extra"] = draw(TEXT)
    text = json.dumps(obj, ensure_ascii=draw(st.booleans()))
    cut = draw(st.integers(0, 12))
    if cut == 1:
        text = text[: max(1, len(text) // 2)]      # truncated in flight
    elif cut == 2:
        text = json.dumps([obj])
    elif cut == 3:
        text = ""
    return text


def _python_startup(text):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ts = obj.get("ts")
    if isinstance(ts, bool) or ts is None:
        return None
    if isinstance(ts, int):
        value = ts
    elif isinstance(ts, str) and re.fullmatch(r"[0-9]+", ts):
        value = int(ts)
    else:
        return None
    uid = obj.get("uid")
    return (value, None if uid is None else str(uid))


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(startup_texts(), min_size=1, max_size=25))
def test_startup_parser_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                               "kafka_partition int, kafka_offset bigint, value string")
    got = {r.kafka_offset: r for r in classify_startups(df).collect()}
    for i, text in enumerate(texts):
        expected = _python_startup(text)
        row = got[i]
        if expected is None:
            assert row.reject_reason is not None, text
        else:
            assert row.reject_reason is None, (text, row.reject_reason)
            assert (row.ts, row.uid) == expected, text


@st.composite
def order_texts(draw):
    obj = {"id": draw(st.one_of(st.none(), TEXT)), "createTime": "2026-03-05 09:05:00"}
    if draw(st.integers(0, 5)):
        obj["totalAmount"] = draw(AMOUNT)
    return json.dumps(obj)


def _python_amount(text):
    obj = json.loads(text)
    amount = obj.get("totalAmount", None)
    if amount is None or amount == "":
        return "null"
    as_text = repr(amount) if isinstance(amount, float) else str(amount)
    if isinstance(amount, bool) or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", as_text):
        return None
    return Decimal(as_text)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order_texts(), min_size=1, max_size=25))
def test_order_amounts_agree_with_python(spark, texts):
    df = spark.createDataFrame([(0, i, t) for i, t in enumerate(texts)],
                               "kafka_partition int, kafka_offset bigint, value string")
    got = {r.kafka_offset: r for r in classify_orders(df).collect()}
    for i, text in enumerate(texts):
        expected = _python_amount(text)
        row = got[i]
        if expected is None:
            assert row.reject_reason is not None, text
        elif expected == "null":
            assert row.reject_reason is None and row.totalAmount is None, text
        else:
            assert row.reject_reason is None and row.totalAmount == expected, text


FIELD_TEXT = st.text(alphabet=st.sampled_from(list("ab=&+%2FC3A9xyz{}\":,é ")), max_size=12)


@st.composite
def form_bodies(draw):
    obj = {"type": draw(st.sampled_from(["startup", "event", "Startup", " startup"])), "n": draw(st.integers(0, 9)),
           "s": draw(st.text(alphabet=st.sampled_from(list("aé +&%=")), max_size=5))}
    raw = json.dumps(obj, ensure_ascii=False)
    how = draw(st.integers(0, 4))
    if how == 0:
        value = urllib.parse.quote_plus(raw)
    elif how == 1:
        value = urllib.parse.quote(raw, safe="")
    elif how == 2:
        value = raw.replace(" ", "+")                      # unencoded JSON with '+' for spaces
    elif how == 3:
        value = draw(FIELD_TEXT)                           # odd text, often broken escapes
    else:
        value = "%C3%28" + raw                             # invalid UTF-8 made up for the test
    fields = [f"{draw(st.sampled_from(['a', 'x', 'logs']))}=1" for _ in range(draw(st.integers(0, 2)))]
    fields.insert(draw(st.integers(0, len(fields))), f"log={value}")
    if draw(st.booleans()):
        fields.append("log=%7B%7D")
    return "&".join(fields)


def _python_log(body):
    for field in body.split("&"):
        name, _, value = field.partition("=")
        if name == "log":
            if re.search(r"%(?![0-9A-Fa-f]{2})", value):
                return None
            try:
                obj = json.loads(urllib.parse.unquote_plus(value, errors="strict"))
            except (UnicodeDecodeError, ValueError):
                return None
            return obj if isinstance(obj, dict) else None
    return None


@settings(max_examples=50, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(form_bodies(), min_size=1, max_size=20))
def test_form_bodies_agree_with_python(spark, bodies):
    at = dt.datetime(2026, 3, 1, 12, 0, 0)
    df = spark.createDataFrame([(i, at, "c", b) for i, b in enumerate(bodies)],
                               "post_id bigint, received_at timestamp, collector string, body string")
    got = {r.post_id: r for r in route(classify_posts(df)).collect()}
    for i, body in enumerate(bodies):
        expected = _python_log(body)
        row = got[i]
        if expected is None:
            assert row.reject_reason is not None, body
        else:
            assert row.reject_reason is None and json.loads(row.log_json) == expected, body
            assert row.topic == ("app_startup" if expected.get("type") == "startup" else "app_event")
