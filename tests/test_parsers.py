"""Parsers and column expressions on small hand-made rows, odd ones included."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shoplens.functions.names import snake_to_lower_camel
from shoplens.functions.text import tokens
from shoplens.functions.timeparts import epoch_parts, text_parts, text_time_ok
from shoplens.operators.collector import classify_posts, route, stamp
from shoplens.operators.logs import classify_startups, parse_events
from shoplens.operators.orders import classify_order_facts, classify_orders, orders_to_json


def _messages(spark, values):
    rows = [(0, i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string")


def test_startup_acceptance_and_reasons(spark):
    values = [
        '{"type":"startup","mid":"m1","uid":"u1","ts":1704124800000}',
        '{"type":"startup","mid":"m1","uid":42,"ts":"1704124800001"}',   # uid as number, ts as digit string
        ' { "ts" : 1704124800002 , "uid" : " U1 " , "extra" : "long text" } ',
        '{"type":"startup","ts":1.5e3}',                                # fraction: not an integer
        '{"type":"startup","ts":"12a"}',
        '{"type":"startup","uid":"u"}',                                 # no ts
        '{"TS":1704124800000}',                                         # names are case-sensitive
        '{"type":"startup","ts":null}',
        '{"type":"startup","mid":"m1","ts":17041248',                   # truncated
        '[{"ts":1}]', '"text"', '', None,
    ]
    rows = {r.kafka_offset: r for r in classify_startups(_messages(spark, values)).collect()}
    assert [rows[i].reject_reason for i in range(3)] == [None, None, None]
    assert rows[1].uid == "42" and rows[1].ts == 1704124800001
    assert rows[2].uid == " U1 " and rows[2].logType is None
    assert rows[0].logDate == "2024-01-01" and rows[0].logHour == "16" and rows[0].logHourMinute == "16:00"
    assert rows[3].reject_reason == "ts is not an integer"
    assert rows[4].reject_reason == "ts is not an integer"
    assert rows[5].reject_reason == "ts missing or null"
    assert rows[6].reject_reason == "ts missing or null"
    assert rows[7].reject_reason == "ts missing or null"
    assert rows[8].reject_reason == "not a JSON object"
    assert rows[9].reject_reason == "not a JSON object"
    assert rows[10].reject_reason == "not a JSON object"
    assert rows[11].reject_reason == "empty value"
    assert rows[12].reject_reason == "null value"


def test_time_parts_zone_and_truncation(spark):
    df = spark.createDataFrame([(1704124800000,), (1704067199999,), (0,)], "ts bigint")
    utc = [tuple(r) for r in df.select(*epoch_parts(F.col("ts"))).collect()]
    assert utc == [("2024-01-01", "16", "16:00"), ("2023-12-31", "23", "23:59"), ("1970-01-01", "00", "00:00")]
    sh = df.select(*epoch_parts(F.col("ts"), "Asia/Shanghai")).first()
    assert tuple(sh) == ("2024-01-02", "00", "00:00")


def test_time_parts_from_text(spark):
    df = spark.createDataFrame([("2026-03-05 09:05",), ("2026-03-05 09:05:33",), ("2026-03-05",),
                                ("2026-03-05 0905",), (None,), ("x 1:2:3",)], "ct string")
    rows = df.select("ct", text_time_ok(F.col("ct")).alias("ok"), *text_parts(F.col("ct"))).collect()
    got = {r.ct: (r.ok, r.createDate, r.createHour, r.createHourMinute) for r in rows if r.ok}
    assert got == {"2026-03-05 09:05": (True, "2026-03-05", "09", "09:05"),
                   "2026-03-05 09:05:33": (True, "2026-03-05", "09", "09:05"),
                   "x 1:2:3": (True, "x", "1", "1:2")}
    assert sum(1 for r in rows if not r.ok) == 3


def test_order_amounts(spark):
    values = [
        '{"id":"1","totalAmount":"12.50","createTime":"2024-01-15 09:05:33"}',
        '{"id":"2","totalAmount":12.5,"createTime":"2024-01-15 09:05:33"}',
        '{"id":"3","totalAmount":"","createTime":"2024-01-15 10:00"}',
        '{"id":"4","totalAmount":null,"createTime":"2024-01-15 10:00"}',
        '{"id":"5","createTime":"2024-01-15 10:00"}',
        '{"id":"6","totalAmount":"abc","createTime":"2024-01-15 10:00"}',
        '{"id":"7","totalAmount":"12,50","createTime":"2024-01-15 10:00"}',
        '{"id":"8","totalAmount":"-3","createTime":"2024-01-15"}',        # short time: no fact
        '{"id":"9","totalAmount":"+0.10","createTime":"2024-01-15 23:59"}',
        '[1]', '{x', '',
    ]
    rows = {r.kafka_offset: r for r in classify_order_facts(_messages(spark, values)).collect()}
    assert float(rows[0].totalAmount) == 12.5 and float(rows[1].totalAmount) == 12.5
    assert rows[2].reject_reason is None and rows[2].totalAmount is None
    assert rows[3].reject_reason is None and rows[4].reject_reason is None
    assert rows[5].reject_reason == rows[6].reject_reason == "totalAmount is not a decimal number"
    assert rows[7].reject_reason == "createTime has no 'date HH:mm' part"
    assert float(rows[8].totalAmount) == 0.1 and rows[8].createHourMinute == "23:59"
    assert all(rows[i].reject_reason for i in (9, 10, 11))
    # Parsing alone does not look at the creation time.
    parsed = {r.kafka_offset: r for r in classify_orders(_messages(spark, values)).collect()}
    assert parsed[7].reject_reason is None and float(parsed[7].totalAmount) == -3


def test_rows_to_json_round_trip(spark):
    values = ['{"id":"1","userId":"u","totalAmount":"12.50","unknown":"x","createTime":"2024-01-15 09:05"}',
              '{"id":"2","totalAmount":""}']
    parsed = classify_orders(_messages(spark, values)).filter("reject_reason IS NULL")
    out = {r.kafka_offset: json.loads(r.json) for r in orders_to_json(parsed).collect()}
    assert out[0] == {"id": "1", "userId": "u", "totalAmount": 12.5, "createTime": "2024-01-15 09:05"}
    assert out[1] == {"id": "2"}


def test_camel_case_examples(spark):
    names = ["out_trade_no", "ID", "_id", "a__b", "userId", "total_amount"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.camel for r in df.select("name", snake_to_lower_camel(F.col("name")).alias("camel")).collect()}
    assert got == {"out_trade_no": "outTradeNo", "ID": "id", "_id": "Id", "a__b": "aB", "userId": "userid",
                   "total_amount": "totalAmount"}


def test_tokens(spark):
    df = spark.createDataFrame([("Red widget 张三",), ("  PEREN-Fenguli 42 ",), ("",), (None,), ("?!",)], "t string")
    got = [r.k for r in df.select(tokens(F.col("t")).alias("k")).collect()]
    assert got == [["red", "widget", "张", "三"], ["peren", "fenguli", "42"], [], [], []]


def _posts(spark, bodies):
    import datetime as dt
    at = dt.datetime(2024, 1, 1, 16, 0, 0)
    rows = [(i, at, "c1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id bigint, received_at timestamp, collector string, body string")


def test_form_bodies(spark):
    bodies = ["log=%7B%7D", 'log={"a":"x+y"}', "log=100%", "x=1", "a=1&log=%7B%22t%22%3A1%7D&log=2",
              "log=%C3%28", "log=%5B1%5D", "log", "", None, "log=%E2%9C%93%7B%7D", 'log={"s":"%EF%BF%BD"}']
    rows = {r.post_id: r for r in classify_posts(_posts(spark, bodies)).collect()}
    assert rows[0].log_json == "{}" and rows[0].reject_reason is None
    assert json.loads(rows[1].log_json) == {"a": "x y"}
    assert rows[2].reject_reason == "log field does not decode"
    assert rows[3].reject_reason == "no log field"
    assert json.loads(rows[4].log_json) == {"t": 1}
    assert rows[5].reject_reason == "log field does not decode"       # invalid UTF-8
    assert rows[6].reject_reason == "log is not a JSON object"
    assert rows[7].reject_reason == "log is not a JSON object"        # 'log' with no '=' has an empty value
    assert rows[8].reject_reason == "empty body" and rows[9].reject_reason == "null body"
    assert rows[10].reject_reason == "log is not a JSON object"
    assert rows[11].reject_reason is None                               # an encoded U+FFFD is real text


def test_stamp_keeps_types_and_routes_exactly(spark):
    bodies = ['log={"p":3,"ts":1,"n":{"x":[1]},"type":"startup"}', 'log={"type":"Startup"}',
              'log={"type":" startup"}', 'log={"type":"event"}', "log={}", 'log={"type":null}',
              'log={"type":5}', 'log={"type":["startup"]}']
    posts = classify_posts(_posts(spark, bodies)).filter("reject_reason IS NULL")
    rows = {r.post_id: r for r in route(stamp(posts)).collect()}
    first = json.loads(rows[0].stamped)
    assert first == {"p": 3, "ts": rows[0].ts, "n": {"x": [1]}, "type": "startup"}
    assert rows[0].ts == 1704124800000
    assert [rows[i].topic for i in range(8)] == ["app_startup"] + ["app_event"] * 7


def test_events_need_type_event(spark):
    values = ['{"type":"event","evid":"clickItem","uid":7,"ts":1704124800000}',
              '{"type":"Event","evid":"x","ts":1704124800000}', '{"type":"event","evid":"x"}']
    rows = parse_events(_messages(spark, values)).collect()
    assert [(r.evid, r.uid) for r in rows] == [("clickItem", "7")]
