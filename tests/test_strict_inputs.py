"""Messages at the edge of what the parsers accept. All texts here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shoplens.operators.collector import routed_logs
from shoplens.operators.logs import classify_startups
from shoplens.operators.metrics import amount_total
from shoplens.operators.orders import classify_order_facts, order_facts, orders_to_json
from shoplens.plans.graphs import device_user_components
from shoplens.schemas import TABLES
from shoplens.sinks.facts import append_order_facts, read_order_facts
from shoplens.sources.tables import stream_table

NOT_ONE_OBJECT = ["{'ts':1}", '{"ts":1} x', '{"ts":1}{"b":2}', '{"ts":1},{"ts":2}', "[]", '[{"ts":1}]', "1", '{"ts":NaN}']


def test_only_one_json_object_is_a_startup(spark):
    texts = [*NOT_ONE_OBJECT, '{"ts":1}', '{"ts":1700000000000000}', '{"ts":"12\\n"}', '{"ts":99999999999999999}']
    rows = classify_startups(spark.createDataFrame([(t,) for t in texts], "value string")).collect()
    got = {r.value: (r.ts, r.reject_reason) for r in rows}
    assert all(got[t][1] for t in NOT_ONE_OBJECT)
    assert got['{"ts":1}'] == (1, None)
    assert got['{"ts":1700000000000000}'] == (1700000000000000, None)
    assert got['{"ts":"12\\n"}'][1] == "ts is not an integer"
    assert got['{"ts":99999999999999999}'][1] == "ts is beyond any date"


@pytest.mark.parametrize("amount,exact", [
    ("12345678.9", "12345678.9"), ("0.0001", "0.0001"), ('"0.12345678901234"', "0.12345678901234"), ("7", "7"),
    ("1e3", None), ("1e40", None), ('"12\\n"', None), ("true", None)])
def test_amounts_are_exact_or_rejected(spark, amount, exact):
    text = f'{{"totalAmount":{amount},"createTime":"2026-03-15  09:05"}}'
    row = classify_order_facts(spark.createDataFrame([(text,)], "value string")).first()
    assert (row.reject_reason is None) == (exact is not None)
    if exact:
        assert f"{row.totalAmount.normalize():f}" == exact
        assert (row.createDate, row.createHour) == ("2026-03-15", " 09")


@pytest.mark.parametrize("amount", ['"' + "9" * 30 + '"', "9" * 30, "9" * 45, "9" * 21 + ".5", "9" * 25 + "." + "5" * 30])
def test_amounts_with_many_digits_count_as_doubles(spark, amount):
    text = f'{{"id":"1","totalAmount":{amount},"createTime":"2026-03-15 09:05"}}'
    orders = order_facts(spark.createDataFrame([(text,), (text,)], "value string"))
    total = amount_total(orders, "2026-03-15").first().amount
    assert total == pytest.approx(2 * float(amount.strip('"')))
    message = json.loads(orders_to_json(orders).first().json)
    assert message["totalAmount"] == pytest.approx(float(amount.strip('"')))


def test_order_without_a_date_keeps_its_empty_day(spark, tmp_path):
    text = ['{"id":"1","createTime":" 09:05"}', '{"id":"2","createTime":"' + "x" * 300 + ' 09:05"}']
    append_order_facts(order_facts(spark.createDataFrame([(t, 0, i, None) for i, t in enumerate(text)],
                                                         "value string, kafka_partition int, kafka_offset bigint, "
                                                         "broker_time timestamp")), str(tmp_path), "b")
    assert {r.createDate for r in read_order_facts(spark, str(tmp_path)).collect()} == {"", "x" * 300}
    assert [r.id for r in read_order_facts(spark, str(tmp_path), "").collect()] == ["1"]


def test_create_time_must_be_a_string(spark):
    row = classify_order_facts(spark.createDataFrame([('{"createTime":{"a b:c":1}}',)], "value string")).first()
    assert row.reject_reason.startswith("createTime")


def test_repeated_key_in_a_body_keeps_the_last(spark):
    body = 'log={"type":"startup","a":1,"ts":5,"a":2,"type":"event"}'
    posts = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), "c", body)], TABLES["log_posts"])
    row = routed_logs(posts).first()
    assert row.topic == "app_event" and '"a":2' in row.stamped and '"a":1' not in row.stamped


@pytest.mark.parametrize("log, kept", [("{}", {}), ('{"a":1,"b":null}', {"a": 1, "b": None}), ('{"":1,"A":2,"a":3,"":[4]}', {"": [4], "A": 2, "a": 3}),
                                       ('{"a":1,"a":2,"a":{"b":3}}', {"a": {"b": 3}})])
def test_odd_keys_of_a_log_are_kept(spark, log, kept):
    posts = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), "c", f"log={log}"), (2, None, None, None)], TABLES["log_posts"])
    row, = routed_logs(posts).collect()
    assert json.loads(row.stamped) == {**kept, "ts": row.ts}


def test_only_logs_that_repeat_a_key_are_searched_for_later_ones(spark):
    posts = spark.createDataFrame([(1, dt.datetime(2026, 3, 1), "c", "log={}")], TABLES["log_posts"])
    plan = routed_logs(posts)._jdf.queryExecution().analyzed().toString()
    assert 0 < plan.find("WHEN (size(array_distinct(map_keys(") < plan.find("exists(slice(")


def test_device_without_user_is_a_group_of_its_own(spark, tmp_path):
    logs = ['{"mid":"a","uid":"1"}', '{"mid":"b"}', '{"uid":"2"}']
    rows = [("app_event", 0, i, dt.datetime(2026, 3, 1), v) for i, v in enumerate(logs)]
    spark.createDataFrame(rows, TABLES["log_messages"]).write.parquet(f"{tmp_path}/log_messages.parquet")
    got = sorted(map(tuple, device_user_components(spark, str(tmp_path)).collect()))
    assert got == [("m:a", "m:a"), ("m:b", "m:b"), ("u:1", "m:a"), ("u:2", "u:2")]


def test_stream_reads_a_table_in_one_file_and_in_a_folder(spark, sf_small, tmp_path):
    table = spark.read.schema(TABLES["log_posts"]).parquet(f"{sf_small}/log_posts.parquet")
    table.repartition(4).write.parquet(f"{tmp_path}/log_posts.parquet")
    for name, folder in (("one_file", sf_small), ("four_files", str(tmp_path))):
        query = (stream_table(spark, folder, "log_posts").writeStream.format("memory").queryName(name)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(name).count() == table.count()
