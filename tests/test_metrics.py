"""Dashboard metrics and active-user sets on hand-made startups and orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shoplens.operators import metrics as m
from shoplens.operators.logs import parse_startups
from shoplens.operators.orders import order_facts

DAY = "2024-01-15"


def _ms(day: str, clock: str) -> int:
    t = dt.datetime.fromisoformat(f"{day}T{clock}").replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def _startups(spark, launches):
    values = [f'{{"type":"startup","mid":"m_{u}","uid":{("null" if u is None else chr(34) + u + chr(34))},'
              f'"ts":{_ms(d, c)}}}' for u, d, c in launches]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, value string")
    return parse_startups(df)


def _orders(spark, orders):
    values = [f'{{"id":"{i}","userId":"{u}","totalAmount":"{amt}","createTime":"{ct}"}}'
              for i, (u, amt, ct) in enumerate(orders)]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset bigint, value string")
    return order_facts(df)


def test_repeat_launches(spark):
    st = _startups(spark, [("u1", DAY, "08:00:00"), ("u1", DAY, "08:30:00"), ("u1", DAY, "09:00:00"),
                           ("u2", DAY, "09:10:00"), (None, DAY, "10:00:00")])
    assert m.launch_total(st, DAY).first().startups == 5
    assert {r.logHour: r.startups for r in m.launches_by_hour(st, DAY).collect()} == {"08": 2, "09": 2, "10": 1}
    assert m.distinct_users_total(st, DAY).first().dau == 2
    assert {r.logHour: r.dau for r in m.users_by_first_hour(st, DAY).collect()} == {"08": 1, "09": 1}


def test_empty_day(spark):
    st = _startups(spark, [("u1", "2024-01-14", "08:00:00")])
    od = _orders(spark, [("u1", "1.00", "2024-01-14 08:00:00")])
    assert m.launch_total(st, DAY).first().startups == 0
    assert m.distinct_users_total(st, DAY).first().dau == 0
    assert m.order_total(od, DAY).first().orders == 0
    assert m.amount_total(od, DAY).first().amount == 0.0
    assert m.launches_by_hour(st, DAY).count() == 0 and m.amount_by_hour(od, DAY).count() == 0
    report = {(r.metric, r.hour): r.value for r in m.day_report_rows(st, od, DAY).collect()}
    assert report == {("startups", "all"): 0.0, ("dau", "all"): 0.0, ("orders", "all"): 0.0, ("amount", "all"): 0.0}
    maps = {r.metric: r.buckets for r in m.hour_maps(m.day_report_rows(st, od, DAY)).collect()}
    assert maps == {"startups": {}, "dau": {}, "orders": {}, "amount": {}}


def test_bucket_cap(spark):
    od = _orders(spark, [("u", "1.00", f"{DAY} {h:02d}:00:00") for h in range(12)]
                 + [("u", "2.00", f"{DAY} 11:30:00"), ("u", "", f"{DAY} 05:10:00")])
    every = m.top_buckets(od, DAY, size=100).collect()
    assert len(every) == 12 and every[0].createHour == "05" and every[1].createHour == "11"
    capped = m.top_buckets(od, DAY, size=10).collect()
    assert [r.createHour for r in capped] == ["05", "11", "00", "01", "02", "03", "04", "06", "07", "08"]
    assert [r.rank for r in capped] == list(range(1, 11))
    assert capped[0].orders == 2 and capped[0].amount == 1.0 and capped[1].amount == 3.0


def test_day_report_agrees_with_parts(spark):
    st = _startups(spark, [("u1", DAY, "08:00:00"), ("u1", DAY, "09:00:00"), ("u2", DAY, "09:10:00"),
                           ("u3", "2024-01-16", "09:10:00")])
    od = _orders(spark, [("u1", "1.25", f"{DAY} 08:00:00"), ("u2", "", f"{DAY} 08:10"),
                         ("u2", "3", f"{DAY} 23:10:00")])
    report = {(r.metric, r.hour): r.value for r in m.day_report_rows(st, od, DAY).collect()}
    assert report == {("startups", "all"): 3.0, ("startups", "08"): 1.0, ("startups", "09"): 2.0,
                      ("dau", "all"): 2.0, ("dau", "08"): 1.0, ("dau", "09"): 1.0,
                      ("orders", "all"): 3.0, ("orders", "08"): 2.0, ("orders", "23"): 1.0,
                      ("amount", "all"): 4.25, ("amount", "08"): 1.25, ("amount", "23"): 3.0}
    grid = {(r.logDate, r.logHour): (r.startups, r.dau) for r in m.launch_grid(st).collect()}
    assert grid == {(DAY, "08"): (1, 1), (DAY, "09"): (2, 1), ("2024-01-16", "09"): (1, 1)}


def test_hours_sum_to_totals_on_real_data(spark, sf_small):
    from shoplens.plans import inputs
    st = inputs.startups(spark, sf_small)
    by_day = {r.logDate: (r.startups, r.dau) for r in m.launches_and_users_by_day(st).collect()}
    grid = m.launch_grid(st).groupBy("logDate").agg(F.sum("startups").alias("s"), F.sum("dau").alias("d")).collect()
    for r in grid:
        assert by_day[r.logDate] == (r.s, r.d)
        assert r.d <= r.s


def test_all_days_and_caps(spark):
    st = _startups(spark, [("u1", DAY, "08:00:00"), ("u1", DAY, "08:30:00"), ("u2", DAY, "09:00:00"),
                           ("u3", "2024-01-16", "07:00:00")])
    assert {r.logDate: r.startups for r in m.launch_total(st, None).collect()} == {DAY: 3, "2024-01-16": 1}
    capped = {(r.logDate, r.logHour) for r in m.launches_by_hour(st, None, size=1).collect()}
    assert capped == {(DAY, "08"), ("2024-01-16", "07")}
    users = {(r.logDate, r.logHour): r.dau for r in m.users_by_first_hour(st, None).collect()}
    assert users == {(DAY, "08"): 1, (DAY, "09"): 1, ("2024-01-16", "07"): 1}
    od = _orders(spark, [("u", "1", f"{DAY} 05:00"), ("u", "100", f"{DAY} 06:00"), ("u", "2", f"{DAY} 05:30")])
    assert [r.amount for r in m.amount_by_hour(od, DAY, size=1).collect()] == [3.0]


def test_results_do_not_depend_on_shuffle_partitions(spark, sf_small):
    from shoplens.plans import activity, dashboard
    queries = [dashboard.dashboard_day_report, activity.startups_by_day_hour, activity.first_startup_per_user]
    before = [sorted(tuple(r) for r in q(spark, sf_small).collect()) for q in queries]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        after = [sorted(tuple(r) for r in q(spark, sf_small).collect()) for q in queries]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert after == before
