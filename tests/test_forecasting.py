"""Forecast and anomaly flags against numpy and pandas versions of the same statistics."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from shoplens.plans import forecasting, inputs


def test_forecast_matches_least_squares(spark, sf_small):
    od = inputs.orders(spark, sf_small).select("createDate", "createHour", "totalAmount").toPandas()
    od = od[od.createHour.str.fullmatch(r"[0-9]{2}") & pd.to_datetime(od.createDate, errors="coerce",
                                                                       format="%Y-%m-%d").notna()]
    od["x"] = (pd.to_datetime(od.createDate) - pd.Timestamp("1970-01-01")).dt.days
    first, last = od.x.min(), od.x.max()
    days = np.arange(first, last + 1)
    got = {(r.forecastDate, r.createHour): r for r in forecasting.hourly_order_forecast(spark, sf_small).collect()}
    for hour, grp in od.groupby("createHour"):
        counts = grp.groupby("x").size().reindex(days, fill_value=0).to_numpy(dtype=float)
        amounts = grp.groupby("x").totalAmount.apply(lambda s: float(sum(v for v in s if v is not None)))
        amounts = amounts.reindex(days, fill_value=0.0).to_numpy(dtype=float)
        bo, ao = np.polyfit(days, counts, 1) if len(days) > 1 else (0.0, counts.mean())
        ba, aa = np.polyfit(days, amounts, 1) if len(days) > 1 else (0.0, amounts.mean())
        for k in range(1, 8):
            x = last + k
            day = (dt.date(1970, 1, 1) + dt.timedelta(days=int(x))).isoformat()
            row = got[(day, hour)]
            assert abs(row.orders_forecast - max(0.0, ao + bo * x)) < 1e-6
            assert abs(row.amount_forecast - max(0.0, aa + ba * x)) < 1e-4
            assert row.history_days == len(days)
    assert len(got) == 7 * od.createHour.nunique()


def test_long_uneven_history_counts_whole_and_impossible_dates_do_not(spark, monkeypatch):
    # Made-up orders: a slow start, a busy end, and two dates that cannot belong to their messages.
    first, day = dt.datetime(2020, 1, 1, 10), dt.timedelta(days=1)
    dates = [(first + k * day, first + k * day) for k in [0, 100, *[900] * 500, 1000]]
    dates += [(dt.datetime(1970, 1, 1), first), (dt.datetime(2062, 1, 1), first), (first + 5 * day, None)]
    rows = [(created.date().isoformat(), "10", 1, arrived) for created, arrived in dates]
    made = spark.createDataFrame(rows, "createDate string, createHour string, totalAmount int, broker_time timestamp")
    monkeypatch.setattr(inputs, "orders", lambda *_: made)
    got = forecasting.hourly_order_forecast(spark, "", horizon_days=1).collect()
    assert [(r.forecastDate, r.history_days) for r in got] == [((first + 1001 * day).date().isoformat(), 1001)]


def test_anomaly_flags_match_leave_one_out(spark, sf_small):
    st = inputs.startups(spark, sf_small).select("logDate", "logHour", "area", "ch").toPandas()
    cells = st.groupby(["logDate", "logHour", "area", "ch"], dropna=False).size().rename("n").reset_index()
    got = {(r.logDate, r.logHour, r.area, r.ch): r for r in forecasting.launch_anomaly_flags(spark, sf_small).collect()}
    assert len(got) == len(cells)
    for key, grp in cells.groupby(["logHour", "area", "ch"], dropna=False):
        values = grp.n.to_numpy(dtype=float)
        for i, (_, row) in enumerate(grp.iterrows()):
            others = np.delete(values, i)
            mine = got[(row.logDate, row.logHour, None if pd.isna(row.area) else row.area,
                        None if pd.isna(row.ch) else row.ch)]
            if len(others) >= 3:
                assert abs(mine.expected - others.mean()) < 1e-9
                assert abs(mine.stddev - others.std()) < 1e-6
                spread = others.std() if others.std() > 1e-6 else max(1.0, others.mean() ** 0.5)
                assert mine.flagged == (abs(values[i] - others.mean()) / spread > 3.0)
            else:
                assert mine.expected is None and not mine.flagged
