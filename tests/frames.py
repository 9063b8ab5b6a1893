"""Compare a Spark result with rows from another engine, order-free."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 4))
                 for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns=None, json_cols=()):
    """Multiset equality with float tolerance; JSON columns compare as parsed JSON."""
    def prep(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in json_cols:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True) if r[i] is not None else None
            out.append(tuple(_norm(x) for x in r))
        return sorted(out, key=_key)

    a, e = prep(actual), prep(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}; first actual {a[:3]} expected {e[:3]}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"{ra} vs {re_}"
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"{columns}: {ra} != {re_}"
