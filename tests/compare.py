"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    """Comparable form: decimals as floats, instants as naive UTC."""
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        return False
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, key, tol=1e-6, limit=5):
    """Same number of rows, and for every key the same values in ``columns``."""
    s = {tuple(_norm(r[k]) for k in key): [_norm(r[c]) for c in columns] for r in spark_rows}
    d = {tuple(_norm(r[k]) for k in key): [_norm(r[c]) for c in columns] for r in duck_rows}
    assert len(spark_rows) == len(s), "duplicate keys in the Spark result"
    assert len(duck_rows) == len(d), "duplicate keys in the reference result"
    missing = sorted(set(d) - set(s), key=repr)[:limit]
    extra = sorted(set(s) - set(d), key=repr)[:limit]
    assert not missing and not extra, f"keys differ: missing {missing}, extra {extra}"
    bad = []
    for k, sv in s.items():
        for c, a, b in zip(columns, sv, d[k]):
            if not _close(a, b, tol):
                bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:limit]}"


def duck_rows(con, sql):
    cur = con.execute(sql)
    names = [x[0] for x in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]
