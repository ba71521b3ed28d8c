"""Compare a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import Row


def norm(v):
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item"):  # numpy scalars
        return norm(v.item())
    return v


def spark_rows(df):
    cols = df.columns
    return cols, [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, [tuple(norm(r[i]) for i in idx) for r in rows]


def assert_same(df, con, sql):
    cols, got = spark_rows(df)
    names, want = duck_rows(con, sql, cols)
    assert sorted(names) == sorted(cols), f"columns differ: spark {cols} vs sql {names}"
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, f"rows differ ({len(got)} vs {len(want)}): missing {missing} extra {extra}"
