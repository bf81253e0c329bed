"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["call_record", "net_detail", "feed_lines", "text_detail", "consume_detail",
          "user_base", "traces", "cell_sites", "item_dictionary", "usage_files"]


def duckdb_rows(folder: str, sql: str):
    """Column names and rows (as Python values) of DuckDB SQL over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def rows_of(names, rows, columns) -> list:
    idx = [names.index(c) for c in columns]
    out = [tuple(_norm(rec[i]) for i in idx) for rec in rows]
    return sorted(out, key=_sort_key)


def spark_rows(df) -> list:
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c]) for c in cols))
    return sorted(out, key=_sort_key)


def assert_same(df, folder: str, sql: str):
    names, rows = duckdb_rows(folder, sql)
    assert names == df.columns, (names, df.columns)
    got = spark_rows(df)
    expected = rows_of(names, rows, df.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
