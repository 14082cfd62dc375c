"""Helpers that run reference SQL in DuckDB and compare results with Spark's."""

import datetime as dt
import glob
import math
import os

import duckdb


def duck(sql: str, tables_dir: str):
    """Run SQL in DuckDB over views named after the Parquet tables in ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalized_rows(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, sql, tables_dir, digits=9, columns=None):
    """Spark's rows equal DuckDB's (order-insensitive), with floats rounded to ``digits``."""
    cols, rows = duck(sql, tables_dir)
    if columns is None:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized_rows([tuple(r) for r in spark_df.collect()], digits)
    want = normalized_rows(rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
