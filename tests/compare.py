"""Row-set comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("shop_sale_file", "sale_docs", "customer_docs", "txn_events", "bench_measures")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows, spark_cols, duck_cols, duck_result, ordered=False):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    left = [tuple(norm(v) for v in r) for r in spark_rows]
    right = [tuple(norm(v) for v in r) for r in duck_result]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for a, b in zip(left, right):
        assert all(same_value(x, y) for x, y in zip(a, b)), (a, b)
