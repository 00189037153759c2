"""Multiset comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["accounts", "api_pages", "snapshot_files", "snapshot_rows", "global_activity"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duck(data_dir, sql)
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    keep = [i for i, c in enumerate(scols) if c not in ignore]
    s = Counter(tuple(norm(r[i]) for i in keep) for r in srows)
    d = Counter(tuple(norm(r[i]) for i in keep) for r in drows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"spark {len(srows)} rows vs duckdb {len(drows)}; only spark: {only_s}; only duckdb: {only_d}"
