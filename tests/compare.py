"""Compare a Spark result with a DuckDB query over the same Parquet tables, as row multisets.

Rows are matched on their non-floating-point values; floating-point values of matched rows
must agree within a relative tolerance, since sums may be added up in a different order.
"""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, datetime

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("loan_feed", "driver_feed", "customer_feed", "task_runs", "watermark_log")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, float)):
        return v
    return float(v)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    sel = [
        F.unix_micros(F.col(c)).alias(c) if isinstance(df.schema[c].dataType, T.TimestampType) else F.col(c)
        for c in cols
    ]
    return [tuple(_norm(v) for v in r) for r in df.select(*sel).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> list[tuple]:
    rel = con.sql(sql)
    cols = columns or rel.columns
    types = dict(zip(rel.columns, [str(t) for t in rel.types]))
    exprs = [f'epoch_us("{c}") AS "{c}"' if types[c].startswith("TIMESTAMP") else f'"{c}"' for c in cols]
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql}) q").fetchall()
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(row: tuple) -> tuple:
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _floats(row: tuple) -> tuple:
    return tuple(v for v in row if isinstance(v, float))


def _close(a: float, b: float, rel: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= rel * max(1.0, abs(a), abs(b))


def mismatches(a: list[tuple], b: list[tuple], rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Descriptions of rows that do not pair up (empty when the multisets agree)."""
    ga, gb = defaultdict(list), defaultdict(list)
    for r in a:
        ga[_key(r)].append(_floats(r))
    for r in b:
        gb[_key(r)].append(_floats(r))
    out = []
    for k in set(ga) | set(gb):
        xs, ys = sorted(ga.get(k, [])), sorted(gb.get(k, []))
        if len(xs) != len(ys):
            out.append(f"{k}: {len(xs)} spark rows vs {len(ys)} sql rows")
            continue
        for x, y in zip(xs, ys):
            if not all(_close(p, q, rel) for p, q in zip(x, y)):
                out.append(f"{k}: {x} vs {y}")
        if len(out) >= limit:
            break
    return out[:limit]
