"""File-by-file merges computed in one pass equal a literal replay of the files, one by one."""

from __future__ import annotations

import pandas as pd

from compare import mismatches, spark_rows
from loanlake.plans import inputs, tables

KEYS = ["customer_id", "date"]
VALUES = ["monthly_salary", "health_score", "current_debt", "category", "risky_customer_flag"]
COLS = ["date", "customer_id"] + VALUES


def _files(spark, folder):
    df = inputs.drivers(spark, folder).select(*COLS, "file_time", "file_name").toPandas()
    out = []
    for (_, _), g in df.groupby(["file_time", "file_name"], sort=True):
        out.append(g[COLS].drop_duplicates())
    return out


def _rows(frame: pd.DataFrame) -> list[tuple]:
    rows = []
    for r in frame.itertuples(index=False):
        rows.append(tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else
                          (v.isoformat() if hasattr(v, "isoformat") else v) for v in r))
    return rows


def _key(row):
    return (row[0], row[1])


def test_upsert_files_equals_replay(spark, small):
    table: list[tuple] = []
    for f in _files(spark, small):
        rows = _rows(f)
        keyed = [r for r in rows if r[0] is not None and r[1] is not None]
        if len({_key(r) for r in keyed}) != len(keyed):
            continue  # the file's merge is rejected and leaves the table as it was
        by_key = {_key(r): r for r in keyed}
        merged = [by_key.pop(_key(r)) if r[0] is not None and r[1] is not None and _key(r) in by_key else r
                  for r in table]
        table = merged + list(by_key.values()) + [r for r in rows if r[0] is None or r[1] is None]
    got = spark_rows(tables.upsert_by_customer_date(spark, small))
    assert not mismatches(got, table)


def test_insert_if_absent_equals_replay(spark, small):
    table: list[tuple] = []
    stored: set = set()
    for f in _files(spark, small):
        rows = _rows(f)
        added = [r for r in rows if r[0] is None or r[1] is None or _key(r) not in stored]
        stored |= {_key(r) for r in rows if r[0] is not None and r[1] is not None}
        table += added
    got = spark_rows(tables.snapshots_insert_if_absent(spark, small))
    assert not mismatches(got, table)
