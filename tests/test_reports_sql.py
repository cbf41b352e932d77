"""Each report equals its reference SQL run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from compare import duck, duck_rows, mismatches, spark_rows
from loanlake.plans import daily, reference_sql, reports, tables

PAIRS = {
    name: getattr(reference_sql, name.upper() + "_SQL")
    for name in dir(reports)
    if hasattr(reference_sql, name.upper() + "_SQL") and callable(getattr(reports, name))
}
TABLE_PAIRS = {
    "watermark_seed": reference_sql.WATERMARK_SEED_SQL,
    "watermark_advance": reference_sql.WATERMARK_ADVANCE_SQL,
    "watermark_rewind": reference_sql.WATERMARK_REWIND_SQL,
    "driver_daily_partitions": reference_sql.DRIVER_DAILY_PARTITIONS_SQL,
    "customer_day_features": reference_sql.CUSTOMER_DAY_FEATURES_SQL,
    "loan_daily_partitions": reference_sql.LOAN_DAILY_PARTITIONS_SQL,
    "loan_parse_rejects": reference_sql.LOAN_PARSE_REJECTS_SQL,
    "snapshot_parse_rejects": reference_sql.SNAPSHOT_PARSE_REJECTS_SQL,
    "kpi_reconciliation": reference_sql.KPI_RECONCILIATION_SQL,
    "master_reconciliation": reference_sql.MASTER_RECONCILIATION_SQL,
    "loan_kpi_periods": reference_sql.LOAN_KPI_PERIODS_SQL,
    "master_versions": reference_sql.MASTER_VERSIONS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_sql(spark, folder, con, name):
    df = getattr(reports, name)(spark, folder)
    cols = [c for c in df.columns if c != "logId"]
    assert not mismatches(spark_rows(df, cols), duck_rows(con, PAIRS[name], cols))


@pytest.mark.parametrize("name", sorted(TABLE_PAIRS))
def test_table_run_matches_sql(spark, folder, con, name):
    df = getattr(tables if hasattr(tables, name) else daily, name)(spark, folder)
    assert not mismatches(spark_rows(df), duck_rows(con, TABLE_PAIRS[name], df.columns))


def test_pairs_cover_reports():
    assert len(PAIRS) >= 38
