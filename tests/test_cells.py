"""Typing rules for delivered cells, on made-up rows that include malformed values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.functions.cells import (
    double_cell,
    int_cell,
    loan_date_cell,
    snapshot_date_cell,
    text_cell,
    utc_date,
)
from loanlake.operators.clean import typed_drivers


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    return [r[0] for r in df.select(fn("c")).collect()]


def test_int_cells(spark):
    values = ["12", "-12", "+7", "007", " 24", "36 ", "12.0", "twelve", "", None, "2147483647", "2147483648"]
    assert _one(spark, values, int_cell) == [12, -12, 7, 7, None, None, None, None, None, None, 2147483647, None]


def test_double_cells(spark):
    values = ["11158.34", "-250.00", "1e5", " 8.5 ", "1,250.00", "7,25", "8.5%", "NaN", "12 000", "", None, "5"]
    assert _one(spark, values, double_cell) == [11158.34, -250.0, 100000.0, 8.5, None, None, None, None, None, None,
                                                None, 5.0]


def test_loan_dates(spark):
    values = ["02/01/2024", "31/02/2024", "5/1/2024", "2024-01-05", "15-01-2024", "n/a", "", None]
    assert _one(spark, values, loan_date_cell) == [dt.date(2024, 1, 2)] + [None] * 7


def test_snapshot_dates(spark):
    values = ["2024-01-05", "05/01/2024", "2024-02-30", "2024/01/15", None]
    assert _one(spark, values, snapshot_date_cell) == [dt.date(2024, 1, 5), None, None, None, None]


def test_text_cells_keep_delivered_text(spark):
    assert _one(spark, ["", " ", " USD", "usd", None], text_cell) == [None, " ", " USD", "usd", None]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704153600000000 - 1,)], "us long").select(F.timestamp_micros("us").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_driver_defaults_and_flags(spark):
    # Made-up snapshot lines: malformed and missing metrics take the defaults.
    rows = [
        ("2024-01-01", "C1", "3000", "39", "500.0", "GOLD"),
        ("2024-01-01", "C2", "2500.50", "40", "", ""),
        ("2024-01-01", "C3", "abc", "99", None, " "),
        ("2024-01-01", "C4", None, "100", "1,250.00", None),
        ("2024-01-01", "C5", "", "", "7", "gold"),
    ]
    lines = spark.createDataFrame(rows, "date string, customerId string, monthly_salary string, health_score string, "
                                        "current_debt string, category string")
    lines = lines.select("*", F.lit("f.csv").alias("file_name"), F.current_timestamp().alias("file_time"),
                         F.lit(2).alias("line_no"))
    got = [tuple(r) for r in typed_drivers(lines).select(
        "customer_id", "monthly_salary", "health_score", "current_debt", "category", "risky_customer_flag").collect()]
    assert got == [
        ("C1", 3000, 39, 500.0, "GOLD", True),
        ("C2", 1500, 40, 0.0, "OTHERS", True),
        ("C3", 1500, 99, 0.0, " ", True),
        ("C4", 1500, 100, 0.0, "OTHERS", False),
        ("C5", 1500, 100, 7.0, "gold", False),
    ]
    documented = [r[0] for r in typed_drivers(lines, 40, "flag").select("flag").collect()]
    assert documented == [True, False, False, False, False]


def test_loan_dates_are_cast_without_a_format(spark):
    # Made-up cells around the calendar's edges.
    texts = ["29/02/2024", "29/02/2023", "31/12/9999", "01/01/0001", "01/01/0000", "00/01/2024", "01/13/2024", "15/10/1582", "05/10/1582", " 1/01/2024", "01/01/2024\n"]
    frame = spark.createDataFrame([(t,) for t in texts], "c string")
    got = frame.select(loan_date_cell("c").cast("string").alias("d"))
    assert [r["d"] for r in got.collect()] == ["2024-02-29", None, "9999-12-31", "0001-01-01", None, None, None, "1582-10-15", "1582-10-05", None, None]
    assert "gettimestamp" not in got._jdf.queryExecution().optimizedPlan().toString().lower()
