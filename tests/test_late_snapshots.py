"""Loans whose known-at-delivery snapshot differs from the final one, against a brute force."""

from __future__ import annotations

import pandas as pd

from compare import duck, mismatches, spark_rows
from loanlake.operators import late
from loanlake.operators.late import late_snapshot_loans
from loanlake.plans import reference_sql, tables

VALUES = ["monthly_salary", "health_score", "current_debt", "category", "risky_customer_flag"]


def _choose(lines: pd.DataFrame, day):
    eligible = lines[lines["date"] <= day]
    if eligible.empty:
        return None
    return eligible[eligible["date"] == eligible["date"].max()].iloc[-1]


def _iso(v):
    return None if v is None else pd.Timestamp(v).date().isoformat()


def test_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    con = duck(folder)
    loans = con.sql(f"SELECT * FROM ({reference_sql.LOANS}) WHERE customer_id IS NOT NULL AND date IS NOT NULL").df()
    snaps = con.sql(f"SELECT * FROM ({reference_sql.DRIVERS}) WHERE customer_id IS NOT NULL AND date IS NOT NULL").df()
    snaps = snaps.sort_values(["file_time", "file_name", "line_no"], kind="mergesort")
    by_customer = {c: g for c, g in snaps.groupby("customer_id")}
    expected = []
    for r in loans.itertuples():
        lines = by_customer.get(r.customer_id)
        if lines is None:
            continue
        final = _choose(lines, r.date)
        known = _choose(lines[lines["file_time"] <= r.file_time], r.date)
        differs = (final is None) != (known is None) or (
            final is not None and (final["date"] != known["date"] or any(final[v] != known[v] for v in VALUES)))
        if differs:
            expected.append((r.file_name, r.line_no, r.customer_id, _iso(r.date),
                             None if known is None else _iso(known["date"]),
                             None if final is None else _iso(final["date"])))
    got = spark_rows(tables.late_snapshot_loans(spark, folder))
    assert not mismatches(got, expected)


def test_far_dates_and_redeliveries(spark):
    # Made-up lines: customer a's snapshot of 9999 and its corrected value of 2024-01-01 come after the loans.
    loans = spark.sql("""
        SELECT * FROM VALUES ('l', 1, 'a', DATE'9999-12-31', TIMESTAMP'2024-01-02'),
                             ('l', 2, 'a', DATE'2024-01-05', TIMESTAMP'2024-01-02'),
                             ('l', 3, 'a', DATE'2023-12-31', TIMESTAMP'2024-01-02'),
                             ('l', 4, 'b', DATE'2024-01-05', TIMESTAMP'2024-01-02'),
                             ('l', 5, 'c', DATE'2024-01-05', TIMESTAMP'2024-01-02')
        AS t(file_name, line_no, customer_id, date, file_time)""")
    snaps = spark.sql("""
        SELECT *, 1 monthly_salary, 1.5D current_debt, CAST(NULL AS STRING) category, true risky_customer_flag
        FROM VALUES ('s1', 1, 'a', DATE'2024-01-01', TIMESTAMP'2024-01-01', 10),
                    ('s2', 1, 'a', DATE'2024-01-01', TIMESTAMP'2024-01-03', 20),
                    ('s2', 2, 'a', DATE'9999-12-30', TIMESTAMP'2024-01-03', 30),
                    ('s1', 3, 'b', DATE'2024-01-01', TIMESTAMP'2024-01-01', 10),
                    ('s2', 3, 'b', DATE'2024-01-01', TIMESTAMP'2024-01-03', 10),
                    ('s2', 4, 'c', DATE'2024-01-01', TIMESTAMP'2024-01-03', 10)
        AS t(file_name, line_no, customer_id, date, file_time, health_score)""")
    got = {r["line_no"]: (str(r["known"]), str(r["final"])) for r in late_snapshot_loans(loans, snaps).selectExpr(
        "line_no", "string(known_snapshot_date) known", "string(final_snapshot_date) final").collect()}
    assert got == {1: ("2024-01-01", "9999-12-30"), 2: ("2024-01-01", "2024-01-01"), 5: ("None", "2024-01-01")}


def test_replays_one_state_for_each_day_and_delivery(spark, monkeypatch):
    # Made-up lines: one delivery repeats a customer's snapshot 500 times, the last line differs.
    known = late._known

    def bounded(keys, lines):
        assert len(lines) == 2
        return known(keys, lines)

    monkeypatch.setattr(late, "_known", bounded)
    loans = spark.sql("SELECT 'l' file_name, 1 line_no, 'a' customer_id, DATE'2024-01-05' date, TIMESTAMP'2024-01-02' file_time")
    snaps = spark.range(500).selectExpr(
        "'s' file_name", "int(id) line_no", "'a' customer_id", "DATE'2024-01-01' date",
        "explode(array(TIMESTAMP'2024-01-01', TIMESTAMP'2024-01-03')) file_time").selectExpr(
        "*", "1 monthly_salary", "if(line_no = 499, day(file_time), 7) health_score", "1.5D current_debt", "'x' category", "true risky_customer_flag")
    assert late_snapshot_loans(loans, snaps).count() == 1


def test_customers_are_replayed_together(spark):
    # Made-up rows: 300 customers, each with a snapshot that changes after the loan, in few calls for batches of rows.
    loans = spark.range(300).selectExpr(
        "'l' file_name", "int(id) line_no", "'c' || id customer_id", "DATE'2024-01-05' date", "TIMESTAMP'2024-01-02' file_time")
    snaps = spark.range(600).selectExpr(
        "'s' file_name", "int(id) line_no", "'c' || (id div 2) customer_id", "DATE'2024-01-01' + int(id % 2) date",
        "TIMESTAMP'2024-01-01' + make_interval(0, 0, 0, int(id % 2) * 5) file_time", "int(id) health_score",
        "1 monthly_salary", "1.5D current_debt", "'x' category", "true risky_customer_flag")
    changed = late_snapshot_loans(loans, snaps)
    assert "FlatMapCoGroupsInPandas" not in changed._jdf.queryExecution().toString()
    got = {tuple(map(str, r)) for r in changed.select("customer_id", "known_snapshot_date", "final_snapshot_date").collect()}
    assert got == {(f"c{i}", "2024-01-01", "2024-01-02") for i in range(300)}
