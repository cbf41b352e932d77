"""The golden enrichment and KPI case and keyed merges, on small made-up tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.operators import enrich, kpis
from loanlake.operators.clean import typed_drivers, typed_loans
from loanlake.operators.latest import latest_snapshots
from loanlake.operators.upsert import duplicate_keys, merge_by_key

DRIVERS = [
    ("2024-01-01", "C1", "3000", "120", "500.0", "GOLD"),
    ("2024-01-03", "C1", "3200", "99", "700.0", "GOLD"),
    ("2024-01-01", "C2", None, None, None, None),
    ("2024-01-03", "C3", "2000", "39", "100.0", "BASIC"),
]
LOANS = [
    ("02/01/2024", "C1", "12", "1000.0", "USD", "WEB", "5.0"),
    ("03/01/2024", "C1", "12", "2000.0", "USD", "WEB", "6.0"),
    ("03/01/2024", "C1", "12", "4000.0", "USD", "WEB", "8.0"),
    ("01/01/2024", "C2", "24", "500.0", "EUR", "BRANCH", "4.0"),
    ("02/01/2024", "C3", "36", "900.0", "USD", "WEB", "9.0"),
    ("02/01/2024", "C4", "12", "100.0", "USD", "WEB", "3.0"),
]


def _lines(spark, rows, cells):
    numbered = [(*r, i) for i, r in enumerate(rows, start=2)]
    df = spark.createDataFrame(numbered, ", ".join(f"{c} string" for c in cells) + ", line_no int")
    return df.select("*", F.lit("f.csv").alias("file_name"), F.current_timestamp().alias("file_time"))


def _inputs(spark):
    drivers = typed_drivers(_lines(spark, DRIVERS, ["date", "customerId", "monthly_salary", "health_score",
                                                    "current_debt", "category"]))
    loans = typed_loans(_lines(spark, LOANS, ["date", "customerId", "paymentPeriod", "loanAmount", "currencyType",
                                              "evaluationChannel", "interest_rate"]))
    return loans, drivers


def test_feature_counts(spark):
    loans, drivers = _inputs(spark)
    snaps = latest_snapshots(drivers)
    assert enrich.enrich_as_of(loans, snaps).count() == 4
    assert enrich.enrich_same_day(loans, snaps).count() == 3
    assert enrich.unmatched_loans(loans, snaps).count() == 2


def test_as_of_kpis(spark):
    loans, drivers = _inputs(spark)
    out = kpis.loan_kpis(enrich.enrich_as_of(loans, latest_snapshots(drivers)))
    got = {r["date"]: r for r in out.collect()}
    assert set(got) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}
    d3 = got[dt.date(2024, 1, 3)]
    assert (d3.total_loan_amount, d3.avg_loan_amount, d3.sum_current_debt) == (6000.0, 3000.0, 1400.0)
    assert (d3.avg_interest_rate, d3.min_interest_rate, d3.max_interest_rate) == (7.0, 6.0, 8.0)
    assert (d3.avg_score, d3.avg_monthly_salary, d3.category) == (99.0, 3200.0, "GOLD")
    d1 = got[dt.date(2024, 1, 1)]
    assert (d1.category, d1.sum_current_debt, d1.avg_score, d1.avg_monthly_salary) == ("OTHERS", 0.0, 100.0, 1500.0)


def test_customer_join_kpis_without_pairs(spark):
    loans, drivers = _inputs(spark)
    got = {(r["date"], r["payment_period"], r["category"]): r
           for r in kpis.loan_kpis_customer_join(loans, drivers).collect()}
    jan1 = got[(dt.date(2024, 1, 1), 12, "GOLD")]
    assert jan1.total_loan_amount == 7000.0 and abs(jan1.avg_loan_amount - 7000 / 3) < 1e-9
    assert jan1.sum_current_debt == 1500.0 and abs(jan1.avg_interest_rate - 19 / 3) < 1e-9
    jan3 = got[(dt.date(2024, 1, 3), 12, "GOLD")]
    assert jan3.sum_current_debt == 2100.0 and jan3.avg_score == 99.0
    basic = got[(dt.date(2024, 1, 3), 36, "BASIC")]
    assert (basic.total_loan_amount, basic.avg_score, basic.avg_monthly_salary) == (900.0, 39.0, 2000.0)
    assert len(got) == 4


def test_merge_by_key_matches_sql_merge(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "n")], "k int, v string")
    source = spark.createDataFrame([(2, "B"), (3, None), (4, "e"), (None, "m")], "k int, v string")
    got = sorted(merge_by_key(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    assert [tuple(r) for r in got] == [(1, "a"), (2, "B"), (2, "B"), (3, None), (4, "e"), (None, "m"), (None, "n")]
    assert duplicate_keys(target, ["k"]).collect()[0]["k"] == 2
