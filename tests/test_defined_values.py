"""Cases with expected values written by hand: cells, tied quantiles, bookmarks and full rebuilds."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from loanlake.functions.cells import double_cell, int_cell, loan_date_cell, snapshot_date_cell
from loanlake.operators.latest import latest_by_key_strict
from loanlake.operators.quality import EMAIL_PATTERN
from loanlake.plans import reports, tables
from loanlake.plans.jobs import LOAN_KPIS, DailyJobs
from loanlake.sources.feeds import FEEDS, LOANS, read_lines
from loanlake.sources.warehouse import Warehouse


def test_line_breaks_and_year_zero_are_malformed(spark):
    one = spark.range(1)

    def value(cell, text):
        return one.select(cell(F.lit(text))).first()[0]

    assert value(int_cell, "12") == 12 and value(int_cell, "12\n") is None
    assert value(double_cell, " 1.5 ") == 1.5 and value(double_cell, "1.5\n") is None
    assert value(loan_date_cell, "31/12/9999") == datetime.date(9999, 12, 31)
    assert value(loan_date_cell, "01/01/0000") is None and value(snapshot_date_cell, "0000-01-01") is None
    emails = [("a@b.c", True), ("a@b.c\n", False), ("a b@c.d", False), ("a b@c.d", False)]
    got = spark.createDataFrame(emails, "email string, ok boolean").select(F.col("email").rlike(EMAIL_PATTERN), "ok").collect()
    assert all(a == b for a, b in got)


def test_tied_amounts_keep_the_median(spark, scratch):
    # Made-up loans: 20 of 1, 60 of 1000 and 20 of 2000.
    amounts = ["1"] * 20 + ["1000"] * 60 + ["2000"] * 20
    rows = [("05/01/2024", f"C{i:010d}", "12", a, "USD", "WEB", "5.0", "f.csv", datetime.datetime(2024, 1, 6), i + 2)
            for i, a in enumerate(amounts)]
    spark.createDataFrame(rows, "date string, customerId string, paymentPeriod string, loanAmount string, currencyType string, "
                                "evaluationChannel string, interest_rate string, file_name string, file_time timestamp, line_no int"
                          ).write.parquet(f"{scratch}/loan_feed.parquet")
    assert reports.approx_loan_amount_quantiles(spark, scratch).first()["p50"] == 1000


def test_an_earlier_run_time_changes_nothing_and_landing_starves_no_load(spark, small, scratch):
    jobs = DailyJobs(spark, Warehouse(spark, scratch), {f.name: read_lines(spark, small, f) for f in FEEDS})
    jobs.setup()
    lines = read_lines(spark, small, LOANS)
    tables.land_raw(jobs.wh, lines, LOANS, 1_800_000_000_000_000)
    for run_time in ("2027-01-01 00:00:00", "2024-02-01 00:00:00", "2027-01-02 00:00:00"):
        jobs.marks.refresh()
        jobs.silver_loans(run_time)
        assert jobs.wh.read("silver_loans").count() == lines.count()


def test_full_rebuild_leaves_no_old_partition(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace_table(LOAN_KPIS, spark.sql("select 1 as n, date'2024-01-01' as date union all select 2, date'2024-01-02'"), ["date"])
    wh.replace_table(LOAN_KPIS, spark.sql("select 3 as n, date'2024-01-02' as date"), ["date"])
    assert [r["n"] for r in spark.read.parquet(wh.path(LOAN_KPIS)).collect()] == [3]


def test_two_versions_at_one_delivery_position_are_refused(spark, capsys):
    versions = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("b", 1, "only")], "id string, at int, v string")
    newest = latest_by_key_strict(versions, ["id"], ["at"], "two versions")
    assert {tuple(r) for r in newest.collect()} == {("a", 2, "new"), ("b", 1, "only")}
    newest.explain()
    assert "WindowGroupLimit" in capsys.readouterr().out
    tied = versions.union(spark.createDataFrame([("a", 2, "other")], versions.schema))
    with pytest.raises(Exception, match="two versions"):
        latest_by_key_strict(tied, ["id"], ["at"], "two versions").collect()
