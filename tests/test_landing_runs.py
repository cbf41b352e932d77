"""CSV files and file streams through to the KPIs, files withdrawn again, and stored rejects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from loanlake.functions.instants import to_micros
from loanlake.operators import kpis, quality
from loanlake.operators.clean import typed_drivers, typed_loans
from loanlake.operators.enrich import enrich_as_of
from loanlake.operators.latest import latest_snapshots
from loanlake.plans import  tables
from loanlake.plans.jobs import DailyJobs
from loanlake.sources.feeds import CUSTOMERS, DRIVERS, FEEDS, LOANS, read_lines
from loanlake.sources.warehouse import Warehouse

LATER = to_micros("2025-01-01 00:00:00")

# Made-up customer lines with cells that CSV must quote; the second file holds two versions of C1.
CUSTOMER_LINES = [
    ("C1", "Ana", 'Lee "Al"', " 555,1 ", None, "F", "1 Main St\nSpringfield", "true", "a b.csv", "2024-01-05 10:00:00", 2),
    ("C2", "", "\tBo\r\nX", "\\", '"', "'", "a\\\"b,", " ", "a b.csv", "2024-01-05 10:00:00", 3),
    *[(f"C{i}", "n", None, None, None, None, "x\n" * (i % 3), "true", "a b.csv", "2024-01-05 10:00:00", i) for i in range(4, 3000)],
    ("C1", "Ana", "Old", "1", None, "F", "x", "true", "c.csv", "2024-01-06 10:00:00", 2),
    ("C1", "Ana", "New", "1", None, "F", "x", "false", "c.csv", "2024-01-06 10:00:00", 3),
]


def customer_lines(spark):
    lines = spark.createDataFrame(CUSTOMER_LINES, ", ".join(f"{c} string" for c in CUSTOMERS.cells) + ", file_name string, t string, line_no int")
    return lines.withColumn("file_time", F.to_timestamp("t")).drop("t")


def test_withdrawn_files_stay_out(spark, small, scratch, monkeypatch):
    landing = {f.name: read_lines(spark, small, f) for f in FEEDS}
    jobs = DailyJobs(spark, Warehouse(spark, scratch), landing, quarantine=True)
    jobs.setup()
    # One day's loans arrive in a batch of their own, which a withdrawal empties.
    first = landing[LOANS.name].agg(F.min("file_time")).first()[0]
    jobs.run_all(first.strftime("%Y-%m-%d %H:%M:%S.%f"))
    jobs.run_all(LATER)
    copies = quality.resent_files(landing[LOANS.name], LOANS).select("file_name")
    files = copies.union(landing[LOANS.name].where(F.col("file_time") == F.lit(first)).select("file_name")).distinct()
    kept = landing[LOANS.name].join(files, "file_name", "left_anti")
    assert copies.count() and kept.count() < landing[LOANS.name].count()
    wanted = spark_rows(kpis.loan_kpis(enrich_as_of(typed_loans(kept), latest_snapshots(typed_drivers(landing[DRIVERS.name])))))

    replace = Warehouse.replace_partitions

    def fail(self, name, *args, **kwargs):
        if name == "silver_loans":
            raise OSError("no space")  # made up for the test
        replace(self, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace_partitions", fail)
    with pytest.raises(OSError, match="no space"):
        jobs.withdraw_files(files)
    monkeypatch.undo()
    assert jobs.audit_table().where("job = 'withdraw_files' and status = 'Failed' and error_message like '%no space%'").count() == 1
    for _ in range(2):
        jobs.withdraw_files(files)
        assert jobs.silver_loans_table().count() == kept.count()
        assert not mismatches(spark_rows(jobs.kpi_table()), wanted)
    # A transform that starts anew, and a daily run, find nothing of the withdrawn files.
    jobs.marks.rewind(LOANS.transform_process, to_micros("1999-12-31 00:00:00.313"))
    jobs.run_all(LATER + 1)
    assert not mismatches(spark_rows(jobs.kpi_table()), wanted)


def test_rejects_are_stored_once(spark, small, scratch):
    jobs = DailyJobs(spark, Warehouse(spark, scratch), {f.name: read_lines(spark, small, f) for f in FEEDS}, quarantine=True)
    jobs.setup()
    with pytest.raises(Exception, match="stopped"):
        jobs.silver_loans(LATER, interrupt=True)
    jobs.silver_loans(LATER)
    lines = read_lines(spark, small, LOANS)
    assert not mismatches(spark_rows(jobs.rejects_table(LOANS)), spark_rows(quality.loan_parse_rejects(lines)))
    assert jobs.silver_loans_table().count() == lines.count()


def test_part_of_a_partition_can_be_loaded_again(spark, small, scratch):
    wh, lines = Warehouse(spark, scratch), read_lines(spark, small, LOANS)
    tables.load_daily_loans(wh, lines)
    tables.load_daily_loans(wh, lines.where("date is null or date = ''"))
    tables.load_daily_loans(wh, lines.where("line_no % 7 = 3"))
    assert wh.read("loans_daily").count() == lines.count()
