"""Daily jobs: incremental runs equal one full load, reruns change nothing, retries never
duplicate, and failures are logged and re-raised."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from loanlake.functions.instants import to_micros
from loanlake.operators import clean
from loanlake.operators.watermarks import RewindRefused
from loanlake.plans import daily, reports, tables
from loanlake.plans.jobs import JOB_IDS, DailyJobs, Interrupted
from loanlake.sources.feeds import FEEDS, read_lines
from loanlake.sources.warehouse import Warehouse

SPLIT = to_micros("2024-02-10 00:00:00")
LATER = to_micros("2025-01-01 00:00:00")


def _jobs(spark, folder, root, landing=None):
    landing = landing or {f.name: read_lines(spark, folder, f) for f in FEEDS}
    jobs = DailyJobs(spark, Warehouse(spark, root), landing)
    jobs.setup()
    return jobs


def test_two_deliveries_equal_one_load(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    jobs.run_all(SPLIT)
    jobs.run_all(LATER)
    assert not mismatches(spark_rows(jobs.kpi_table()), spark_rows(reports.gold_loan_kpis(spark, small)))
    assert not mismatches(spark_rows(jobs.features_table()), spark_rows(reports.loan_features(spark, small)))
    master = jobs.master_table().drop("IngestedDate")
    expected = reports.customer_master_as_of(spark, small, "2100-01-01 00:00:00").drop("as_of_file_time")
    assert not mismatches(spark_rows(master), spark_rows(expected))
    checks = dict(jobs.master_checks().collect())
    assert checks["ids_in_log"] == checks["ids_in_master"] and checks["stale_rows"] == 0 == checks["duplicate_ids"]


def test_each_job_may_fail_and_is_made_up_for(spark, small, scratch, monkeypatch):
    jobs = _jobs(spark, small, scratch)
    write = Warehouse.replace_partitions
    for table in ("silver_customers", "silver_drivers", "silver_loans", "customer_master", "loan_features", "loan_kpis"):

        def fail(self, name, *args, broken=table, **kwargs):
            if name == broken:
                raise OSError(f"no space for {name}")  # made up for the test
            write(self, name, *args, **kwargs)

        monkeypatch.setattr(Warehouse, "replace_partitions", fail)
        with pytest.raises(OSError, match=table):
            jobs.run_all(LATER)
    monkeypatch.undo()
    # A new process over the same warehouse finds the waiting dates in the stored backlog.
    jobs = _jobs(spark, small, scratch)
    jobs.run_all(LATER)
    assert not mismatches(spark_rows(jobs.kpi_table()), spark_rows(reports.gold_loan_kpis(spark, small)))
    assert jobs.silver_loans_table().count() == read_lines(spark, small, FEEDS[0]).count()
    assert _jobs(spark, small, scratch).backlog.dates() == []


def test_earlier_run_time_changes_nothing(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    jobs.silver_loans(LATER)
    jobs.silver_loans(SPLIT)
    jobs.silver_loans(LATER)
    assert jobs.silver_loans_table().count() == read_lines(spark, small, FEEDS[0]).count()


@pytest.mark.parametrize("part", ["file", "date"])
def test_reloading_part_of_a_delivery_keeps_every_loan(spark, small, scratch, part):
    lines = read_lines(spark, small, FEEDS[0])
    wh = Warehouse(spark, scratch)
    tables.load_daily_loans(wh, lines)
    column = "file_name" if part == "file" else "date"
    busiest = lines.groupBy(column).count().orderBy(F.desc("count"), column).first()[column]
    tables.load_daily_loans(wh, lines.where(F.col(column) == busiest))
    cells = ["date", "customer_id", "loan_amount", "InputFile"]
    expected = clean.typed_loans(lines).withColumnRenamed("file_name", "InputFile")
    assert not mismatches(spark_rows(wh.read(tables.DAILY_LOANS).select(cells)), spark_rows(expected.select(cells)))


def test_rerun_without_new_files_changes_nothing(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    jobs.run_all(LATER)
    before = {n: spark_rows(t()) for n, t in [("loans", jobs.silver_loans_table), ("kpis", jobs.kpi_table),
                                               ("master", jobs.master_table)]}
    recs = jobs.run_all(LATER + 1)
    assert recs["silver_loans"].rows_written == 0 and recs["loan_features"].rows_written == 0
    after = {n: spark_rows(t()) for n, t in [("loans", jobs.silver_loans_table), ("kpis", jobs.kpi_table),
                                              ("master", jobs.master_table)]}
    for n in before:
        assert not mismatches(before[n], after[n]), n


def test_interrupted_load_replaces_its_batch(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    with pytest.raises(Interrupted):
        jobs.silver_loans(LATER, interrupt=True)
    jobs.silver_loans(LATER)
    jobs.silver_loans(LATER + 1)
    lines = read_lines(spark, small, FEEDS[0])
    assert jobs.silver_loans_table().count() == lines.count()
    audit = jobs.runlog.audit_rows().groupBy("status").count().collect()
    assert dict((r["status"], r["count"]) for r in audit) == {"Failed": 1, "Success": 2}
    errors = jobs.runlog.error_rows().collect()
    assert len(errors) == 1 and errors[0]["error_message"].startswith("Error:")


def test_failed_job_logs_and_reraises(spark, small, scratch):
    # A made-up landing that lacks a cell column, so the loan load cannot be planned.
    bad = {f.name: read_lines(spark, small, f) for f in FEEDS}
    bad["transactions"] = bad["transactions"].drop("interest_rate")
    jobs = _jobs(spark, small, scratch, bad)
    with pytest.raises(Exception):
        jobs.silver_loans(LATER)
    audit = jobs.runlog.audit_rows().collect()
    assert [r["status"] for r in audit] == ["Failed"] and audit[0]["operation"] is None
    err = jobs.runlog.error_rows().collect()
    assert len(err) == 1 and err[0]["error_message"].startswith("Error:") and "interest_rate" in err[0]["error_message"]
    assert jobs.marks.get("Ingest transactions") == to_micros("1999-12-31 00:00:00.313")


def test_backdated_customer_file_does_not_override_newer_version(spark, small, scratch):
    lines = read_lines(spark, small, FEEDS[2])
    last_file = lines.agg(F.max_by("file_name", "file_time")).first()[0]
    newest_first = {f.name: read_lines(spark, small, f) for f in FEEDS}
    jobs = _jobs(spark, small, scratch, newest_first)
    cust = jobs.landing["customers"]
    jobs.landing["customers"] = cust.where(F.col("file_name") == last_file)
    jobs.silver_customers(LATER)
    jobs.customer_master()
    jobs.landing["customers"] = cust
    jobs.marks.set("Ingest customers", to_micros("1999-12-31 00:00:00.313"))
    jobs.silver_customers(LATER + 1)
    jobs.customer_master()
    master = jobs.master_table().drop("IngestedDate")
    expected = reports.customer_master_as_of(spark, small, "2100-01-01 00:00:00").drop("as_of_file_time")
    assert not mismatches(spark_rows(master), spark_rows(expected))


def test_ingest_bookmarks_cannot_be_rewound(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    with pytest.raises(RewindRefused):
        jobs.marks.rewind("Ingest transactions", 0)
    jobs.marks.rewind("transform transactions", to_micros("2024-02-01 00:00:00"))
    assert jobs.marks.refresh()["transform transactions"] == to_micros("2024-02-01 00:00:00")


def test_silver_loans_counts_unparsed_dates(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    rec = jobs.silver_loans(LATER)
    expected = jobs.silver_loans_table().where(F.col("date").isNull()).count()
    assert rec.extra["unparsed_dates"] == expected > 0


def test_feature_job_counts_loans_without_snapshot(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    jobs.silver_drivers(LATER)
    jobs.silver_loans(LATER)
    rec = jobs.loan_features()
    assert rec.extra["loans_without_snapshot"] == reports.loans_without_snapshot(spark, small).agg(
        F.sum("unmatched_loans")).first()[0]


def test_write_history_from_audit(spark, small, scratch):
    jobs = _jobs(spark, small, scratch)
    jobs.run_all(SPLIT)
    jobs.run_all(LATER)
    history = {(r["target"], r["version"]) for r in jobs.runlog.write_history().collect()}
    assert ("silver_loans", 0) in history and ("silver_loans", 1) in history
    assert ("loan_kpis", 1) in history


def test_recovery_log_shows_one_failure_per_job(spark, small):
    rows = {(r["attempt"], r["job"]): r for r in daily.daily_run_recovery(spark, small).collect()}
    assert len(rows) == 27
    clean_run = {r["job"]: r for r in daily.run_audit_of_daily_run(spark, small).collect()}
    loans = read_lines(spark, small, FEEDS[0]).count()
    assert clean_run["silver_loans"]["rows_read"] == clean_run["silver_loans"]["rows_written"] == loans
    names = list(clean_run[j]["job"] for j in JOB_IDS)
    for (attempt, job), row in rows.items():
        failed_at = names.index(job) + 1
        assert row["table_rows"] == clean_run[job]["rows_written"], (attempt, job)
        if attempt == failed_at:
            assert (row["status"], row["error_message"], row["rows_read"]) == ("Failed", 'Error:can\'t finish "write"', None)
        else:
            counts = (clean_run[job]["rows_read"], clean_run[job]["rows_written"]) if attempt == failed_at + 1 else (0, 0)
            assert (row["status"], row["error_message"]) == ("Success", None)
            assert (row["rows_read"], row["rows_written"]) == counts, (attempt, job)
