"""Runs of the daily jobs over the landed feeds, each in a fresh warehouse folder.

Every function takes a session and the folder of landed tables, runs the jobs of
``loanlake.plans.jobs`` the way a scheduler would (seeded bookmarks, run times fixed at
start, retries after interruptions) and returns the resulting table. The warehouse lives
under the session's checkpoint folder, on shared storage.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.cells import utc_date
from loanlake.functions.instants import to_micros
from loanlake.operators import quality
from loanlake.plans.jobs import JOB_IDS, DailyJobs, Interrupted
from loanlake.plans.tables import land_raw
from loanlake.session import new_work_folder
from loanlake.sources.deliveries import write_csv_files
from loanlake.sources.feeds import DRIVERS, FEEDS, LOANS, csv_landing, read_lines
from loanlake.sources.warehouse import Warehouse

DAY_US = 86_400_000_000


def open_jobs(spark: SparkSession, folder: str, label: str, clock=None, quarantine: bool = False) -> DailyJobs:
    """Daily jobs over the landed tables in ``folder``, in a new warehouse, set up and seeded."""
    wh = Warehouse(spark, new_work_folder(spark, label))
    jobs = DailyJobs(spark, wh, {f.name: read_lines(spark, folder, f) for f in FEEDS}, clock=clock, quarantine=quarantine)
    jobs.setup()
    return jobs


def _now() -> int:
    return time.time_ns() // 1000


def silver_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered loan file into the silver loan table in one run."""
    jobs = open_jobs(spark, folder, "silver-loans")
    jobs.silver_loans(_now())
    return jobs.silver_loans_table()


def silver_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered snapshot file into the silver driver table in one run."""
    jobs = open_jobs(spark, folder, "silver-drivers")
    jobs.silver_drivers(_now())
    return jobs.silver_drivers_table()


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Append every delivered customer file to the customer change log in one run."""
    jobs = open_jobs(spark, folder, "silver-customers")
    jobs.silver_customers(_now())
    return jobs.silver_customers_table()


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the customer files, then merge the change log into the customer master."""
    jobs = open_jobs(spark, folder, "customer-master")
    jobs.silver_customers(_now())
    jobs.customer_master()
    return jobs.master_table()


def customer_master_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The master merge stops after publishing but before its bookmark advance, then reruns."""
    jobs = open_jobs(spark, folder, "customer-master-restart")
    jobs.silver_customers(_now())
    try:
        jobs.customer_master(interrupt=True)
    except Interrupted:
        pass
    jobs.customer_master()
    return jobs.master_table()


def silver_loans_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The silver loan load stops after its write but before its bookmark advance, then reruns
    the same batch; a further run with no new files follows."""
    jobs = open_jobs(spark, folder, "silver-loans-restart")
    hi = _now()
    try:
        jobs.silver_loans(hi, interrupt=True)
    except Interrupted:
        pass
    jobs.silver_loans(hi)
    jobs.silver_loans(_now())
    return jobs.silver_loans_table()


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest loans and snapshots, then build the feature table with the incremental job."""
    jobs = open_jobs(spark, folder, "loan-features")
    hi = _now()
    jobs.silver_drivers(hi)
    jobs.silver_loans(hi)
    jobs.loan_features()
    return jobs.features_table()


def loan_features_incremental(spark: SparkSession, folder: str, t1: str = "2024-02-15 00:00:00") -> DataFrame:
    """Features built from the files up to ``t1``, then updated once after all later files."""
    jobs = open_jobs(spark, folder, "loan-features-incremental")
    for hi in (to_micros(t1), _now()):
        jobs.silver_drivers(hi)
        jobs.silver_loans(hi)
        jobs.loan_features()
    return jobs.features_table()


def gold_loan_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest loans and snapshots, build features and rebuild the KPI table."""
    jobs = open_jobs(spark, folder, "gold-loan-kpis")
    hi = _now()
    jobs.silver_drivers(hi)
    jobs.silver_loans(hi)
    jobs.loan_features()
    jobs.gold_loan_kpis()
    return jobs.kpi_table()


def loan_kpi_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Month and quarter KPIs merged from the stored daily states, after the files came in two deliveries."""
    jobs = open_jobs(spark, folder, "loan-kpi-periods")
    for hi in (to_micros("2024-02-15 00:00:00"), _now()):
        jobs.silver_drivers(hi)
        jobs.silver_loans(hi)
        jobs.loan_features()
        jobs.gold_loan_kpis(waiting_only=True)
    return jobs.kpi_periods_table()


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan date, the totals of the stored feature table against those of the stored KPI table."""
    jobs = open_jobs(spark, folder, "kpi-reconciliation")
    jobs.run_all(_now())
    return jobs.kpi_checks()


def master_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The stored customer master checked against every delivered customer line."""
    jobs = open_jobs(spark, folder, "master-reconciliation")
    jobs.silver_customers(_now())
    jobs.customer_master()
    return jobs.master_checks()


def master_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the customer master that daily runs over the customer files build."""
    jobs = open_jobs(spark, folder, "master-versions")
    jobs.silver_customers(_now(), backfill=True)
    return jobs.master_versions()


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """All six jobs once, from seeded bookmarks, at a run time after the last file."""
    jobs = open_jobs(spark, folder, "daily-run")
    jobs.run_all(_now())
    return jobs.kpi_table()


def run_audit_of_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows that the six jobs write in one run over all files, with any error they logged."""
    jobs = open_jobs(spark, folder, "run-audit")
    jobs.run_all(_now())
    return jobs.audit_table()


def daily_run_recovery(spark: SparkSession, folder: str, message: str = 'can\'t finish "write"') -> DataFrame:
    """Each job in turn stops after its table write; the run is started again until it gets through.

    One row per attempt and job started, from the stored audit and error logs, with the rows that the
    job's table held after the attempt. The counts show that no retry loses or doubles rows.
    """
    jobs = open_jobs(spark, folder, "daily-run-recovery")
    hi, held = _now(), []
    for attempt, failing in enumerate([*JOB_IDS, None], start=1):
        run = DailyJobs(spark, jobs.wh, jobs.landing)
        run.stops = {failing: message} if failing else {}
        try:
            run.run_all(hi)
        except Interrupted:
            pass
        started = list(JOB_IDS)[:attempt]
        held += [(attempt, str(run.job_run_id), job, run.table_rows(job)) for job in started]
    counts = spark.createDataFrame(held, "attempt int, job_run_id string, job string, table_rows long")
    return jobs.audit_table().join(counts, ["job_run_id", "job"]).select(
        "attempt", "job", "status", "rows_read", "rows_written", "table_rows", "error_message")


def loan_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of the silver loan load: lines with a missing or malformed value, and which."""
    jobs = open_jobs(spark, folder, "loan-rejects", quarantine=True)
    jobs.silver_loans(_now())
    return jobs.rejects_table(LOANS)


def snapshot_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of the snapshot load: lines whose values defaults would hide."""
    jobs = open_jobs(spark, folder, "snapshot-rejects", quarantine=True)
    jobs.silver_drivers(_now())
    return jobs.rejects_table(DRIVERS)


def withdraw_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs after a daily run from which loan files sent twice were taken out again."""
    jobs = open_jobs(spark, folder, "withdraw-resent")
    jobs.run_all(_now())
    jobs.withdraw_files(quality.resent_files(read_lines(spark, folder, LOANS), LOANS))
    return jobs.kpi_table()


def csv_landing_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily jobs over landing folders of CSV files: each enriched loan with its borrower's master record.

    The landed tables are first written back as the CSV files they came from.
    """
    root = new_work_folder(spark, "csv-landing")
    for feed in FEEDS:
        write_csv_files(spark, read_lines(spark, folder, feed), feed, f"{root}/landing/{feed.name}")
    return run_csv_landing(spark, f"{root}/landing", f"{root}/warehouse").borrowers_table()


def run_csv_landing(spark: SparkSession, landing: str, warehouse: str) -> DailyJobs:
    """Lands the new files of the feeds' folders under ``landing`` as raw text, then runs the daily jobs on them."""
    jobs = DailyJobs(spark, Warehouse(spark, warehouse), {f.name: csv_landing(spark, f"{landing}/{f.name}", f) for f in FEEDS})
    jobs.setup()
    hi = _now()
    for feed in FEEDS:
        land_raw(jobs.wh, jobs.landing[feed.name], feed, hi)
    jobs.run_all(hi)
    return jobs


def delivery_days(spark: SparkSession, folder: str) -> tuple[int, int]:
    """First and last UTC delivery day (epoch microseconds of 00:00) over all feeds."""
    days = None
    for f in FEEDS:
        d = read_lines(spark, folder, f).select(utc_date("file_time").alias("d"))
        days = d if days is None else days.unionByName(d)
    row = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return to_micros(row["lo"].isoformat()), to_micros(row["hi"].isoformat())


def delivery_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The daily jobs once per delivery day, each run reading that day's files; final KPIs."""
    jobs = open_jobs(spark, folder, "delivery-replay")
    first, last = delivery_days(spark, folder)
    day = first
    while day <= last:
        jobs.run_all(day + DAY_US)
        day += DAY_US
    return jobs.kpi_table()
