"""The six daily jobs of the lending warehouse, incremental and safe to rerun.

1. ``silver_customers``, ``silver_drivers``, ``silver_loans`` read the files delivered after
   their feed's ingest bookmark and up to the run time ``hi`` (fixed when the job starts),
   type and clean them, and write them as one batch partition keyed by the batch's lower
   bound. A retried batch has the same lower bound and replaces its own partition, so it
   never duplicates rows. The bookmark advances to ``hi`` only after the write.
2. ``customer_master`` merges the customer versions ingested since its transform bookmark
   (up to the ingest bookmark) into the master, newest delivery winning, and rewrites only the
   hash parts of the master that hold these customers.
3. ``loan_features`` recomputes the loan dates touched by new loans or new snapshots and
   replaces exactly those date partitions of the feature table.
4. ``gold_loan_kpis`` rebuilds the KPI table (partitioned by date) from the features. It stores sums
   and counts, so the KPIs of months and quarters come from it without reading features; in a daily run only the dates rewritten since the KPIs last caught up are recomputed. Those dates
   are stored before the feature bookmarks advance, so a failed KPI job is made up for later.

Every job writes one audit row; a failing job writes an error row and a ``Failed`` audit row
and re-raises. Only bookmarks, counts and the list of affected dates reach the Spark driver.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.instants import next_midnight, to_micros
from loanlake.operators import clean, enrich, kpis, quality
from loanlake.operators.customers import master_checks, master_versions
from loanlake.operators.latest import latest_by_key, latest_by_key_strict, non_null
from loanlake.sources.control import KpiBacklog, RunIds, RunLog, Watermarks
from loanlake.sources.feeds import CUSTOMERS, DRIVERS, LOANS, Feed, Landing, lines_between
from loanlake.sources.history import BoundedHistory
from loanlake.sources.parts import PartedTable
from loanlake.sources.warehouse import Warehouse, observed

LOG = logging.getLogger("loanlake.jobs")

SILVER_LOANS = "silver_loans"
SILVER_DRIVERS = "silver_drivers"
SILVER_CUSTOMERS = "silver_customers"
CUSTOMER_MASTER = "customer_master"
LOAN_FEATURES = "loan_features"
LOAN_KPIS = "loan_kpis"
SNAPSHOTS_DAILY = "snapshots_daily"
BATCH = "batch"
# Lines that silver keeps although a required value is missing or malformed, by feed.
REJECTS = {LOANS.name: "rejected_loans", DRIVERS.name: "rejected_drivers"}
REJECTS_SCHEMA = "file_name string, line_no int, customer_id string, reasons array<string>, batch long"
# Loan files that no load may bring back.
WITHDRAWN = "withdrawn_files"
WITHDRAWN_SCHEMA = "file_name string"

# Scheduler job ids of the daily jobs, in run order.
JOB_IDS = {
    "silver_customers": 1,
    "silver_drivers": 2,
    "silver_loans": 3,
    "customer_master": 4,
    "loan_features": 5,
    "gold_loan_kpis": 6,
}
# Jobs that run on demand.
OTHER_JOB_IDS = {"withdraw_files": 7}

_LINEAGE = [
    T.StructField("IngestedDate", T.TimestampType()),
    T.StructField("InputFile", T.StringType()),
]
_SOURCE = [T.StructField("file_time", T.TimestampType()), T.StructField("line_no", T.IntegerType())]
_LOAN_FIELDS = [
    T.StructField("date", T.DateType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("payment_period", T.IntegerType()),
    T.StructField("loan_amount", T.DoubleType()),
    T.StructField("currency_type", T.StringType()),
    T.StructField("evaluation_chan", T.StringType()),
    T.StructField("interest_rate", T.DoubleType()),
]
_SNAPSHOT_FIELDS = [
    T.StructField("monthly_salary", T.IntegerType()),
    T.StructField("health_score", T.IntegerType()),
    T.StructField("current_debt", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("risky_customer_flag", T.BooleanType()),
]
_CUSTOMER_FIELDS = [T.StructField(c, T.StringType()) for c in clean.CUSTOMER_COLUMNS]
_BATCH = [T.StructField(BATCH, T.LongType())]

SILVER_LOANS_SCHEMA = T.StructType(_LOAN_FIELDS + _LINEAGE + _BATCH)
SILVER_DRIVERS_SCHEMA = T.StructType(_LOAN_FIELDS[:2] + _SNAPSHOT_FIELDS + _LINEAGE + _SOURCE + _BATCH)
SILVER_CUSTOMERS_SCHEMA = T.StructType(_CUSTOMER_FIELDS + _LINEAGE + _SOURCE + _BATCH)
MASTER_SCHEMA = T.StructType(_CUSTOMER_FIELDS + _LINEAGE + _SOURCE)
FEATURES_SCHEMA = T.StructType(_LOAN_FIELDS + _SNAPSHOT_FIELDS)
LOANS_DAILY_SCHEMA = T.StructType(_LOAN_FIELDS + [T.StructField("InputFile", T.StringType())] + _SOURCE)
SNAPSHOTS_DAILY_SCHEMA = T.StructType(
    _LOAN_FIELDS[:2] + _SNAPSHOT_FIELDS + [T.StructField("InputFile", T.StringType())] + _SOURCE
)
KPI_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("payment_period", T.IntegerType()),
        T.StructField("currency_type", T.StringType()),
        T.StructField("evaluation_chan", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("loans", T.LongType()),
    ]
    + [T.StructField(c, T.LongType() if c.endswith("_count") else T.DoubleType()) for c in kpis.STATE_COLUMNS]
)

# Tables of the daily jobs: stored schema and partition columns.
TABLES = {
    SILVER_LOANS: (SILVER_LOANS_SCHEMA, [BATCH]),
    SILVER_DRIVERS: (SILVER_DRIVERS_SCHEMA, [BATCH]),
    SILVER_CUSTOMERS: (SILVER_CUSTOMERS_SCHEMA, [BATCH]),
    LOAN_FEATURES: (FEATURES_SCHEMA, ["date"]),
    LOAN_KPIS: (KPI_SCHEMA, ["date"]),
    SNAPSHOTS_DAILY: (SNAPSHOTS_DAILY_SCHEMA, ["date"]),
}


# The table that each daily job writes.
TARGETS = {
    "silver_customers": SILVER_CUSTOMERS,
    "silver_drivers": SILVER_DRIVERS,
    "silver_loans": SILVER_LOANS,
    "customer_master": CUSTOMER_MASTER,
    "loan_features": LOAN_FEATURES,
    "gold_loan_kpis": LOAN_KPIS,
}


class Interrupted(RuntimeError):
    """Raised to stop a job between its table write and its bookmark advance."""


# Failure raised by the master merge when delivery order cannot rank two versions of an id.
UNORDERED = "a customer id has two versions with the same delivery position"


@dataclass
class TaskRecord:
    rows_read: int | None = None
    rows_written: int | None = None
    operation: str | None = None
    committed_us: int | None = None
    extra: dict = field(default_factory=dict)


def _ts(micros: int) -> Column:
    return F.timestamp_micros(F.lit(micros))


def count_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with a row count observed when it is next computed."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


class DailyJobs:
    """The daily jobs over one warehouse and one set of landed feeds.

    ``landing`` maps a feed name (``transactions``, ``customer_drivers``, ``customers``) to
    the DataFrame of its landed lines, or to its CSV folder (``csv_landing``). ``clock`` returns the current time in epoch
    microseconds and fixes each job's ``hi``; inject it to make runs reproducible.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse, landing: dict[str, Landing],
                 clock: Callable[[], int] | None = None, job_run_id: int | None = None, quarantine: bool = False):
        """With ``quarantine`` the silver loads also store which lines lack a valid value, and where."""
        self.spark = spark
        self.quarantine = quarantine
        self.wh = warehouse
        self.landing = landing
        self.marks = Watermarks(warehouse)
        self.backlog = KpiBacklog(warehouse)
        self.runlog = RunLog(warehouse)
        self.master = master_store(warehouse)
        self.clock = clock or (lambda: time.time_ns() // 1000)
        self.job_run_id = job_run_id if job_run_id is not None else self.clock()
        self._task_counter = 0
        # Jobs to stop between their table write and their bookmark, with the message they fail with.
        self.stops: dict[str, str] = {}

    # ------------------------------------------------------------------ run bookkeeping

    def _ids(self, job: str) -> RunIds:
        self._task_counter += 1
        return RunIds((JOB_IDS | OTHER_JOB_IDS).get(job, 0), self.job_run_id, self.job_run_id * 100 + self._task_counter)

    @contextmanager
    def _task(self, job: str, target: str) -> Iterator[TaskRecord]:
        ids = self._ids(job)
        start = self.clock()
        rec = TaskRecord()
        try:
            yield rec
        except Exception as e:
            end = self.clock()
            self.runlog.error(ids, str(e), start, end)
            self.runlog.audit(ids, "Failed", None, None, None, None, start, end, None)
            raise
        end = self.clock()
        self.runlog.audit(ids, "Success", target, rec.operation, rec.rows_read, rec.rows_written, start, end,
                          rec.committed_us)
        LOG.info("%s: read %s, wrote %s %s", job, rec.rows_read, rec.rows_written, rec.extra or "")

    def _written(self, job: str, interrupt: bool = False) -> None:
        """Called between a job's table write and its bookmark."""
        if interrupt or job in self.stops:
            raise Interrupted(self.stops.get(job, f"{job} stopped after its write before advancing its bookmark"))

    def setup(self) -> None:
        """Create missing tables (empty) and seed missing bookmarks; existing data is never touched."""
        for name, (schema, partition_by) in TABLES.items():
            if not self.wh.exists(name):
                self.wh.create(name, schema, partition_by)
        self.marks.seed()

    # ------------------------------------------------------------------ silver

    def _silver(self, job: str, feed: Feed, table: str, build: Callable[[DataFrame, Column], DataFrame],
                partition_by: list[str], hi: int | None, interrupt: bool,
                after_write: Callable[[DataFrame], None] | None = None,
                checks: dict[str, Column] | None = None) -> TaskRecord:
        with self._task(job, table) as rec:
            lo = self.marks.get(feed.ingest_process)
            # An earlier time than the bookmark reads nothing and leaves the bookmark where it is.
            hi = max(lo, to_micros(hi) if hi is not None else self.clock())
            window = lines_between(self.landing[feed.name], _ts(lo), _ts(hi))
            if feed is LOANS:
                window = window.join(F.broadcast(self.withdrawn()), "file_name", "left_anti")
            lines, seen = count_rows(window)
            rows, kept = count_rows(build(lines, _ts(hi)).withColumn(BATCH, F.lit(lo)))
            figures = Observation()
            if checks:
                rows = rows.observe(figures, *[cond.alias(name) for name, cond in checks.items()])
            self.wh.replace_partitions(table, rows, partition_by)
            if after_write is not None and observed(kept):
                # The stored batch, so that delivered files are read and typed once.
                after_write(self.wh.read(table, TABLES[table][0]).where(F.col(BATCH) == lo))
            if feed.name in REJECTS and self.quarantine:
                # The same partition key as the batch: a retry replaces its rejects as well.
                rejects = quality.PARSE_REJECTS[feed.name](window).withColumn(BATCH, F.lit(lo))
                self.wh.replace_partitions(REJECTS[feed.name], rejects, [BATCH])
            rec.rows_read, rec.rows_written = observed(seen), observed(kept)
            for name in checks or {}:
                rec.extra[name] = observed(figures, name)
            rec.operation, rec.committed_us = "WRITE", self.clock()
            self._written(job, interrupt)
            self.marks.set(feed.ingest_process, hi)
        return rec

    def silver_loans(self, hi: int | str | None = None, interrupt: bool = False) -> TaskRecord:
        """New loan lines, typed, with lineage; one partition per batch, rows sorted by business
        date within each file so that reads of a few dates skip the other row groups."""

        def build(lines: DataFrame, at: Column) -> DataFrame:
            return clean.silver_loans(lines, at).sortWithinPartitions("date")

        checks = {"unparsed_dates": F.count_if(F.col("date").isNull())}
        return self._silver("silver_loans", LOANS, SILVER_LOANS, build, TABLES[SILVER_LOANS][1], hi, interrupt,
                            checks=checks)

    def silver_drivers(self, hi: int | str | None = None, interrupt: bool = False) -> TaskRecord:
        """New snapshot lines, defaulted and flagged, with lineage and source order."""

        return self._silver("silver_drivers", DRIVERS, SILVER_DRIVERS, stored_snapshots, TABLES[SILVER_DRIVERS][1], hi, interrupt,
                            lambda stored: merge_snapshots(self.wh, stored))

    def silver_customers(self, hi: int | str | None = None, interrupt: bool = False, backfill: bool = False) -> TaskRecord:
        """New customer lines into the change log; a record repeated within a file counts once.

        A ``backfill`` gives each line the ingest time of the daily run at 00:00 UTC that would have read
        it, so many days load at once and the master can still be read as of each of them.
        """

        def build(lines: DataFrame, at: Column) -> DataFrame:
            if backfill:
                at = F.least(at, next_midnight("file_time"))
            typed = clean.typed_customers(lines).select(
                *clean.CUSTOMER_COLUMNS, at.alias("IngestedDate"), F.col("file_name").alias("InputFile"),
                "file_time", "line_no",
            )
            # Keep the last position of a repeated record so delivery order stays exact.
            return typed.groupBy(*clean.CUSTOMER_COLUMNS, "IngestedDate", "InputFile").agg(
                F.max("file_time").alias("file_time"), F.max("line_no").alias("line_no")
            )

        return self._silver("silver_customers", CUSTOMERS, SILVER_CUSTOMERS, build, TABLES[SILVER_CUSTOMERS][1], hi,
                            interrupt)

    # ------------------------------------------------------------------ gold

    def _since(self, rows: DataFrame, feed: Feed, lo: int) -> DataFrame:
        """Silver rows of a feed ingested after ``lo``. Only the batches that can hold them are opened.

        A batch is named by the ingest bookmark that its run started from.
        """
        first = self.marks.first_batch_after(feed.ingest_process, lo)
        return rows.where((F.col(BATCH) >= first) & (F.col("IngestedDate") > _ts(lo)))

    def new_customers(self, lo: int, hi: int) -> DataFrame:
        """Change-log rows ingested after ``lo`` and up to ``hi``."""
        log = self.wh.read(SILVER_CUSTOMERS, SILVER_CUSTOMERS_SCHEMA)
        return self._since(log, CUSTOMERS, lo).where(F.col("IngestedDate") <= _ts(hi))

    def customer_master(self, interrupt: bool = False) -> TaskRecord:
        """Merge newly ingested customer versions into the master by customer id."""
        with self._task("customer_master", CUSTOMER_MASTER) as rec:
            lo = self.marks.get(CUSTOMERS.transform_process)
            hi = self.marks.get(CUSTOMERS.ingest_process)
            batch = self.new_customers(lo, hi).drop(BATCH)
            known = batch.where(F.col("customer_id").isNotNull())
            newest = latest_by_key_strict(known, ["customer_id"], ["file_time", "InputFile", "line_no"], UNORDERED)
            rec.rows_read, rec.rows_written, rec.operation = 0, 0, "MERGE"
            # Without a new version the master stays as published.
            if lo < hi and self.master.upsert(newest, upsert_newest):
                rec.rows_read, rec.rows_written = batch.count(), self.master.read().count()
                rec.committed_us = self.clock()
                self._written("customer_master", interrupt)
            self.marks.set(CUSTOMERS.transform_process, hi)
        return rec

    def loan_features(self) -> TaskRecord:
        """Recompute the loan dates affected by new loans or new snapshots."""
        with self._task("loan_features", LOAN_FEATURES) as rec:
            marks = self.marks.get_all()
            init = to_micros("1999-12-31 00:00:00.313")
            lo_l, hi_l = marks.get(LOANS.transform_process, init), marks.get(LOANS.ingest_process, init)
            lo_d, hi_d = marks.get(DRIVERS.transform_process, init), marks.get(DRIVERS.ingest_process, init)
            loans = self._kept(self.wh.read(SILVER_LOANS, SILVER_LOANS_SCHEMA).where(F.col("IngestedDate") <= _ts(hi_l)))
            drivers = self.wh.read(SILVER_DRIVERS, SILVER_DRIVERS_SCHEMA).where(F.col("IngestedDate") <= _ts(hi_d))
            new_loans = self._since(loans, LOANS, lo_l)
            new_snaps = non_null(self._since(drivers, DRIVERS, lo_d), ["customer_id", "date"])
            dates = affected_dates(loans, new_loans, new_snaps)
            rec.extra["dates"] = dates
            if dates:
                seen, kept = rewrite_features(self.wh, loans, dates)
                # The audit counts feature rows on both sides.
                rec.rows_read = rec.rows_written = kept
                rec.extra["loans_without_snapshot"] = seen - kept
            else:
                rec.rows_read, rec.rows_written = 0, 0
            rec.operation, rec.committed_us = "WRITE", self.clock()
            self._written("loan_features")
            self.backlog.add(dates)
            self.marks.set_many([(LOANS.transform_process, hi_l), (DRIVERS.transform_process, hi_d)])
        return rec

    def gold_loan_kpis(self, waiting_only: bool = False) -> TaskRecord:
        """Rebuild the KPI table from the feature table.

        KPI groups include the loan date, so the KPIs of a date depend only on that date's
        feature partition. The whole table is replaced; with ``waiting_only`` only the partitions
        of dates whose features were rewritten since the KPIs last caught up, which gives the
        same table as a full rebuild.
        """
        with self._task("gold_loan_kpis", LOAN_KPIS) as rec:
            rec.operation = "CREATE OR REPLACE TABLE AS SELECT"
            if waiting_only:
                rec.rows_read, rec.rows_written = self._refresh_kpis()
            else:
                features, seen = count_rows(self.wh.read(LOAN_FEATURES, FEATURES_SCHEMA))
                out, kept = count_rows(kpis.kpi_states(features))
                self.wh.replace_table(LOAN_KPIS, out, ["date"])
                self._written("gold_loan_kpis")
                self.backlog.clear()
                rec.rows_read, rec.rows_written = observed(seen), observed(kept)
            rec.committed_us = self.clock()
        return rec

    def _refresh_kpis(self) -> tuple[int, int]:
        """Replaces the KPIs of all waiting dates; returns the features read and the KPI rows written."""
        dates = self.backlog.dates()
        if not dates:
            return 0, 0
        counts = rewrite_kpis(self.wh, dates)
        self._written("gold_loan_kpis")
        self.backlog.clear()
        return counts

    def withdraw_files(self, files: DataFrame) -> TaskRecord:
        """Takes the loan files named in ``files`` (column file_name) out of silver loans, features and KPIs.

        The names are stored first and every later load leaves these files out, so a failed
        withdrawal can be repeated and a retried load brings nothing back. Only the batches and loan dates that
        hold lines of the files are rewritten. Files already withdrawn or never loaded change nothing.
        """
        with self._task("withdraw_files", SILVER_LOANS) as rec:
            rec.operation = "DELETE"
            self.wh.append(WITHDRAWN, files.select("file_name").distinct().join(self.withdrawn(), "file_name", "left_anti"))
            loans = self.wh.read(SILVER_LOANS, SILVER_LOANS_SCHEMA)
            gone = self.withdrawn().withColumnRenamed("file_name", "InputFile")
            touched = loans.join(F.broadcast(gone), "InputFile", "left_semi").groupBy(BATCH, "date").agg(F.count(F.lit(1)).alias("n")).collect()
            rec.rows_read = rec.rows_written = sum(r["n"] for r in touched)
            kept = self._kept(loans)
            if dates := sorted({r["date"] for r in touched if r["date"] is not None}):
                rewrite_features(self.wh, kept, dates, shrinking=True)
                self.backlog.add(dates)
            self._refresh_kpis()
            # The lines go last: until then a repeated withdrawal finds them and does everything again.
            if batches := sorted({r[BATCH] for r in touched}):
                self.wh.replace_values(SILVER_LOANS, kept.where(F.col(BATCH).isin(batches)).sortWithinPartitions(BATCH, "date"), BATCH, batches, rebalance=False)
            rec.committed_us = self.clock()
        return rec

    def withdrawn(self) -> DataFrame:
        """Names of the loan files taken out for good: few enough to send to the loans, which need no shuffle then."""
        return self.wh.read(WITHDRAWN, WITHDRAWN_SCHEMA)

    def _kept(self, loans: DataFrame) -> DataFrame:
        """Silver loans without lines of withdrawn files."""
        gone = self.withdrawn().withColumnRenamed("file_name", "InputFile")
        return loans.join(F.broadcast(gone), "InputFile", "left_anti").select(loans.columns)

    # ------------------------------------------------------------------ orchestration

    def run_all(self, hi: int | str | None = None) -> dict[str, TaskRecord]:
        """The six jobs in order at one run time; the first failure stops the rest (and re-raises)."""
        hi = to_micros(hi) if hi is not None else self.clock()
        # Control rows are stored together at the end: waiting dates, then bookmarks, then the audit.
        with self.runlog.batched(), self.marks.batched(), self.backlog.batched():
            return {
                "silver_customers": self.silver_customers(hi),
                "silver_drivers": self.silver_drivers(hi),
                "silver_loans": self.silver_loans(hi),
                "customer_master": self.customer_master(),
                "loan_features": self.loan_features(),
                "gold_loan_kpis": self.gold_loan_kpis(waiting_only=True),
            }

    # ------------------------------------------------------------------ outputs

    def silver_loans_table(self) -> DataFrame:
        return self.wh.read(SILVER_LOANS, SILVER_LOANS_SCHEMA).select(*clean.LOAN_COLUMNS, *clean.SILVER_LINEAGE)

    def silver_drivers_table(self) -> DataFrame:
        return self.wh.read(SILVER_DRIVERS, SILVER_DRIVERS_SCHEMA).select(*clean.DRIVER_COLUMNS, *clean.SILVER_LINEAGE)

    def silver_customers_table(self) -> DataFrame:
        return self.wh.read(SILVER_CUSTOMERS, SILVER_CUSTOMERS_SCHEMA).select(
            *clean.CUSTOMER_COLUMNS, *clean.SILVER_LINEAGE
        )

    def master_table(self) -> DataFrame:
        return self.master.read().select(*clean.CUSTOMER_COLUMNS, *clean.SILVER_LINEAGE)

    def master_versions(self) -> DataFrame:
        """One row per run that changed the master: its time ``built_to`` and the master's rows then.

        ``master_at`` reads any of them.
        """
        return master_versions(self.wh.read(SILVER_CUSTOMERS, SILVER_CUSTOMERS_SCHEMA))

    def master_at(self, built_to: int | str) -> DataFrame:
        """The customer master as the run at ``built_to`` left it, from the change log."""
        log = self.new_customers(0, to_micros(built_to))
        rows = latest_by_key(non_null(log, ["customer_id"]), ["customer_id"], ["file_time", "InputFile", "line_no"])
        return rows.select(*clean.CUSTOMER_COLUMNS, *clean.SILVER_LINEAGE)

    def master_checks(self) -> DataFrame:
        """Faults of the stored master against the landed customer lines that its runs read."""
        marks = self.marks.get_all()
        window = lines_between(self.landing[CUSTOMERS.name], _ts(0), _ts(marks[CUSTOMERS.transform_process]))
        return master_checks(clean.typed_customers(window), self.master_table())

    def kpi_checks(self) -> DataFrame:
        """Per loan date, whether the stored KPIs add up to the stored features."""
        return kpis.kpi_reconciliation(self.features_table(), self.kpi_table())

    def rejects_table(self, feed: Feed) -> DataFrame:
        """Lines of a feed with a missing or malformed required value, and the cells concerned."""
        return self.wh.read(REJECTS[feed.name], REJECTS_SCHEMA).drop(BATCH)

    def features_table(self) -> DataFrame:
        return self.wh.read(LOAN_FEATURES, FEATURES_SCHEMA).select(*enrich.FEATURE_COLUMNS)

    def borrowers_table(self) -> DataFrame:
        """Each loan with its features and the borrower's name, address and status in the customer master."""
        people = self.master_table().select("customer_id", "first_name", "last_name", "customer_address", "active_status")
        return self.features_table().join(people, "customer_id", "left").select(*enrich.FEATURE_COLUMNS, *people.columns[1:])

    def table_rows(self, job: str) -> int:
        """Rows that the table of a daily job holds now."""
        name = TARGETS[job]
        table = self.master.read() if name == CUSTOMER_MASTER else self.wh.read(name, TABLES[name][0])
        return table.count()

    def audit_table(self) -> DataFrame:
        """Audited task runs with the name of their job and the message they left in the error log, if any."""
        job = F.lit(None).cast("string")
        for name, job_id in (JOB_IDS | OTHER_JOB_IDS).items():
            job = F.when(F.col("job_id") == str(job_id), name).otherwise(job)
        errors = self.runlog.error_rows().select(F.col("taskRunId").cast("string").alias("taskRunId"), "error_message")
        runs = self.runlog.audit_rows()
        return runs.join(errors, "taskRunId", "left").select(job.alias("job"), *runs.columns, "error_message")

    def kpi_table(self) -> DataFrame:
        return stored_kpis(self.wh)

    def kpi_periods_table(self) -> DataFrame:
        """KPIs per month and quarter, from the stored daily states alone."""
        return kpis.loan_kpi_periods(self.wh.read(LOAN_KPIS, KPI_SCHEMA))


def master_store(wh: Warehouse) -> PartedTable:
    """The customer master of a warehouse."""
    return PartedTable(wh, CUSTOMER_MASTER, MASTER_SCHEMA, "customer_id")


def stored_kpis(wh: Warehouse) -> DataFrame:
    """The daily KPIs of a warehouse."""
    return wh.read(LOAN_KPIS, KPI_SCHEMA).select(*kpis.KPI_KEYS, *kpis.measures())


def snapshot_history(wh: Warehouse) -> BoundedHistory:
    """The deduplicated daily snapshots, with each customer's last one before a month stored apart."""
    return BoundedHistory(wh, SNAPSHOTS_DAILY, SNAPSHOTS_DAILY_SCHEMA)


def rewrite_features(wh: Warehouse, loans: DataFrame, dates: list, shrinking: bool = False) -> tuple[int, int]:
    """Replaces the features of the given loan dates; returns how many loans they have, and how many with a snapshot.

    With ``shrinking`` a date may lose all its features, as after a withdrawal.
    """
    in_dates, seen = count_rows(loans.where(F.col("date").isin(dates) & F.col("customer_id").isNotNull()))
    snaps = snapshot_history(wh).read(min(dates), max(dates))
    features, kept = count_rows(enrich.enrich_as_of(in_dates, snaps))
    if shrinking:
        wh.replace_values(LOAN_FEATURES, features, "date", dates)
    else:
        wh.replace_partitions(LOAN_FEATURES, features, ["date"], rebalance=True)
    return observed(seen), observed(kept)


def rewrite_kpis(wh: Warehouse, dates: list) -> tuple[int, int]:
    """Replaces the KPIs of the given loan dates; returns the features read and the KPI rows written.

    Groups left without features disappear.
    """
    features, seen = count_rows(wh.read(LOAN_FEATURES, FEATURES_SCHEMA).where(F.col("date").isin(dates)))
    out, kept = count_rows(kpis.kpi_states(features))
    wh.replace_values(LOAN_KPIS, out, "date", dates)
    return observed(seen), observed(kept)


def stored_snapshots(lines: DataFrame, at: Column) -> DataFrame:
    """Snapshot lines as silver keeps them: defaulted and flagged, with lineage and source order."""
    return clean.typed_drivers(lines).select(
        *clean.DRIVER_COLUMNS, at.alias("IngestedDate"), F.col("file_name").alias("InputFile"), "file_time", "line_no")


def merge_daily_snapshots(wh: Warehouse, lines: DataFrame) -> None:
    """Merge a delivery of snapshot lines into the deduplicated table partitioned by snapshot date.

    Only the dates present in the delivery are touched: their stored rows and the new lines
    are reduced to the newest delivery per (customer_id, date) and those date partitions are
    replaced. Loading a delivery twice, or deliveries in any order or grouping, gives the
    same table. The touched dates are bounded by the calendar and listed for static
    partition pruning.
    """
    merge_snapshots(wh, clean.typed_drivers(lines))


def merge_snapshots(wh: Warehouse, typed: DataFrame) -> None:
    """As ``merge_daily_snapshots``, for lines already typed. Late ones also reach the stored past of later months."""
    new = typed.withColumnRenamed("file_name", "InputFile")
    snapshot_history(wh).refresh(merge_newest_by_day(wh, SNAPSHOTS_DAILY, SNAPSHOTS_DAILY_SCHEMA, new))


def merge_newest_by_day(wh: Warehouse, table: str, schema: T.StructType, new: DataFrame) -> list:
    """Merge rows into a table of one row per (customer_id, date), partitioned by date, and return the dates
    written. The newest delivery of a key wins and rows without a customer or date are left out."""
    new = non_null(new, ["customer_id", "date"]).select(*schema.fieldNames())
    dates = [r["date"] for r in new.select("date").distinct().collect()]
    if not dates:
        return []
    stored = wh.read(table, schema).where(F.col("date").isin(dates)).select(*new.columns)
    merged = latest_by_key(new.unionByName(stored), ["customer_id", "date"], ["file_time", "InputFile", "line_no"])
    wh.replace_partitions(table, merged, ["date"], rebalance=True)
    return dates


def upsert_newest(target: DataFrame, source: DataFrame, key: str = "customer_id",
                  order: tuple[str, ...] = ("file_time", "InputFile", "line_no")) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target`` by ``key``: a source row replaces the
    target row unless the target's delivery position is newer; unmatched rows of both sides
    stay. Every column comes from one side, so a NULL in the winning version is kept.
    """
    cols = target.columns
    t = target.select(*cols, F.struct(*order).alias("_t_pos"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.struct(*order).alias("_s_pos"))
    j = t.join(s, t[key] == s[f"_s_{key}"], "full_outer")
    take_source = F.col("_t_pos").isNull() | (F.col("_s_pos").isNotNull() & (F.col("_s_pos") >= F.col("_t_pos")))
    return j.select(*[F.when(take_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def affected_dates(all_loans: DataFrame, new_loans: DataFrame, new_snapshots: DataFrame) -> list:
    """Loan dates whose features change: dates of new loans, and dates of stored loans whose
    customer gained a snapshot dated on or before them. The result is bounded by the
    calendar, so it is collected to plan static partition pruning. Dates of new loans are rewritten in any
    case, so only stored loans of other dates on or after the earliest new snapshot meet the snapshots.
    """
    wanted = [r["date"] for r in non_null(new_loans, ["customer_id", "date"]).select("date").distinct().collect()]
    earliest = new_snapshots.agg(F.min("date").alias("d")).first()["d"]
    if earliest is None:
        return sorted(wanted)
    first_new = new_snapshots.groupBy("customer_id").agg(F.min("date").alias("_from"))
    others = all_loans.where((F.col("date") >= F.lit(earliest)) & ~F.col("date").isin(wanted))
    keys = non_null(others, ["customer_id", "date"]).select("customer_id", "date").distinct()
    reached = keys.join(first_new, "customer_id").where(F.col("date") >= F.col("_from")).select("date").distinct()
    return sorted(wanted + [r["date"] for r in reached.collect()])
