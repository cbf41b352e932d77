"""Control tables of the daily jobs: processing bookmarks, the audit log and the error log.

Only bookmarks and counts ever travel to the Spark driver; control rows are tiny typed
DataFrames appended to Parquet tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.instants import INITIAL_WATERMARK, to_micros
from loanlake.functions.rows import small_frame
from loanlake.operators import watermarks as wm
from loanlake.operators.runlog import history_from_audit
from loanlake.sources.warehouse import Warehouse

WATERMARKS = "_control/watermarks"
AUDIT = "_control/run_audit"
ERRORS = "_control/run_errors"
KPI_BACKLOG = "_control/kpi_backlog"

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("job_run_id", T.StringType()),
        T.StructField("taskRunId", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("startTime", T.TimestampType()),
        T.StructField("endTime", T.TimestampType()),
        T.StructField("time_stamp", T.TimestampType()),
    ]
)
BACKLOG_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("date", T.DateType())])
ERROR_SCHEMA = T.StructType(
    [
        T.StructField("logId", T.StringType()),
        T.StructField("jobId", T.LongType()),
        T.StructField("runId", T.LongType()),
        T.StructField("taskRunId", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("startTime", T.TimestampType()),
        T.StructField("endTime", T.TimestampType()),
    ]
)


class Watermarks:
    """The append-only bookmark table of one warehouse.

    The table has a single writer (the job runner). Its current state is read once and then
    kept up to date on the driver as this writer appends rows, so a job run costs one small
    append per bookmark instead of a read and an append.
    """

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self._marks: dict[str, int] | None = None
        self._top = 0
        self._past: dict[str, list[int]] = {}
        self._held: list[tuple[str, int, int]] | None = None

    @contextmanager
    def batched(self) -> Iterator[None]:
        """Inside the block bookmarks move at once for this writer; their rows are appended in one
        write when it ends, normally or by an exception. If the process dies before that, the jobs
        of the block run again and replace what they wrote."""
        self._held = []
        try:
            yield
        finally:
            entries, self._held = self._held, None
            if entries:
                self.wh.append(WATERMARKS, wm.rows(self.spark, entries))

    def log(self) -> DataFrame:
        return self.wh.read(WATERMARKS, wm.WATERMARK_SCHEMA)

    def current(self) -> DataFrame:
        return wm.current(self.log())

    def refresh(self) -> dict[str, int]:
        """Re-read the current bookmarks (epoch microseconds) and the highest seq."""
        log = self.log()
        rows = wm.current(log).select("process_name", F.unix_micros("watermark_time").alias("m"), "seq").collect()
        self._marks = {r["process_name"]: int(r["m"]) for r in rows}
        self._top = max([int(r["seq"]) for r in rows], default=0)
        return dict(self._marks)

    def get_all(self) -> dict[str, int]:
        return dict(self._marks) if self._marks is not None else self.refresh()

    def get(self, process: str) -> int:
        """Current bookmark of ``process`` in epoch microseconds (the initial one if unset)."""
        return self.get_all().get(process, to_micros(INITIAL_WATERMARK))

    def first_batch_after(self, process: str, micros: int) -> int:
        """The earliest bookmark from which a run of ``process`` went on to a later time than ``micros``.

        Without such a run it is the current bookmark. Bookmarks count in the order they were set, so it holds also
        where one was set back.
        """
        if process not in self._past:
            log = self.log().where(F.col("process_name") == process).select("seq", F.unix_micros("watermark_time").alias("m"))
            self._past[process] = [r["m"] for r in log.orderBy("seq").collect()] + [m for p, m, _ in self._held or [] if p == process]
        past = self._past[process]
        return min((start for start, end in pairwise(past) if end > micros), default=past[-1] if past else 0)

    def seed(self, processes=wm.PROCESSES) -> None:
        """Add the listed processes at the initial bookmark when absent; never rewrites rows."""
        self.wh.append(WATERMARKS, wm.seed_rows(self.log(), processes))
        self.refresh()

    def set(self, process: str, micros: int) -> None:
        """Append a bookmark row for ``process`` with the next seq."""
        self.set_many([(process, micros)])

    def set_many(self, marks: list[tuple[str, int]]) -> None:
        """Append bookmark rows in the given order, in one write."""
        self.get_all()
        entries = [(p, m, self._top + i + 1) for i, (p, m) in enumerate(marks)]
        if self._held is not None:
            self._held += entries
        else:
            self.wh.append(WATERMARKS, wm.rows(self.spark, entries))
        self._top += len(entries)
        for p, m in marks:
            self._marks[p] = m
            if p in self._past:
                self._past[p].append(m)

    def rewind(self, process: str, micros: int) -> None:
        """Set a transform bookmark back so its input is processed again."""
        wm.check_rewind(process)
        self.set(process, micros)


class KpiBacklog:
    """Loan dates whose features were rewritten since the KPI table last caught up.

    Rows are only appended: one for each rewritten date, and one without a date when the KPIs
    have caught up with everything before it. A failed KPI job therefore loses no date. Like the
    bookmarks, the table has one writer, which reads it once and then tracks its own rows.
    """

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self._dates: set[date] | None = None
        self._stored: set[date] = set()
        self._top = 0
        self._held = False

    @contextmanager
    def batched(self) -> Iterator[None]:
        """Stores only what still waits when the block ends, normally or by an exception."""
        self._held = True
        try:
            yield
        finally:
            self._held = False
            if self._dates is not None:
                self._store()

    def dates(self) -> list[date]:
        """The waiting dates, bounded by the calendar."""
        if self._dates is None:
            rows = self.wh.read(KPI_BACKLOG, BACKLOG_SCHEMA)
            last = rows.agg(F.max("seq").alias("top"), F.max(F.when(F.col("date").isNull(), F.col("seq"))).alias("done")).first()
            self._top = last["top"] or 0
            waiting = rows.where((F.col("seq") > (last["done"] or 0)) & F.col("date").isNotNull())
            self._dates = {r["date"] for r in waiting.select("date").distinct().collect()}
            self._stored = set(self._dates)
        return sorted(self._dates)

    def add(self, dates: list[date]) -> None:
        self._dates = {*self.dates(), *dates}
        self._store()

    def clear(self) -> None:
        """Records that the KPIs have caught up."""
        self.dates()
        self._dates = set()
        self._store()

    def _store(self) -> None:
        if self._held:
            return
        if self._stored - self._dates:
            self._append([None])
            self._stored = set()
        if self._dates - self._stored:
            self._append(sorted(self._dates - self._stored))
            self._stored = set(self._dates)

    def _append(self, dates: list[date | None]) -> None:
        self._top += 1
        self.wh.append(KPI_BACKLOG, small_frame(self.wh.spark, [(self._top, d) for d in dates], BACKLOG_SCHEMA).coalesce(1))


@dataclass
class RunIds:
    """Scheduler ids of one task run (numeric, kept as text in the audit log)."""

    job_id: int
    job_run_id: int
    task_run_id: int


class RunLog:
    """Audit and error rows of task runs.

    Inside ``batched()`` audit rows are kept on the driver and appended in one write when
    the block ends, whether it ends normally or by an exception.
    """

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark: SparkSession = warehouse.spark
        self._pending: list[tuple] | None = None

    @contextmanager
    def batched(self) -> Iterator[None]:
        outer = self._pending is not None
        if not outer:
            self._pending = []
        try:
            yield
        finally:
            if not outer:
                rows, self._pending = self._pending, None
                if rows:
                    self._write_audit(rows)

    def audit(self, ids: RunIds, status: str, target: str | None, operation: str | None, rows_read: int | None,
              rows_written: int | None, start_us: int, end_us: int, committed_us: int | None) -> None:
        row = (
            str(ids.job_id), str(ids.job_run_id), str(ids.task_run_id), status, rows_read, operation, rows_written,
            target, start_us, end_us, committed_us,
        )
        if self._pending is not None:
            self._pending.append(row)
        else:
            self._write_audit([row])

    def _write_audit(self, rows: list[tuple]) -> None:
        df = small_frame(
            self.spark, rows,
            "job_id string, job_run_id string, taskRunId string, status string, rows_read long, operation string, "
            "rows_written long, target string, s long, e long, c long",
        )
        df = df.select(
            *[c for c in AUDIT_SCHEMA.fieldNames() if c not in ("startTime", "endTime", "time_stamp")],
            F.timestamp_micros("s").alias("startTime"),
            F.timestamp_micros("e").alias("endTime"),
            F.timestamp_micros("c").alias("time_stamp"),
        ).select(*AUDIT_SCHEMA.fieldNames())
        self.wh.append(AUDIT, df.coalesce(1))

    def error(self, ids: RunIds, message: str, start_us: int, end_us: int) -> None:
        """An error row: fresh UUID, numeric ids and the message prefixed with ``Error:``."""
        df = small_frame(
            self.spark, [(ids.job_id, ids.job_run_id, ids.task_run_id, message, start_us, end_us)],
            "jobId long, runId long, taskRunId long, msg string, s long, e long",
        )
        df = df.select(
            F.expr("uuid()").alias("logId"), "jobId", "runId", "taskRunId",
            F.concat(F.lit("Error:"), F.col("msg")).alias("error_message"),
            F.timestamp_micros("s").alias("startTime"), F.timestamp_micros("e").alias("endTime"),
        )
        self.wh.append(ERRORS, df.coalesce(1))

    def audit_rows(self) -> DataFrame:
        return self.wh.read(AUDIT, AUDIT_SCHEMA)

    def error_rows(self) -> DataFrame:
        return self.wh.read(ERRORS, ERROR_SCHEMA)

    def write_history(self) -> DataFrame:
        """Versions of every table written by audited runs, in commit order."""
        return history_from_audit(self.audit_rows())
