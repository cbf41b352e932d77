"""Run-log rows from task runs: audit rows, error rows, write history and run statistics.

A task run records its scheduler context (JSON), the table it wrote, the commit time,
operation and write metrics of a successful write, or the exception text of a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.runs import context_tag, epoch_millis_text, integer_text_as_long, metric_count
from loanlake.operators.latest import latest_by_key

AUDIT_COLUMNS = (
    "job_id", "job_run_id", "taskRunId", "status", "operation", "rows_written", "target",
    "startTime", "endTime", "time_stamp",
)
ERROR_COLUMNS = ("logId", "jobId", "runId", "taskRunId", "error_message", "startTime", "endTime")
# Prefix of every logged error message.
ERROR_PREFIX = "Error:"


def _run_ids(task_runs: DataFrame):
    ctx = F.col("context")
    return [
        context_tag(ctx, "jobId").alias("job_id"),
        context_tag(ctx, "jobRunId").alias("job_run_id"),
        context_tag(ctx, "runId").alias("taskRunId"),
    ]


def _run_times():
    ctx = F.col("context")
    return [
        epoch_millis_text(context_tag(ctx, "startTimestamp")).alias("startTime"),
        epoch_millis_text(context_tag(ctx, "endTimestamp")).alias("endTime"),
    ]


def audit_success(task_runs: DataFrame) -> DataFrame:
    """A ``Success`` audit row per committed run, with its operation and rows written."""
    done = task_runs.where(F.col("committed_at").isNotNull())
    return done.select(
        *_run_ids(done),
        F.lit("Success").alias("status"),
        F.col("operation"),
        metric_count("metrics").alias("rows_written"),
        F.col("target"),
        *_run_times(),
        F.col("committed_at").alias("time_stamp"),
    )


def audit_failure(task_runs: DataFrame) -> DataFrame:
    """A ``Failed`` audit row per run without a commit; write details stay NULL."""
    failed = task_runs.where(F.col("committed_at").isNull())
    return failed.select(
        *_run_ids(failed),
        F.lit("Failed").alias("status"),
        F.lit(None).cast("string").alias("operation"),
        F.lit(None).cast("long").alias("rows_written"),
        F.lit(None).cast("string").alias("target"),
        *_run_times(),
        F.lit(None).cast("timestamp").alias("time_stamp"),
    )


def error_rows(task_runs: DataFrame) -> DataFrame:
    """An error-log row per run with exception text: fresh log id, numeric ids, prefixed message."""
    failed = task_runs.where(F.col("error_text").isNotNull())
    ctx = F.col("context")
    return failed.select(
        F.expr("uuid()").alias("logId"),
        integer_text_as_long(context_tag(ctx, "jobId")).alias("jobId"),
        integer_text_as_long(context_tag(ctx, "jobRunId")).alias("runId"),
        integer_text_as_long(context_tag(ctx, "runId")).alias("taskRunId"),
        F.concat(F.lit(ERROR_PREFIX), F.col("error_text")).alias("error_message"),
        *_run_times(),
    )


def write_history(task_runs: DataFrame) -> DataFrame:
    """Each table's committed writes, versions numbered 0, 1, ... in commit order."""
    done = task_runs.where(F.col("committed_at").isNotNull())
    w = Window.partitionBy("target").orderBy("committed_at", "task_run_id")
    return done.select(
        "target",
        (F.row_number().over(w) - 1).cast("long").alias("version"),
        "operation",
        F.col("committed_at").alias("timestamp"),
        metric_count("metrics").alias("num_output_rows"),
        "task_run_id",
    )


def latest_write(history: DataFrame) -> DataFrame:
    """The highest version of each table's write history."""
    return latest_by_key(history, ["target"], ["version"])


def task_run_summary(task_runs: DataFrame) -> DataFrame:
    """Runs, failures and mean and maximum duration in seconds per task."""
    ctx = F.col("context")
    start = integer_text_as_long(context_tag(ctx, "startTimestamp"))
    end = integer_text_as_long(context_tag(ctx, "endTimestamp"))
    duration = (end - start) / F.lit(1000.0)
    return task_runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("committed_at").isNull()).alias("failures"),
        F.avg(duration).cast("double").alias("avg_duration_s"),
        F.max(duration).cast("double").alias("max_duration_s"),
    )


def history_from_audit(audit: DataFrame) -> DataFrame:
    """Each table's write history from the library's own audit rows: successful runs that
    wrote a table, versions numbered 0, 1, ... in commit order."""
    done = audit.where((F.col("status") == "Success") & F.col("time_stamp").isNotNull())
    w = Window.partitionBy("target").orderBy("time_stamp", "taskRunId")
    return done.select(
        "target",
        (F.row_number().over(w) - 1).cast("long").alias("version"),
        "operation",
        F.col("time_stamp").alias("timestamp"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("long").alias("num_output_rows"),
        F.col("taskRunId").alias("task_run_id"),
    )
