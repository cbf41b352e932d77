"""Table-maintenance runs: raw landing, daily partitioned tables, keyed file-by-file merges and
the bookmark table. Each run works in a fresh warehouse folder under the session's
checkpoint folder and returns the table it maintains.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.cells import loan_date_cell, utc_date
from loanlake.functions.instants import to_micros
from loanlake.operators import clean, enrich, late, upsert
from loanlake.operators import watermarks as wm
from loanlake.operators.latest import non_null
from loanlake.plans import inputs
from loanlake.plans.jobs import (
    BATCH,
    FEATURES_SCHEMA,
    LOANS_DAILY_SCHEMA,
    SNAPSHOTS_DAILY,
    SNAPSHOTS_DAILY_SCHEMA,
    affected_dates,
    merge_daily_snapshots,
    merge_newest_by_day,
    merge_snapshots,
    snapshot_history,
)
from loanlake.session import new_work_folder
from loanlake.sources.control import WATERMARKS, RunIds, RunLog, Watermarks
from loanlake.sources.feeds import CUSTOMERS, DRIVERS, LOANS, Feed, Landing, in_window, lines_between, read_lines
from loanlake.sources.warehouse import Warehouse


def _now() -> int:
    return time.time_ns() // 1000


def _ts(micros: int):
    return F.timestamp_micros(F.lit(micros))


# ---------------------------------------------------------------- raw landing


def land_raw(wh: Warehouse, landing: Landing, feed: Feed, hi: int) -> None:
    """Append the feed's lines delivered after its landing bookmark and up to ``hi`` as raw text.

    The batch is written as its own partition (keyed by the bookmark), so a retry replaces
    it; the bookmark advances after the write. Landing has a bookmark of its own, so the typed
    loads of the same warehouse still see every file.
    """
    marks = Watermarks(wh)
    process = f"Land {feed.name}"
    lo = marks.get(process)
    hi = max(lo, hi)
    rows = clean.bronze(lines_between(landing, _ts(lo), _ts(hi)), feed, _ts(hi)).withColumn(BATCH, F.lit(lo))
    wh.replace_partitions(f"bronze_{feed.name}", rows, [BATCH])
    marks.set(process, hi)


def _bronze(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    wh = Warehouse(spark, new_work_folder(spark, f"bronze-{feed.name}"))
    Watermarks(wh).seed()
    land_raw(wh, read_lines(spark, folder, feed), feed, _now())
    return wh.read(f"bronze_{feed.name}").select(*feed.cells, *clean.SILVER_LINEAGE)


def bronze_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Raw loan lines as delivered text with lineage."""
    return _bronze(spark, folder, LOANS)


def bronze_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw snapshot lines as delivered text with lineage."""
    return _bronze(spark, folder, DRIVERS)


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer lines as delivered text with lineage, repeats included."""
    return _bronze(spark, folder, CUSTOMERS)


# ---------------------------------------------------------------- daily partitions

DAILY_LOANS = "loans_daily"


def driver_daily_partitions(spark: SparkSession, folder: str, split: str = "2024-02-15 00:00:00") -> DataFrame:
    """Snapshots kept deduplicated in date partitions, loaded as two deliveries and then the
    first delivery again; the result equals the newest delivery per (customer_id, date)."""
    wh = Warehouse(spark, new_work_folder(spark, "driver-daily"))
    lines = read_lines(spark, folder, DRIVERS)
    first = in_window(lines, None, _ts(to_micros(split)))
    second = in_window(lines, _ts(to_micros(split)), None)
    for delivery in (second, first, first):
        merge_daily_snapshots(wh, delivery)
    return wh.read(SNAPSHOTS_DAILY, SNAPSHOTS_DAILY_SCHEMA).select(*clean.DRIVER_COLUMNS, "InputFile")


def load_daily_loans(wh: Warehouse, lines: DataFrame) -> None:
    """Write loan lines into the table partitioned by business date and delivery day.

    Each line's delivery is the UTC day of its file's time. Files and even lines of a file may share a
    partition, so the partitions of the lines given are rewritten with all other stored lines.
    Loading a file, a day, a date or any other part again never duplicates or loses a line, and a late
    line for an old date adds a partition next to earlier deliveries. The pairs of days to rewrite are
    sent to the stored lines, so these are not shuffled and partitions of other deliveries not opened.
    """
    typed = clean.typed_loans(lines).select(
        *clean.LOAN_COLUMNS, F.col("file_name").alias("InputFile"), "line_no",
        F.date_format(utc_date("file_time"), "yyyyMMdd").cast("int").alias("delivery"),
    )
    if wh.exists(DAILY_LOANS):
        given = typed.select(F.col("date").alias("_date"), F.col("delivery").alias("_delivery")).distinct()
        stored = wh.read(DAILY_LOANS)
        touched = stored.join(F.broadcast(given), stored["date"].eqNullSafe(F.col("_date")) & (stored["delivery"] == F.col("_delivery")), "left_semi")
        others = touched.join(typed.select("InputFile", "line_no"), ["InputFile", "line_no"], "left_anti")
        typed = typed.unionByName(others.select(typed.columns))
    wh.replace_partitions(DAILY_LOANS, typed, ["date", "delivery"], rebalance=True)


def loan_daily_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """All loan lines in (date, delivery) partitions, loaded in full and then with the first
    delivery day and the lines without a valid date reloaded."""
    wh = Warehouse(spark, new_work_folder(spark, "loan-daily"))
    lines = read_lines(spark, folder, LOANS)
    load_daily_loans(wh, lines)
    first_day = lines.agg(F.min(utc_date("file_time")).alias("d")).first()["d"]
    load_daily_loans(wh, lines.where(utc_date("file_time") == F.lit(first_day)))
    load_daily_loans(wh, lines.where(loan_date_cell("date").isNull()))
    return wh.read(DAILY_LOANS).select(*clean.LOAN_COLUMNS, "InputFile")


# ---------------------------------------------------------------- file-by-file merges

_SNAPSHOT_KEYS = ["customer_id", "date"]
_SNAPSHOT_VALUES = list(clean.SNAPSHOT_VALUES)


def upsert_by_customer_date(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot table after merging every delivered file, in delivery order, by
    (customer_id, date). Files holding one key with different values are rejected whole and
    logged as errors in the run log of the work folder."""
    lines = inputs.drivers(spark, folder)
    table, failed = upsert.merge_files_by_key(lines, _SNAPSHOT_KEYS, _SNAPSHOT_VALUES)
    failed_files = failed.orderBy("file_time", "file_name").collect()
    if failed_files:
        log = RunLog(Warehouse(spark, new_work_folder(spark, "upsert-by-customer-date")))
        now = _now()
        for i, r in enumerate(failed_files, start=1):
            log.error(RunIds(0, now, now * 100 + i),
                      f"merge of {r['file_name']} rejected: a (customer_id, date) occurs with different values",
                      now, now)
    return table.select(*clean.DRIVER_COLUMNS)


def snapshots_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot table after loading every file in delivery order, adding only keys not yet
    stored: the first delivered version of a day stays."""
    lines = inputs.drivers(spark, folder)
    return upsert.insert_files_if_absent(lines, _SNAPSHOT_KEYS, _SNAPSHOT_VALUES).select(*clean.DRIVER_COLUMNS)


def late_snapshot_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Loan lines whose snapshot known at delivery differs from the final choice."""
    return late.late_snapshot_loans(inputs.loans(spark, folder), inputs.drivers(spark, folder))


# ---------------------------------------------------------------- features by customer and day

DAY_LOANS = "customer_day_loans"
DAY_FEATURES = "customer_day_features"


def merge_customer_days(wh: Warehouse, loans: DataFrame, snapshots: DataFrame) -> None:
    """Merge new typed loan and snapshot lines into the feature table of one row per customer and loan date.

    The last delivered loan of a customer and date is stored apart, also while it has no snapshot, so a late
    snapshot can still bring it in. Only dates with new loans, or with loans that a new snapshot reaches, are
    written again. Merging the same lines again, or other groupings of them, gives the same table.
    """
    merge_newest_by_day(wh, DAY_LOANS, LOANS_DAILY_SCHEMA, loans.withColumnRenamed("file_name", "InputFile"))
    merge_snapshots(wh, snapshots)
    stored = wh.read(DAY_LOANS, LOANS_DAILY_SCHEMA)
    dates = affected_dates(stored, loans, non_null(snapshots, ["customer_id", "date"]))
    if dates:
        known = snapshot_history(wh).read(min(dates), max(dates))
        features = enrich.enrich_as_of(stored.where(F.col("date").isin(dates)), known)
        wh.replace_partitions(DAY_FEATURES, features, ["date"], rebalance=True)


def customer_day_features(spark: SparkSession, folder: str, t1: str = "2024-02-15 00:00:00") -> DataFrame:
    """The feature table by customer and loan date: built from the files up to ``t1``, then merged with the rest."""
    wh = Warehouse(spark, new_work_folder(spark, "customer-day-features"))
    marks = Watermarks(wh)
    marks.seed()
    for hi in (to_micros(t1), _now()):
        loans, snapshots = [
            in_window(lines, _ts(marks.get(feed.transform_process)), _ts(hi))
            for lines, feed in ((inputs.loans(spark, folder), LOANS), (inputs.drivers(spark, folder), DRIVERS))
        ]
        merge_customer_days(wh, loans, snapshots)
        marks.set_many([(LOANS.transform_process, hi), (DRIVERS.transform_process, hi)])
    return wh.read(DAY_FEATURES, FEATURES_SCHEMA).select(*enrich.FEATURE_COLUMNS)


# ---------------------------------------------------------------- bookmark table


def _bookmarks_from(spark: SparkSession, folder: str, label: str) -> Watermarks:
    """A bookmark table in a new work folder holding the rows of the given bookmark log."""
    wh = Warehouse(spark, new_work_folder(spark, label))
    wh.append(WATERMARKS, inputs.watermark_log(spark, folder).select(*wm.WATERMARK_SCHEMA.fieldNames()))
    return Watermarks(wh)


def watermark_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the six processes into a bookmark table holding the given log; seeding again adds nothing."""
    marks = _bookmarks_from(spark, folder, "watermark-seed")
    marks.seed()
    marks.seed()
    return marks.log()


def watermark_advance(spark: SparkSession, folder: str, process: str = "Ingest transactions",
                      hi: str = "2024-05-15 00:00:00") -> DataFrame:
    """Append the bookmark row that sets ``process`` to the batch bound ``hi``."""
    marks = _bookmarks_from(spark, folder, "watermark-advance")
    marks.set(process, to_micros(hi))
    return marks.log()


def watermark_rewind(spark: SparkSession, folder: str, process: str = "transform transactions",
                     ts: str = "2024-02-01 00:00:00") -> DataFrame:
    """Set a transform bookmark back to ``ts`` and return the current bookmarks."""
    wm.check_rewind(process)
    marks = _bookmarks_from(spark, folder, "watermark-rewind")
    marks.rewind(process, to_micros(ts))
    return marks.current()

