"""Read-only reports over the landed feeds and run records.

Each function takes a session and the folder holding the landed tables (``loan_feed``,
``driver_feed``, ``customer_feed``, ``task_runs``, ``watermark_log``) and returns a lazy
DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.cells import loan_date_cell, month_text, snapshot_date_cell, text_cell, utc_date
from loanlake.functions.instants import ts_lit
from loanlake.operators import customers as cust
from loanlake.operators import enrich, kpis, quality, runlog, timeline
from loanlake.operators import watermarks as wm
from loanlake.operators.clean import (
    CUSTOMER_COLUMNS,
    DOCUMENTED_RISK_THRESHOLD,
    DRIVER_COLUMNS,
    typed_drivers,
)
from loanlake.operators.latest import latest_by_key, latest_snapshots
from loanlake.plans import inputs
from loanlake.sources.feeds import CUSTOMERS, DRIVERS, FEEDS, LOANS

# ---------------------------------------------------------------- enrichment and KPIs


def loan_features(spark: SparkSession, folder: str) -> DataFrame:
    """One feature row per loan line: the loan with its customer's latest snapshot on or before its date."""
    return enrich.enrich_as_of(inputs.loans(spark, folder), inputs.snapshots(spark, folder))


def loan_features_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Loans enriched only with a snapshot of exactly the loan's date."""
    return enrich.enrich_same_day(inputs.loans(spark, folder), inputs.snapshots(spark, folder))


def gold_loan_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Loan KPIs per date, term, currency, channel and category over the as-of features."""
    return kpis.loan_kpis(loan_features(spark, folder))


def loan_kpis_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The KPIs of the date-blind customer join (every snapshot line with every loan line)."""
    return kpis.loan_kpis_customer_join(inputs.loans(spark, folder), inputs.drivers(spark, folder))


def loan_kpis_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.loan_kpis_monthly(loan_features(spark, folder))


def risky_loan_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.risky_loan_exposure(loan_features(spark, folder))


def kpi_restatement(spark: SparkSession, folder: str, t: str = "2024-03-01 00:00:00") -> DataFrame:
    """KPI groups as published from the files up to ``t`` beside today's, for loan dates before ``t``'s day."""
    at, delivered = ts_lit(t), F.col("file_time") <= ts_lit(t)
    published = enrich.enrich_as_of(
        inputs.loans(spark, folder).where(delivered), latest_snapshots(inputs.drivers(spark, folder).where(delivered)))
    closed = F.col("date") < utc_date(at)
    return kpis.kpi_restatement(published.where(closed), loan_features(spark, folder).where(closed))


def feature_partition_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """Per daily feature run, the loan dates it rewrites, with the new and the touched loans of each."""
    return enrich.dates_to_rewrite(inputs.loans(spark, folder), inputs.drivers(spark, folder))


def loans_without_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Borrowers with loans that have no snapshot on or before the loan date."""
    unmatched = enrich.unmatched_loans(inputs.loans(spark, folder), inputs.snapshots(spark, folder))
    per_customer = unmatched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("unmatched_loans"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    known = inputs.customers(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    known = known.withColumn("in_master", F.lit(True))
    out = per_customer.join(known, "customer_id", "left")
    return out.select(
        "customer_id", "unmatched_loans", "first_date", "last_date", F.coalesce("in_master", F.lit(False)).alias("in_master")
    )


def enrichment_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per loan date: loan lines with a customer, how many can be enriched, and the share."""
    loans = inputs.loans(spark, folder).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    unmatched = enrich.unmatched_loans(loans, inputs.snapshots(spark, folder))
    total = loans.groupBy("date").agg(F.count(F.lit(1)).alias("loans"))
    missing = unmatched.groupBy("date").agg(F.count(F.lit(1)).alias("_missing"))
    out = total.join(missing, "date", "left").select(
        "date", "loans", (F.col("loans") - F.coalesce("_missing", F.lit(0))).alias("enriched")
    )
    return out.withColumn("coverage", (F.col("enriched") / F.col("loans")).cast("double"))


def segment_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot date: customers per segment (after defaults) and the segment's share."""
    snaps = inputs.snapshots(spark, folder)
    per = snaps.groupBy("date", "category").agg(F.count(F.lit(1)).alias("customers"))
    day_total = F.sum("customers").over(Window.partitionBy("date"))
    return per.select("date", "category", "customers", (F.col("customers") / day_total).cast("double").alias("share"))


# ---------------------------------------------------------------- snapshots


def dedup_latest_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Newest delivered version of each (customer_id, date) snapshot."""
    return inputs.snapshots(spark, folder).select(*DRIVER_COLUMNS, "file_name", "line_no")


def snapshots_risk_documented(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot line flagged with the documented rule: health score below 40."""
    typed = typed_drivers(inputs.driver_lines(spark, folder), DOCUMENTED_RISK_THRESHOLD, "is_risk_customer")
    return typed.select(
        "date", "customer_id", "monthly_salary", "health_score", "current_debt", "category", "is_risk_customer",
        F.col("file_name").alias("InputFile"),
    )


def snapshot_as_of(spark: SparkSession, folder: str, as_of: str = "2024-03-15") -> DataFrame:
    return timeline.snapshot_as_of(inputs.snapshots(spark, folder), F.lit(as_of).cast("date"))


def snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.snapshot_deltas(inputs.snapshots(spark, folder))


def category_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.category_transitions(inputs.snapshots(spark, folder))


def snapshot_coverage(spark: SparkSession, folder: str) -> DataFrame:
    days = inputs.drivers(spark, folder).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    return timeline.snapshot_coverage(days.select("customer_id", "date").distinct())


def score_moving_avg(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.score_moving_avg(inputs.snapshots(spark, folder))


# ---------------------------------------------------------------- data quality


def customer_record_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.customer_record_issues(inputs.customer_lines(spark, folder))


def feed_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file of each feed: lines, distinct lines, missing ids and date range."""
    dates = {
        LOANS.name: loan_date_cell("date"),
        DRIVERS.name: snapshot_date_cell("date"),
        CUSTOMERS.name: None,
    }
    readers = {LOANS.name: inputs.loan_lines, DRIVERS.name: inputs.driver_lines, CUSTOMERS.name: inputs.customer_lines}
    parts = [quality.feed_file_stats(readers[f.name](spark, folder), f, dates[f.name]) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_loan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_lines(inputs.loan_lines(spark, folder), LOANS)


def resent_loan_files(spark: SparkSession, folder: str) -> DataFrame:
    return quality.resent_files(inputs.loan_lines(spark, folder), LOANS)


def late_loans(spark: SparkSession, folder: str, min_delay_days: int = 2) -> DataFrame:
    """Loan lines delivered at least ``min_delay_days`` after their business date."""
    lines = inputs.loan_lines(spark, folder)
    typed = lines.select(
        "file_name",
        "line_no",
        text_cell("customerId").alias("customer_id"),
        loan_date_cell("date").alias("date"),
        utc_date("file_time").alias("file_date"),
    )
    out = typed.where(F.col("date").isNotNull()).withColumn("delay_days", F.datediff("file_date", "date").cast("int"))
    return out.where(F.col("delay_days") >= min_delay_days)


# ---------------------------------------------------------------- loan reports


def channel_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each sales channel in the day's loan lines."""
    loans = inputs.loans(spark, folder).where(F.col("date").isNotNull())
    per = loans.groupBy("date", "evaluation_chan").agg(F.count(F.lit(1)).alias("loans"))
    day_total = F.sum("loans").over(Window.partitionBy("date"))
    return per.select("date", "evaluation_chan", "loans", (F.col("loans") / day_total).cast("double").alias("share"))


def top_customers_by_amount(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` largest borrowers by amount per month and currency.

    The rank filter is planned as a window group limit, so each task keeps only its local
    top rows per group before the shuffle.
    """
    loans = inputs.loans(spark, folder).where(
        F.col("customer_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("loan_amount").isNotNull()
        & F.col("currency_type").isin("USD", "EUR")
    )
    per = loans.groupBy(month_text("date").alias("month"), "currency_type", "customer_id").agg(
        F.sum("loan_amount").cast("double").alias("total_amount"), F.count(F.lit(1)).alias("loans")
    )
    w = Window.partitionBy("month", "currency_type").orderBy(F.col("total_amount").desc(), F.col("customer_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("month", "currency_type", "rank", "customer_id", "total_amount", "loans")


def approx_distinct_borrowers(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct borrowers per business date and channel (HyperLogLog++)."""
    loans = inputs.loans(spark, folder).where(F.col("date").isNotNull())
    return loans.groupBy("date", "evaluation_chan").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("borrowers")
    )


def approx_loan_amount_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of loan amounts per month and currency.

    A mergeable percentile sketch gives one candidate amount per quantile and group. When many
    lines share the candidate amount, the lines at or below it can overshoot the quantile's
    rank by more than the allowed error; one more distributed pass counts them exactly and
    falls back to the next smaller amount if that one's rank is close enough. The candidates, one row
    per month and currency, are sent to the loans: a shuffle would gather each group's loans in one task.
    """
    qs = (0.5, 0.9, 0.99)
    names = ("p50", "p90", "p99")
    loans = inputs.loans(spark, folder).where(F.col("date").isNotNull() & F.col("loan_amount").isNotNull())
    loans = loans.select(month_text("date").alias("month"), "currency_type", "loan_amount")
    sketch = loans.groupBy("month", "currency_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("loan_amount", list(qs), accuracy).alias("_q")
    )
    cand = sketch.select("month", "currency_type", "n", *[F.col("_q")[i].alias(f"_c{i}") for i in range(len(qs))])
    j = loans.alias("l").join(
        F.broadcast(cand).alias("c"),
        (F.col("l.month") == F.col("c.month")) & F.col("l.currency_type").eqNullSafe(F.col("c.currency_type")),
    )
    a = F.col("l.loan_amount")
    checked = j.groupBy(F.col("c.month").alias("month"), F.col("c.currency_type").alias("currency_type")).agg(
        F.first("c.n").alias("n"),
        *[F.first(f"c._c{i}").alias(f"_c{i}") for i in range(len(qs))],
        *[F.count_if(a <= F.col(f"c._c{i}")).alias(f"_le{i}") for i in range(len(qs))],
        *[F.count_if(a < F.col(f"c._c{i}")).alias(f"_lt{i}") for i in range(len(qs))],
        *[F.max(F.when(a < F.col(f"c._c{i}"), a)).alias(f"_prev{i}") for i in range(len(qs))],
    )
    tol = F.greatest(F.lit(1.0), F.col("n") * 0.01)
    picks = [
        F.when(
            (F.col(f"_le{i}") - F.col("n") * q > tol) & (F.col(f"_lt{i}") >= F.col("n") * q - tol), F.col(f"_prev{i}")
        ).otherwise(F.col(f"_c{i}")).alias(name)
        for i, (q, name) in enumerate(zip(qs, names))
    ]
    return checked.select("month", "currency_type", "n", *picks)


def heavy_hitter_customers(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """Customers holding at least ``min_share`` of all loan lines with a customer id.

    Line counts per customer are exact (a partial aggregate absorbs hot accounts map-side);
    the total is a scalar subquery, so the plan stays lazy and distributed.
    """
    lines = inputs.loan_lines(spark, folder).select(text_cell("customerId").alias("customer_id"))
    lines = lines.where(F.col("customer_id").isNotNull())
    total = lines.select(F.count(F.lit(1)).cast("double")).scalar()
    counts = lines.groupBy("customer_id").agg(F.count(F.lit(1)).cast("double").alias("approx_loans"))
    return counts.where(F.col("approx_loans") >= F.lit(min_share) * total).select(
        "customer_id", "approx_loans", (F.col("approx_loans") / total).alias("share")
    )


# ---------------------------------------------------------------- customers


def customer_master_as_of(spark: SparkSession, folder: str, ts: str = "2024-02-01 00:00:00") -> DataFrame:
    """The master as it stood once all customer files up to ``ts`` had been loaded."""
    master = cust.master_from_log(inputs.customers(spark, folder), ts_lit(ts))
    return master.select(*CUSTOMER_COLUMNS, F.col("file_name").alias("InputFile"), F.col("file_time").alias("as_of_file_time"))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_history(inputs.customers(spark, folder))


def customer_changes_between(
    spark: SparkSession, folder: str, t1: str = "2024-02-01 00:00:00", t2: str = "2024-03-01 00:00:00"
) -> DataFrame:
    log = inputs.customers(spark, folder)
    return cust.changes_between(cust.master_from_log(log, ts_lit(t1)), cust.master_from_log(log, ts_lit(t2)))


def inactive_customers_with_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Master customers marked exactly 'false' who still have enriched loans."""
    master = cust.master_from_log(inputs.customers(spark, folder)).where(F.col("active_status") == "false")
    per = loan_features(spark, folder).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("loan_amount").cast("double").alias("total_amount"),
        F.max("date").alias("last_loan_date"),
    )
    return master.select("customer_id").join(per, "customer_id", "inner")


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Master data, latest snapshot and loan totals per currency for every master customer."""
    master = cust.master_from_log(inputs.customers(spark, folder)).select("customer_id", "last_name", "active_status")
    last_snap = latest_by_key(inputs.snapshots(spark, folder), ["customer_id"], ["date"]).select(
        "customer_id", F.col("date").alias("snapshot_date"), "health_score", "category"
    )
    loans = inputs.loans(spark, folder).where(F.col("customer_id").isNotNull())
    per = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.when(F.col("currency_type") == "USD", F.col("loan_amount"))).alias("usd_amount"),
        F.sum(F.when(F.col("currency_type") == "EUR", F.col("loan_amount"))).alias("eur_amount"),
        F.min("date").alias("first_loan_date"),
        F.max("date").alias("last_loan_date"),
    )
    out = master.join(last_snap, "customer_id", "left").join(per, "customer_id", "left")
    return out.select(
        "customer_id", "last_name", "active_status", "snapshot_date", "health_score", "category",
        F.coalesce("loans", F.lit(0)).cast("long").alias("loans"),
        F.coalesce("usd_amount", F.lit(0.0)).cast("double").alias("usd_amount"),
        F.coalesce("eur_amount", F.lit(0.0)).cast("double").alias("eur_amount"),
        "first_loan_date", "last_loan_date",
    )


# ---------------------------------------------------------------- run log


def audit_success(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.audit_success(inputs.task_runs(spark, folder))


def audit_failure(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.audit_failure(inputs.task_runs(spark, folder))


def error_log(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.error_rows(inputs.task_runs(spark, folder))


def write_history(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.write_history(inputs.task_runs(spark, folder))


def latest_write(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.latest_write(write_history(spark, folder))


def task_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.task_run_summary(inputs.task_runs(spark, folder))


# ---------------------------------------------------------------- watermarks


def watermark_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookmark per process: its highest-seq row."""
    return wm.current(inputs.watermark_log(spark, folder))


def pending_files(spark: SparkSession, folder: str, s: int = 300) -> DataFrame:
    """Files each feed's next ingest run would read, given the bookmarks as of log position ``s``."""
    marks = wm.current(inputs.watermark_log(spark, folder), F.lit(s))
    readers = {LOANS.name: inputs.loan_lines, DRIVERS.name: inputs.driver_lines, CUSTOMERS.name: inputs.customer_lines}
    parts = []
    for feed in FEEDS:
        lines = readers[feed.name](spark, folder)
        files = lines.groupBy("file_name").agg(F.max("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"))
        mark = marks.where(F.col("process_name") == feed.ingest_process).select("watermark_time").scalar()
        pending = files.where(F.col("file_time") > mark)
        parts.append(pending.select(F.lit(feed.name).alias("feed"), "file_name", "file_time", "lines"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
