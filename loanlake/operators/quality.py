"""Data-quality reports over delivered lines: rejects, steward issues, file statistics,
repeated lines and resent files. All work on the raw cells, before defaults hide problems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.cells import (
    double_is_malformed,
    int_cell,
    int_is_malformed,
    is_missing,
    loan_date_cell,
    snapshot_date_cell,
    text_cell,
)
from loanlake.sources.feeds import DRIVERS, LOANS, Feed

# Currency codes a loan line may carry.
CURRENCIES = ("USD", "EUR")
# Gender codes and activity flags a customer line may carry.
GENDERS = ("M", "F", "X")
ACTIVE_FLAGS = ("true", "false")
# An e-mail address: one '@' with text before it, no white space, and a '.' after the '@'.
EMAIL_PATTERN = r"^[^@\s\x{85}\p{Z}]+@[^@\s\x{85}\p{Z}]*\.[^@\s\x{85}\p{Z}]*\z"
# Valid range of the bank's health score.
SCORE_RANGE = (0, 200)


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _rejects(lines: DataFrame, checks: list[tuple[str, Column]], column: str) -> DataFrame:
    out = lines.select("file_name", "line_no", text_cell("customerId").alias("customer_id"), _reasons(checks).alias(column))
    return out.where(F.size(column) > 0)


def loan_parse_rejects(lines: DataFrame) -> DataFrame:
    """Loan lines with a missing or malformed required value, naming the failing cells."""
    checks = [
        ("date", loan_date_cell("date").isNull()),
        ("customerId", is_missing("customerId")),
        ("paymentPeriod", int_is_malformed("paymentPeriod")),
        ("loanAmount", double_is_malformed("loanAmount")),
        ("interest_rate", double_is_malformed("interest_rate")),
        ("currencyType", ~F.coalesce(F.col("currencyType").isin(*CURRENCIES), F.lit(False))),
    ]
    return _rejects(lines, checks, "reasons")


def snapshot_parse_rejects(lines: DataFrame) -> DataFrame:
    """Snapshot lines with a missing date or id, or a malformed or out-of-range metric."""
    score = int_cell("health_score")
    lo, hi = SCORE_RANGE
    checks = [
        ("date", snapshot_date_cell("date").isNull()),
        ("customerId", is_missing("customerId")),
        ("monthly_salary", int_is_malformed("monthly_salary")),
        ("health_score", int_is_malformed("health_score") | F.coalesce((score < lo) | (score > hi), F.lit(False))),
        ("current_debt", double_is_malformed("current_debt")),
    ]
    return _rejects(lines, checks, "reasons")


# The check of each feed whose rejected lines are stored.
PARSE_REJECTS = {LOANS.name: loan_parse_rejects, DRIVERS.name: snapshot_parse_rejects}


def customer_record_issues(lines: DataFrame) -> DataFrame:
    """Customer lines with missing ids or contacts, bad e-mail shapes or non-standard codes."""
    email_ok = F.coalesce(F.col("email").rlike(EMAIL_PATTERN), F.lit(False))
    checks = [
        ("customerId", is_missing("customerId")),
        ("phone", is_missing("phone")),
        ("email", is_missing("email") | ~email_ok),
        ("gender", ~F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False))),
        ("is_active", ~F.coalesce(F.col("is_active").isin(*ACTIVE_FLAGS), F.lit(False))),
    ]
    return _rejects(lines, checks, "issues")


def feed_file_stats(lines: DataFrame, feed: Feed, business_date: Column | None) -> DataFrame:
    """Per delivered file: lines, distinct lines, lines without id and business-date range.

    Lines are first counted per distinct content within each file (a partial aggregate, so a
    file of repeated lines shrinks map-side); file totals are summed from those counts.
    """
    per_content = lines.groupBy("file_name", *feed.cells).agg(
        F.count(F.lit(1)).alias("_n"), F.max("file_time").alias("_time")
    )
    date = business_date if business_date is not None else F.lit(None).cast("date")
    return per_content.groupBy("file_name").agg(
        F.lit(feed.name).alias("feed"),
        F.max("_time").alias("file_time"),
        F.sum("_n").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_lines"),
        F.coalesce(F.sum(F.when(is_missing("customerId"), F.col("_n"))), F.lit(0)).cast("long").alias("null_ids"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    ).select("feed", "file_name", "file_time", "lines", "distinct_lines", "null_ids", "min_date", "max_date")


def repeated_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Groups of identical lines (all cells as text, NULL equal to NULL) occurring more than once.

    Most lines occur once. They are left out by a hash first, so only lines that may repeat are grouped by their cells.
    """
    hashed = lines.select("file_name", *feed.cells, F.xxhash64(*feed.cells).alias("_hash"))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (
        hashed.join(several, "_hash", "left_semi")
        .groupBy(*feed.cells)
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("file_name").alias("files"))
        .where(F.col("occurrences") > 1)
    )


def resent_files(lines: DataFrame, feed: Feed) -> DataFrame:
    """Files whose multiset of lines equals that of an earlier file.

    A file's fingerprint is its number of lines and four sums over two 64-bit hashes of each line, so it needs no
    grouping of lines. Files with equal fingerprints are candidate copies of the earliest one of them. Only the lines of
    candidates and their originals are then counted against each other, so a fingerprint collision can never report a
    false copy.
    """
    cells = list(feed.cells)
    flags = F.concat_ws("", *[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cells])
    texts = [F.coalesce(F.col(c), F.lit("")) for c in cells]
    hashed = lines.select("file_name", "file_time", F.xxhash64(flags, *texts).alias("_a"), F.xxhash64(*reversed(texts), flags).alias("_b"))
    # Sums of half hashes cannot overflow.
    halves = [half for h in ("_a", "_b") for half in (F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(h, 32))]
    prints = hashed.groupBy("file_name").agg(
        F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("lines"), F.array(*map(F.sum, halves)).alias("_print"))
    w = Window.partitionBy("lines", "_print").orderBy("file_time", "file_name")
    candidates = prints.withColumn("copy_of", F.first("file_name").over(w)).where(
        F.col("copy_of") != F.col("file_name")).select("file_name", "copy_of", "lines")
    sides = candidates.select(F.col("file_name").alias("_copy"), F.explode(F.create_map(
        F.col("file_name"), F.lit(1), F.col("copy_of"), F.lit(-1))).alias("file_name", "_side"))
    # Names of files are few beside their lines, which need no shuffle to be found then.
    differing = lines.join(F.broadcast(sides), "file_name").groupBy("_copy", *cells).agg(F.sum("_side").alias("_more")).where(
        F.col("_more") != 0).select(F.col("_copy").alias("file_name"))
    return candidates.join(differing, "file_name", "left_anti").select("file_name", "copy_of", "lines")
