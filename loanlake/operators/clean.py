"""Typing, renaming, defaults, risk flags and lineage: landed lines to bronze and silver rows.

* Bronze keeps the delivered text of every line (empty cells as NULL) under the feed's names.
* Silver types cells with the feeds' fixed rules, renames columns to the warehouse names,
  fills missing snapshot metrics with defaults and flags risky customers.

Every function here is a projection, so Catalyst fuses it into the scan's code-generated
stage and prunes unused cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.cells import (
    double_cell,
    int_cell,
    loan_date_cell,
    snapshot_date_cell,
    text_cell,
)
from loanlake.sources.feeds import Feed

# Values that replace missing snapshot metrics.
DRIVER_DEFAULTS = {"monthly_salary": 1500, "health_score": 100, "current_debt": 0.0, "category": "OTHERS"}
# A customer is risky below this health score (the loader's rule) ...
RISK_THRESHOLD = 100
# ... or, by the documented rule, below this one.
DOCUMENTED_RISK_THRESHOLD = 40

# Feed cell -> silver column renames.
CUSTOMER_RENAMES = {
    "customerId": "customer_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "phone": "phone_number",
    "email": "email",
    "gender": "gender",
    "address": "customer_address",
    "is_active": "active_status",
}

LOAN_COLUMNS = ("date", "customer_id", "payment_period", "loan_amount", "currency_type", "evaluation_chan", "interest_rate")
SNAPSHOT_VALUES = ("monthly_salary", "health_score", "current_debt", "category", "risky_customer_flag")
DRIVER_COLUMNS = ("date", "customer_id") + SNAPSHOT_VALUES
CUSTOMER_VALUES = ("first_name", "last_name", "phone_number", "email", "gender", "customer_address", "active_status")
CUSTOMER_COLUMNS = ("customer_id",) + CUSTOMER_VALUES
SILVER_LINEAGE = ("IngestedDate", "InputFile")


def risk_flag(score: Column, threshold: int = RISK_THRESHOLD) -> Column:
    """True when the (defaulted) score is below the threshold; never NULL."""
    return F.coalesce(score < F.lit(threshold), F.lit(False))


def typed_loans(lines: DataFrame) -> DataFrame:
    """Loan lines typed and renamed, keeping ``file_name``, ``file_time`` and ``line_no``."""
    return lines.select(
        loan_date_cell("date").alias("date"),
        text_cell("customerId").alias("customer_id"),
        int_cell("paymentPeriod").alias("payment_period"),
        double_cell("loanAmount").alias("loan_amount"),
        text_cell("currencyType").alias("currency_type"),
        text_cell("evaluationChannel").alias("evaluation_chan"),
        double_cell("interest_rate").alias("interest_rate"),
        "file_name",
        "file_time",
        "line_no",
    )


def typed_drivers(lines: DataFrame, threshold: int = RISK_THRESHOLD, flag_name: str = "risky_customer_flag") -> DataFrame:
    """Snapshot lines typed, defaulted and flagged, keeping ``file_name``, ``file_time`` and ``line_no``."""
    d = DRIVER_DEFAULTS
    score = F.coalesce(int_cell("health_score"), F.lit(d["health_score"]))
    return lines.select(
        snapshot_date_cell("date").alias("date"),
        text_cell("customerId").alias("customer_id"),
        F.coalesce(int_cell("monthly_salary"), F.lit(d["monthly_salary"])).alias("monthly_salary"),
        score.alias("health_score"),
        F.coalesce(double_cell("current_debt"), F.lit(d["current_debt"])).alias("current_debt"),
        F.coalesce(text_cell("category"), F.lit(d["category"])).alias("category"),
        risk_flag(score, threshold).alias(flag_name),
        "file_name",
        "file_time",
        "line_no",
    )


def typed_customers(lines: DataFrame) -> DataFrame:
    """Customer lines renamed with empty cells as NULL, keeping ``file_name``, ``file_time`` and ``line_no``."""
    return lines.select(
        *[text_cell(src).alias(dst) for src, dst in CUSTOMER_RENAMES.items()],
        "file_name",
        "file_time",
        "line_no",
    )


def with_lineage(typed: DataFrame, columns: tuple[str, ...], ingested_at: Column) -> DataFrame:
    """Silver projection: the given columns plus ``IngestedDate`` and ``InputFile``."""
    return typed.select(*columns, ingested_at.alias("IngestedDate"), F.col("file_name").alias("InputFile"))


def silver_loans(lines: DataFrame, ingested_at: Column) -> DataFrame:
    """One silver loan row per line; repeated and identical loans all stay (loans have no id)."""
    return with_lineage(typed_loans(lines), LOAN_COLUMNS, ingested_at)


def silver_drivers(lines: DataFrame, ingested_at: Column) -> DataFrame:
    """One silver snapshot row per line, defaults applied and risk flagged; corrections all stay."""
    return with_lineage(typed_drivers(lines), DRIVER_COLUMNS, ingested_at)


def silver_customers(lines: DataFrame, ingested_at: Column) -> DataFrame:
    """Customer change-log rows: a record repeated within one file counts once."""
    return with_lineage(typed_customers(lines), CUSTOMER_COLUMNS, ingested_at).dropDuplicates()


def bronze(lines: DataFrame, feed: Feed, ingested_at: Column) -> DataFrame:
    """Raw landing rows: every line, each cell's delivered text (empty as NULL), plus lineage."""
    return lines.select(
        *[text_cell(c).alias(c) for c in feed.cells],
        ingested_at.alias("IngestedDate"),
        F.col("file_name").alias("InputFile"),
    )
