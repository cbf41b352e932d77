"""Per-customer time series over deduplicated daily snapshots.

After deduplication a customer has at most one snapshot per calendar day, so every window
here is partitioned by customer and holds at most one row per day of history: the largest
account in the loan book is no larger here than any other customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _by_customer():
    return Window.partitionBy("customer_id").orderBy("date")


def snapshot_as_of(snapshots: DataFrame, as_of) -> DataFrame:
    """Each customer's snapshot with the greatest date on or before ``as_of`` (a date column)."""
    eligible = snapshots.where(F.col("date") <= as_of)
    w = Window.partitionBy("customer_id").orderBy(F.col("date").desc())
    latest = eligible.withColumn("_pick", F.row_number().over(w)).where("_pick = 1")
    return latest.select(
        "customer_id",
        F.col("date").alias("snapshot_date"),
        "monthly_salary",
        "health_score",
        "current_debt",
        "category",
        "risky_customer_flag",
    )


def snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Change of salary, score and debt against the customer's previous snapshot."""
    w = _by_customer()
    return snapshots.select(
        "customer_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        (F.col("monthly_salary") - F.lag("monthly_salary").over(w)).cast("int").alias("salary_change"),
        (F.col("health_score") - F.lag("health_score").over(w)).cast("int").alias("score_change"),
        (F.col("current_debt") - F.lag("current_debt").over(w)).cast("double").alias("debt_change"),
    )


def category_transitions(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose segment differs (exact text) from the customer's previous snapshot."""
    w = _by_customer()
    prev = snapshots.select(
        "customer_id",
        "date",
        F.lag("date").over(w).alias("prev_date"),
        F.lag("category").over(w).alias("from_category"),
        F.col("category").alias("to_category"),
    )
    return prev.where(F.col("prev_date").isNotNull() & ~F.col("from_category").eqNullSafe(F.col("to_category")))


def snapshot_coverage(snapshot_days: DataFrame) -> DataFrame:
    """Span, covered days, missing days and longest run of missing days per customer.

    ``snapshot_days`` holds distinct ``(customer_id, date)`` pairs without NULLs.
    """
    w = _by_customer()
    gaps = snapshot_days.select(
        "customer_id", "date", (F.datediff("date", F.lag("date").over(w)) - 1).alias("gap")
    )
    return gaps.groupBy("customer_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("days_with_snapshot"),
        (F.datediff(F.max("date"), F.min("date")) + 1 - F.count(F.lit(1))).cast("int").alias("days_missing"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def score_moving_avg(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Mean health score over the customer's snapshots of the last ``days`` calendar days."""
    w = (
        Window.partitionBy("customer_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return snapshots.select(
        "customer_id",
        "date",
        F.avg("health_score").over(w).cast("double").alias("avg_score_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("snapshots_7d"),
    )
