"""Loan enrichment with the customer's credit snapshot.

``enrich_as_of`` gives one feature row per loan line: the loan joined with its customer's
latest snapshot dated on or before the loan date. It never pairs loans with snapshots:

1. The distinct ``(customer_id, loan date)`` keys of the loans are taken first. A partial
   aggregate collapses them map-side, so an account carrying a large share of all loans
   contributes at most one key per day.
2. Keys and snapshots of each customer are merged in date order and the last snapshot (its
   values as one struct) is carried forward by a running window. A customer's window holds
   at most two rows per calendar day, however many loans it has.
3. The resolved ``(customer_id, loan date) -> snapshot values`` map is joined back to the
   loans on the composite key. That join is many-to-one; adaptive execution broadcasts
   the map when its measured size is small and otherwise splits skewed loan partitions.

``enrich_same_day`` is the equi-join on ``(customer_id, date)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.clean import LOAN_COLUMNS, SNAPSHOT_VALUES

FEATURE_COLUMNS = LOAN_COLUMNS + SNAPSHOT_VALUES


def resolve_as_of(keys: DataFrame, snapshot_keys: DataFrame, key: str = "customer_id",
                  date: str = "date") -> DataFrame:
    """Map each ``(key, date)`` of ``keys`` to the greatest snapshot date on or before it.

    ``keys`` and ``snapshot_keys`` hold distinct ``(key, date)`` pairs without NULLs. Returns
    ``(key, date, snap_date)`` for keys that have such a snapshot.
    """
    marks = keys.select(key, date, F.lit(None).cast("date").alias("snap_date"), F.lit(1).alias("_kind")).unionByName(
        snapshot_keys.select(key, date, F.col(date).alias("snap_date"), F.lit(0).alias("_kind"))
    )
    # Snapshots sort before loan keys of the same date, so a same-day snapshot counts.
    w = Window.partitionBy(key).orderBy(date, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = marks.withColumn("snap_date", F.last("snap_date", ignorenulls=True).over(w))
    return carried.where((F.col("_kind") == 1) & F.col("snap_date").isNotNull()).drop("_kind")


def latest_as_of(keys: DataFrame, snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each ``(customer_id, date)`` of ``keys`` that has a snapshot on or before its date, with the
    ``columns`` of the latest one in a struct ``_snap``.

    ``keys`` are distinct and ``snapshots`` hold one row per ``(customer_id, date)``. The struct
    travels through one running window, so no second join fetches the values.
    """
    snaps = snapshots.select("customer_id", "date", F.struct(*columns).alias("_snap"), F.lit(0).alias("_kind"))
    none = F.lit(None).cast(snaps.schema["_snap"].dataType)
    marks = keys.select("customer_id", "date", none.alias("_snap"), F.lit(1).alias("_kind")).unionByName(snaps)
    # Snapshots sort before loan keys of the same date, so a same-day snapshot counts.
    w = Window.partitionBy("customer_id").orderBy("date", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = marks.withColumn("_snap", F.last("_snap", ignorenulls=True).over(w))
    return carried.where((F.col("_kind") == 1) & F.col("_snap").isNotNull()).drop("_kind")


def enrich_as_of(loans: DataFrame, snapshots: DataFrame, snapshot_columns: Sequence[str] = SNAPSHOT_VALUES) -> DataFrame:
    """One feature row per loan line with a snapshot on or before its date.

    ``loans`` are typed loan rows; ``snapshots`` are deduplicated, one per ``(customer_id, date)``.
    Loans or snapshots with a NULL customer or date take no part.
    """
    loans = loans.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    chosen = latest_as_of(loans.select("customer_id", "date").distinct(), snapshots, snapshot_columns)
    out = loans.join(chosen, ["customer_id", "date"], "inner")
    return out.select(*LOAN_COLUMNS, *[F.col(f"_snap.{c}").alias(c) for c in snapshot_columns])


def enrich_same_day(loans: DataFrame, snapshots: DataFrame, snapshot_columns: Sequence[str] = SNAPSHOT_VALUES) -> DataFrame:
    """One feature row per loan line that has a snapshot of exactly its date."""
    loans = loans.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    snaps = snapshots.select("customer_id", "date", *snapshot_columns)
    return loans.join(snaps, ["customer_id", "date"], "inner").select(*LOAN_COLUMNS, *snapshot_columns)


def unmatched_loans(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Loan lines (non-NULL customer and date) with no snapshot on or before their date."""
    loans = loans.where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    keys = loans.select("customer_id", "date").distinct()
    resolved = resolve_as_of(keys, snapshots.select("customer_id", "date").distinct())
    return loans.join(resolved.select("customer_id", "date"), ["customer_id", "date"], "left_anti")


def dates_to_rewrite(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per daily feature run, the loan dates it must rewrite, by new loans and by new snapshots.

    A run at 00:00 UTC reads the lines delivered in the 24 hours up to it. ``new_loans`` counts the loan
    lines read in the run, ``touched_loans`` the lines of earlier runs whose customer gained a snapshot
    dated on or before them. Loans are counted per customer, date and run and snapshots reduced to the
    earliest date per customer and run before they meet, so the join is bounded by calendar days, however
    many lines a customer has.
    """
    day = F.lit(86_400_000_000)
    end = F.unix_micros("file_time") + day - 1
    run_to = F.timestamp_micros(end - F.pmod(end, day)).alias("run_to")
    known = F.col("customer_id").isNotNull() & F.col("date").isNotNull()
    counted = loans.where(known).groupBy("customer_id", "date", run_to).agg(F.count(F.lit(1)).alias("_n"))
    gained = snapshots.where(known).groupBy("customer_id", run_to).agg(F.min("date").alias("_from"))
    touched = (
        counted.withColumnRenamed("run_to", "_read")
        .join(gained, "customer_id")
        .where((F.col("_read") < F.col("run_to")) & (F.col("date") >= F.col("_from")))
        .select("run_to", "date", F.lit(0).cast("long").alias("new_loans"), F.col("_n").alias("touched_loans"))
    )
    new = counted.select("run_to", "date", F.col("_n").alias("new_loans"), F.lit(0).cast("long").alias("touched_loans"))
    return new.unionByName(touched).groupBy("run_to", "date").agg(
        F.sum("new_loans").alias("new_loans"), F.sum("touched_loans").alias("touched_loans"))
