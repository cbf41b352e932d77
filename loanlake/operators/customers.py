"""Customer master, its history and changes, rebuilt from the customer change log.

The change log holds every delivered customer record. The master keeps one row per
customer id, the newest delivered version, with every column of that version (a NULL in a
newer version replaces an older value). Versions are ordered by delivery: file time, then
file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.cells import utc_date
from loanlake.operators.clean import CUSTOMER_COLUMNS, CUSTOMER_VALUES
from loanlake.operators.latest import DELIVERY_ORDER, latest_by_key


def master_from_log(typed_customers: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Newest version per non-NULL customer id among change-log lines (up to ``as_of``)."""
    log = typed_customers.where(F.col("customer_id").isNotNull())
    if as_of is not None:
        log = log.where(F.col("file_time") <= as_of)
    return latest_by_key(log, ["customer_id"], DELIVERY_ORDER)


def master_versions(log: DataFrame) -> DataFrame:
    """Versions of the master, numbered from 0, that the runs recorded in a change log built.

    ``log`` has the run time of each line in ``IngestedDate``. Runs without a customer id built none. The
    windows hold one row per run, not the log: ids count in the run that first brought them.
    """
    first = log.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("IngestedDate").alias("built_to"))
    runs = log.where(F.col("customer_id").isNotNull()).select(F.col("IngestedDate").alias("built_to"), F.lit(0).alias("n"))
    per_run = runs.unionByName(first.select("built_to", F.lit(1).alias("n"))).groupBy("built_to").agg(F.sum("n").alias("n"))
    order = Window.orderBy("built_to")
    return per_run.select(
        (F.row_number().over(order) - 1).cast("long").alias("version"), "built_to", F.sum("n").over(order).alias("row_count"))


def customer_history(typed_customers: DataFrame) -> DataFrame:
    """Version history with validity intervals.

    A line opens a new version unless its seven value columns equal (NULL equal to NULL)
    those of the customer's previous line. ``valid_from`` is the file time of the version's
    first line and ``valid_to`` the next version's ``valid_from``.

    No window spans all lines of a customer: lines are compared within (customer, delivery
    day), the previous day's last line comes from one row per (customer, day), and version
    numbers and interval ends are carried across days by windows over those per-day rows.
    A customer's history therefore never has to fit in one task, whatever its size.
    """
    log = typed_customers.where(F.col("customer_id").isNotNull())
    vals = F.struct(*CUSTOMER_VALUES)
    pos = F.struct(*DELIVERY_ORDER)
    log = log.select("customer_id", *CUSTOMER_VALUES, *DELIVERY_ORDER, utc_date("file_time").alias("_day"),
                     vals.alias("_vals"), pos.alias("_pos"))
    in_day = Window.partitionBy("customer_id", "_day").orderBy(*DELIVERY_ORDER)
    by_day = Window.partitionBy("customer_id").orderBy("_day")

    last_of_day = log.groupBy("customer_id", "_day").agg(F.max_by("_vals", "_pos").alias("_last"))
    prev_day = last_of_day.select("customer_id", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    lines = log.withColumn("_rn", F.row_number().over(in_day)).withColumn("_prev_in", F.lag("_vals").over(in_day))
    lines = lines.join(prev_day, ["customer_id", "_day"])
    prev = F.when(F.col("_rn") == 1, F.col("_prev_day")).otherwise(F.col("_prev_in"))
    starts = lines.where(prev.isNull() | ~F.col("_vals").eqNullSafe(prev))

    per_day = starts.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("file_time").alias("_first_start")
    )
    after = by_day.rowsBetween(1, Window.unboundedFollowing)
    per_day = per_day.select(
        "customer_id", "_day",
        (F.sum("_n").over(by_day) - F.col("_n")).alias("_offset"),
        F.first("_first_start", ignorenulls=True).over(after).alias("_next_day_start"),
    )
    starts = starts.join(per_day, ["customer_id", "_day"])
    day_order = Window.partitionBy("customer_id", "_day").orderBy(*DELIVERY_ORDER)
    starts = starts.withColumn("_k", F.row_number().over(day_order)).withColumn(
        "_next_in_day", F.lead("file_time").over(day_order)
    )
    valid_to = F.coalesce(F.col("_next_in_day"), F.col("_next_day_start"))
    return starts.select(
        "customer_id",
        (F.col("_offset") + F.col("_k")).cast("int").alias("version"),
        *CUSTOMER_VALUES,
        F.col("file_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers new in ``after`` or whose value columns differ from ``before``, naming the columns."""
    b = before.select("customer_id", *[F.col(c).alias(f"_old_{c}") for c in CUSTOMER_VALUES], F.lit(True).alias("_known"))
    j = after.select(*CUSTOMER_COLUMNS).join(b, "customer_id", "left")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in CUSTOMER_VALUES])
    )
    out = j.select(
        "customer_id",
        F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("change_type"),
        F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )
    return out.where((F.col("change_type") == "new") | (F.size("changed_columns") > 0))


def master_checks(log: DataFrame, master: DataFrame) -> DataFrame:
    """Reconcile a master with its change log: id counts, duplicates, stale rows, lines without id."""
    latest = master_from_log(log).select(*CUSTOMER_COLUMNS)
    ids_in_log = log.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    dup = master.groupBy("customer_id").count().where(F.col("count") > 1)
    m = master.select(*CUSTOMER_COLUMNS)
    cond = [m["customer_id"] == latest["customer_id"]] + [m[c].eqNullSafe(latest[c]) for c in CUSTOMER_VALUES]
    stale = m.join(latest, cond, "left_anti")
    checks = [
        ("ids_in_log", ids_in_log),
        ("ids_in_master", master),
        ("duplicate_ids", dup),
        ("stale_rows", stale),
        ("null_id_lines", log.where(F.col("customer_id").isNull())),
    ]
    frames = [df.select(F.lit(name).alias("check"), F.count(F.lit(1)).cast("long").alias("value")) for name, df in checks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
