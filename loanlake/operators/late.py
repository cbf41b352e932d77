"""Loans whose enrichment changed because a snapshot arrived after the loan line.

For a loan line delivered at time ``t`` the snapshot *known* at delivery is the as-of choice
among snapshot lines delivered at or before ``t``; the *final* snapshot is the choice among
all lines. The two differ for exactly the loans an incremental feature job must recompute.

The final snapshot comes from one running window. Where it had arrived by ``t`` it was also the
known one, which settles nearly all loans. The rest ask for the latest date on or before the loan
date among lines delivered by ``t``: bounds on two columns, which no window can express, so the
loan keys and snapshots of those customers alone are sorted by customer and replayed in delivery order. Of the lines that
one delivery holds for a day only the last counts, so a replay is bounded by days times deliveries.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.enrich import latest_as_of
from loanlake.operators.latest import latest_by_key, non_null

# Ship this module's Python function by value, so Python workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SNAPSHOT_VALUES = ("monthly_salary", "health_score", "current_debt", "category", "risky_customer_flag")


ROW = ("customer_id", "day", "delivered", "final_day", "final_state")
RESOLVED = "customer_id string, day int, delivered long, final_day int, final_state string, known_day int, known_state string"


def _known(keys: list[tuple], lines: list[tuple]) -> list[tuple]:
    """Day and state of the snapshot known at the delivery of each of one customer's loan keys.

    ``keys`` are rows and ``lines`` have day, delivery and state; both come in order of delivery.
    """
    days: list[int] = []
    states: dict[int, str] = {}
    found, at = [], 0
    for _, day, delivered, *_ in keys:
        while at < len(lines) and lines[at][1] <= delivered:
            new, _, state = lines[at]
            if new not in states:
                insort(days, new)
            states[new] = state
            at += 1
        i = bisect_right(days, day)
        found.append((days[i - 1], states[days[i - 1]]) if i else (None, None))
    return found


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the known snapshot to the loan keys of all customers, one after another, and leaves out the snapshots.

    Rows come by customer and delivery, and only the current customer's are held.
    """
    types = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.string()]
    current, keys, lines, done = None, [], [], []

    def rows() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*ROW, "known_day", "known_state"])

    def finish() -> None:
        if keys:
            done.extend((*k, *f) for k, f in zip(keys, _known(keys, lines)))

    for batch in batches:
        for *row, state in zip(*(batch.column(c).to_pylist() for c in (*ROW, "state"))):
            if row[0] != current:
                finish()
                current, keys, lines = row[0], [], []
            if row[3] is None:
                lines.append((row[1], row[2], state))
            else:
                keys.append(row)
        yield rows()
        done = []
    finish()
    yield rows()


def late_snapshot_loans(loans: DataFrame, snapshot_lines: DataFrame) -> DataFrame:
    """Loan lines whose known-at-delivery snapshot differs from the final one.

    ``loans`` are typed loan lines with lineage; ``snapshot_lines`` typed, defaulted snapshot
    lines with lineage (not deduplicated: the delivery history matters).
    """
    loans = non_null(loans, ["customer_id", "date"])
    lines = non_null(snapshot_lines, ["customer_id", "date"]).select(
        "customer_id", "date", "file_time", "file_name", "line_no", F.unix_date("date").alias("day"),
        F.unix_micros("file_time").alias("delivered"), F.to_json(F.struct(*SNAPSHOT_VALUES)).alias("state"))
    newest = latest_by_key(lines, ["customer_id", "date"])
    keys = loans.select("customer_id", "date", F.unix_micros("file_time").alias("delivered")).distinct()
    final = latest_as_of(keys.select("customer_id", "date").distinct(), newest, ["day", "delivered", "state"])
    late = keys.join(final, ["customer_id", "date"]).where("_snap.delivered > delivered").select(
        "customer_id", F.unix_date("date").alias("day"), "delivered",
        F.col("_snap.day").alias("final_day"), F.col("_snap.state").alias("final_state"))
    history = lines.join(late.select("customer_id").distinct(), "customer_id", "left_semi").groupBy(
        "customer_id", "day", "delivered").agg(F.max_by("state", F.struct("file_name", "line_no")).alias("state"))
    arrivals = late.unionByName(history, allowMissingColumns=True).repartition("customer_id").sortWithinPartitions(
        "customer_id", "delivered")
    resolved = arrivals.mapInArrow(_replay, RESOLVED)
    changed = resolved.where("not (known_day <=> final_day and known_state <=> final_state)").select(
        "customer_id", F.date_from_unix_date("day").alias("date"), F.timestamp_micros("delivered").alias("file_time"),
        F.date_from_unix_date("known_day").alias("known_snapshot_date"),
        F.date_from_unix_date("final_day").alias("final_snapshot_date"))
    return loans.join(changed, ["customer_id", "date", "file_time"]).select(
        "file_name", "line_no", "customer_id", "date", "known_snapshot_date", "final_snapshot_date")
