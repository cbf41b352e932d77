"""Repeated loan lines, files sent again, quantiles and reloads: right rows, without grouping or moving every line."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from loanlake.operators import quality
from loanlake.plans import reports, tables
from loanlake.sources.feeds import LOANS
from loanlake.sources.warehouse import Warehouse


@pytest.fixture()
def no_guesses(spark):
    """Joins are broadcast only where the library says so, as on tables of any size."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def loan_lines(spark, files: dict[str, list[str | None]]):
    """Made-up loan lines: each file holds lines that differ in their customer only, and is a day younger than the one before."""
    rows = [(name, day, n, c) for day, (name, ids) in enumerate(files.items()) for n, c in enumerate(ids, start=2)]
    lines = spark.createDataFrame(rows, "file_name string, day int, line_no int, customerId string")
    same = {c: F.lit(None).cast("string") if c == "currencyType" else F.lit("7") for c in LOANS.cells if c != "customerId"}
    return lines.withColumns(same).withColumn("file_time", F.timestamp_seconds(F.col("day") * 86_400)).drop("day")


def test_only_files_with_equal_lines_are_copies(spark, no_guesses):
    lines = loan_lines(spark, {
        "z": ["a", "b", "b", None], "copy": [None, "b", "a", "b"], "again": ["b", "b", None, "a"], "other counts": ["a", "a", "b", None],
        "empty, not null": ["a", "b", "b", ""], "shorter": ["a", "b", None], "alone": ["c"]})
    found = quality.resent_files(lines, LOANS)
    assert sorted(map(tuple, found.collect())) == [("again", "z", 4), ("copy", "z", 4)]
    # Lines are counted by their cells only for files that may be copies.
    assert not re.search(r"keys=\[file_name#\d+, ", plan(found))


def test_only_lines_that_may_repeat_are_grouped_by_their_cells(spark, no_guesses):
    lines = loan_lines(spark, {"x": ["a", "b", "b", None, ""], "y": ["a", "c", None]})
    found = quality.repeated_lines(lines, LOANS)
    assert {r["customerId"]: (r["occurrences"], r["files"]) for r in found.collect()} == {"a": (2, 2), "b": (2, 1), None: (2, 2)}
    assert "LeftSemi" in plan(found)


def test_quantiles_leave_loans_where_they_are(spark, small, no_guesses):
    assert "SortMergeJoin" not in plan(reports.approx_loan_amount_quantiles(spark, small))


def test_a_reload_leaves_stored_loans_where_they_are(spark, scratch, no_guesses):
    written = []

    class Watched(Warehouse):
        def replace_partitions(self, name, df, by, rebalance=False):
            written.append(plan(df))
            super().replace_partitions(name, df, by, rebalance)

    lines = loan_lines(spark, {"x": ["a", "b", "b"], "y": ["a", None]})
    wh = Watched(spark, scratch)
    for part in (lines, lines.where("file_name = 'y'"), lines.where("line_no = 3")):
        tables.load_daily_loans(wh, part)
    assert wh.read(tables.DAILY_LOANS).count() == 5
    assert "LeftSemi" in written[-1] and not re.search("SortMergeJoin .*LeftSemi", written[-1])
