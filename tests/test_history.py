"""Point-in-time lookups from stored bases see the same last snapshots as the whole table."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from loanlake.operators import enrich
from loanlake.plans import daily, reports
from loanlake.plans.jobs import SNAPSHOTS_DAILY, merge_snapshots, snapshot_history
from loanlake.session import new_work_folder
from loanlake.sources.warehouse import Warehouse

START = date(2023, 11, 5)


def delivery(spark, rng, number, rows, days):
    """Invented snapshots of 30 customers on random ones of the given days after the start."""
    made = [(START + timedelta(rng.choice(days)), f"C{rng.randrange(30)}" if rng.random() < 0.95 else None, number * 1000 + i, i)
            for i in range(rows)]
    return spark.createDataFrame(made, "date date, customer_id string, monthly_salary int, line_no int").selectExpr(
        "date", "customer_id", "monthly_salary", "1 as health_score", "cast(1 as double) as current_debt", "'GOLD' as category",
        "false as risky_customer_flag", f"'f{number}' as file_name", f"timestamp'2024-01-01' + interval {number} days as file_time", "line_no")


def test_lookups_equal_those_over_all_snapshots(spark):
    rng = random.Random(8)
    wh = Warehouse(spark, new_work_folder(spark, "history"))
    history, seen = snapshot_history(wh), []
    # Deliveries go on in time; the later ones also bring late and corrected snapshots of months before.
    for number, days in enumerate([range(0, 60), range(55, 100), range(20, 130), range(0, 10), range(125, 140)]):
        merge_snapshots(wh, delivery(spark, rng, number, 60, days))
        first = START + timedelta(max(days) - rng.randrange(25))
        for since in (first, START + timedelta(70)):
            last = max(first, since) + timedelta(20)
            loans = spark.createDataFrame([(f"C{c}", since + timedelta(d)) for c in range(31) for d in range((last - since).days + 1)],
                                          "customer_id string, date date")
            whole = wh.read(SNAPSHOTS_DAILY)
            bounded = history.read(since, last)
            want, got = (enrich.latest_as_of(loans, s, ["monthly_salary", "InputFile"]).selectExpr("customer_id", "date", "_snap.*")
                         for s in (whole, bounded))
            assert want.count() and not mismatches(spark_rows(got), spark_rows(want))
        seen.append(bounded.where(F.col("date") < since.replace(day=1)).count())
    assert len(history.cuts()) > 2 and max(seen) <= 30


def test_a_later_run_reads_only_its_months(spark, small):
    jobs = daily.open_jobs(spark, small, "bounded-features")
    for hi in ("2024-02-25 00:00:00", "2024-03-25 00:00:00", "2024-04-04 00:00:00", "2025-01-01 00:00:00"):
        jobs.silver_drivers(hi)
        jobs.silver_loans(hi)
        jobs.loan_features()
    assert not mismatches(spark_rows(jobs.features_table()), spark_rows(reports.loan_features(spark, small)))
    day = date(2024, 3, 15)
    plan = snapshot_history(jobs.wh).read(day, day)._jdf.queryExecution().executedPlan().toString()
    assert "(date#" in plan and ">= 2024-03-01)" in plan.split("PartitionFilters: ")[1]
