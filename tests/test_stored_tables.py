"""Checks of the stored gold tables find planted faults; periods and master versions follow deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from loanlake.functions.instants import to_micros
from loanlake.operators import kpis
from loanlake.plans import daily, reports
from loanlake.plans.jobs import LOAN_KPIS, upsert_newest

LATER = to_micros("2025-01-01 00:00:00")


@pytest.fixture()
def jobs(spark, small):
    jobs = daily.open_jobs(spark, small, "stored-tables")
    jobs.run_all(LATER)
    return jobs


def test_checks_report_planted_faults(spark, jobs):
    assert jobs.kpi_checks().where("not matches").count() == 0
    day = jobs.kpi_table().where("total_loan_amount > 0").agg(F.min("date")).first()[0]
    kpi = spark.read.parquet(jobs.wh.path(LOAN_KPIS)).where(F.col("date") == day)
    wrong = spark.createDataFrame(kpi.toArrow()).withColumn("loan_amount_sum", F.col("loan_amount_sum") * 1.01)
    jobs.wh.replace_partitions(LOAN_KPIS, wrong, ["date"])
    assert [r["date"] for r in jobs.kpi_checks().where("not matches").collect()] == [day]

    good = dict(jobs.master_checks().collect())
    assert good["ids_in_log"] == good["ids_in_master"] > 0 == good["duplicate_ids"] == good["stale_rows"]
    first, second, third = jobs.master_table().orderBy("customer_id").limit(3).toArrow()["customer_id"].to_pylist()
    stored = spark.createDataFrame(jobs.master.read().toArrow())
    faulty = stored.where(F.col("customer_id") != first).withColumn(
        "last_name", F.when(F.col("customer_id") == second, "made up").otherwise(F.col("last_name")))
    jobs.master.replace(faulty.union(stored.where(F.col("customer_id") == third)))
    bad = dict(jobs.master_checks().collect())
    assert bad == good | {"duplicate_ids": 1, "stale_rows": 1}


def test_periods_weigh_every_loan_alike(spark):
    features = spark.sql("""
        select date, 12 payment_period, 'USD' currency_type, 'WEB' evaluation_chan, cast(null as string) category, amount loan_amount,
               cast(null as double) interest_rate, 1.0D current_debt, score health_score, 10 monthly_salary
        from values (date'2024-01-31', 10.0D, 1), (date'2024-01-31', 20.0D, 2), (date'2024-02-01', 60.0D, null),
                    (date'2024-04-01', null, 7), (null, 5.0D, 5) t(date, amount, score)""")
    got = kpis.loan_kpi_periods(kpis.kpi_states(features)).orderBy("period_type", "period_start")
    rows = [(r["period_type"], str(r["period_start"]), r["loans"], r["total_loan_amount"], r["avg_loan_amount"], r["avg_score"],
             r["avg_interest_rate"]) for r in got.collect()]
    assert rows == [
        ("month", "2024-01-01", 2, 30.0, 15.0, 1.5, None), ("month", "2024-02-01", 1, 60.0, 60.0, None, None),
        ("month", "2024-04-01", 1, None, None, 7.0, None),
        ("quarter", "2024-01-01", 3, 90.0, 30.0, 1.5, None), ("quarter", "2024-04-01", 1, None, None, 7.0, None)]


def test_every_master_version_can_be_read(spark, small):
    jobs = daily.open_jobs(spark, small, "master-versions")
    jobs.silver_customers(LATER, backfill=True)
    versions = jobs.master_versions().orderBy("version").select("version", F.unix_micros("built_to").alias("at"), "row_count").collect()
    assert [v["version"] for v in versions] == list(range(len(versions)))
    for v in (versions[0], versions[len(versions) // 2], versions[-1]):
        rows = jobs.master_at(v["at"])
        assert rows.count() == v["row_count"]
        wanted = reports.customer_master_as_of(spark, small, v["at"])
        columns = [c for c in rows.columns if c in wanted.columns and c != "IngestedDate"]
        assert not mismatches(spark_rows(rows, columns), spark_rows(wanted, columns))


def test_upsert_keeps_files_of_untouched_parts(spark, small, scratch):
    jobs = daily.open_jobs(spark, small, "master-parts")
    jobs.silver_customers(LATER)
    jobs.customer_master()
    before, rows = set(jobs.master.read().inputFiles()), jobs.master_table().count()
    one = spark.createDataFrame(jobs.master.read().limit(1).toArrow()).withColumn("last_name", F.lit("made up"))
    # A publish that fails before its row in the map is stored changes nothing.
    append, jobs.wh.append = jobs.wh.append, None
    with pytest.raises(TypeError):
        jobs.master.upsert(one, upsert_newest)
    jobs.wh.append = append
    assert set(jobs.master.read().inputFiles()) == before
    assert jobs.master.upsert(one, upsert_newest) and not jobs.master.upsert(one.limit(0), upsert_newest)
    after = set(jobs.master.read().inputFiles())
    assert len(before - after) == 1 == len(after - before) and len(before) > 2
    assert jobs.master_table().count() == rows and jobs.master_table().where("last_name = 'made up'").count() == 1


def test_a_run_opens_only_new_batches(spark, small):
    jobs = daily.open_jobs(spark, small, "new-batches")
    runs = [to_micros(t) for t in ("2024-01-20", "2024-02-20", "2024-03-20")]
    for hi in runs:
        jobs.silver_customers(hi)
    log = jobs.wh.read("silver_customers")
    # Also where a rewind leaves the bookmark between two runs.
    for lo in (0, runs[0], runs[0] + 1, runs[1] - 1, runs[1], runs[2]):
        new = jobs.new_customers(lo, LATER)
        assert new.count() == log.where(F.unix_micros("IngestedDate") > lo).count()
        first = max((r for r in runs if r <= lo), default=0)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(batch" in plan and (first == 0 or f">= {first})" in plan)
    assert jobs.new_customers(runs[1], LATER).select("batch").distinct().count() == 1
