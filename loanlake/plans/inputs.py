"""Typed views of the landed feeds that several plans share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.clean import typed_customers, typed_drivers, typed_loans
from loanlake.operators.latest import latest_snapshots
from loanlake.sources.feeds import CUSTOMERS, DRIVERS, LOANS, read_lines


def loan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, LOANS)


def driver_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, DRIVERS)


def customer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder, CUSTOMERS)


def loans(spark: SparkSession, folder: str) -> DataFrame:
    """Every loan line, typed as the silver loader types it, with source lineage."""
    return typed_loans(loan_lines(spark, folder))


def drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot line, typed, defaulted and flagged, with source lineage."""
    return typed_drivers(driver_lines(spark, folder))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer line, renamed with empty cells as NULL, with source lineage."""
    return typed_customers(customer_lines(spark, folder))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated snapshots: newest delivery per (customer_id, date), NULL keys dropped."""
    return latest_snapshots(drivers(spark, folder))


def task_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/task_runs.parquet")


def watermark_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/watermark_log.parquet")
