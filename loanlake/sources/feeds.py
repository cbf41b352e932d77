"""The three daily feeds of the bank and how to read their delivered lines.

A delivery is a headered CSV file per day and sender. The library works on *landed lines*:
one row per CSV data line, every cell as delivered text, plus the file's name, its
modification time and the line number (the header is line 1). Lines can come from a Parquet
table of landed lines or straight from a landing folder of CSV files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.instants import ts_lit

LINEAGE = ("file_name", "file_time", "line_no")


@dataclass(frozen=True)
class Feed:
    """One delivered feed: its cells in file order and the processes that track it."""

    name: str
    table: str
    cells: tuple[str, ...]

    @property
    def ingest_process(self) -> str:
        return f"Ingest {self.name}"

    @property
    def transform_process(self) -> str:
        return f"transform {self.name}"

    def cell_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.cells])


LOANS = Feed(
    "transactions",
    "loan_feed",
    ("date", "customerId", "paymentPeriod", "loanAmount", "currencyType", "evaluationChannel", "interest_rate"),
)
DRIVERS = Feed(
    "customer_drivers",
    "driver_feed",
    ("date", "customerId", "monthly_salary", "health_score", "current_debt", "category"),
)
CUSTOMERS = Feed(
    "customers",
    "customer_feed",
    ("customerId", "firstName", "lastName", "phone", "email", "gender", "address", "is_active"),
)
FEEDS = (LOANS, DRIVERS, CUSTOMERS)


def read_lines(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Landed lines of a feed from the Parquet table ``<folder>/<feed table>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{feed.table}.parquet")


def read_csv_landing(spark: SparkSession, path: str, feed: Feed, lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Landed lines of a feed from a folder of headered CSV files modified after ``lo`` and up to ``hi``.

    Cells bind by position under the feed's fixed all-text schema, whatever the header says.
    Quoted cells may hold line breaks and doubled quotes, so each file is parsed whole by one task (delivery
    files are many and moderate in size). Files outside the time window are not opened. A row's
    ``file_name`` is the path below ``path``, sub-folders included, and ``line_no`` its place in the file,
    where the header is 1 and a row counts once however many lines it spans.
    """
    # Spark gives paths with escaped characters, in which a plus sign stands for itself.
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = urlsplit(path).path.rstrip("/") + "/"
    rows = (
        spark.read.schema(feed.cell_schema())
        .option("recursiveFileLookup", True)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select(*feed.cells, F.substring_index(full, root, -1).alias("file_name"), F.col("_metadata.file_modification_time").alias("file_time"))
    )
    window = in_window(rows, lo, hi)
    return window.mapInArrow(_number_lines, T.StructType([*window.schema, T.StructField("line_no", T.IntegerType())]))


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task reads its files one after another, each from its start, so counting gives the place in the file."""
    current, n = None, 1
    for batch in batches:
        numbers = []
        for name in batch.column("file_name").to_pylist():
            current, n = name, (n if name == current else 1) + 1
            numbers.append(n)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int32())], [*batch.schema.names, "line_no"])


def in_window(lines: DataFrame, lo: Column | None, hi: Column | None) -> DataFrame:
    """Lines of files modified after ``lo`` and at or before ``hi`` (either bound optional)."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("file_time") > lo)
    if hi is not None:
        cond = cond & (F.col("file_time") <= hi)
    return lines.where(cond)


# Lines of a feed: a table of landed lines, or a function that reads those of files in a time window.
Landing = DataFrame | Callable[[Column | None, Column | None], DataFrame]


def csv_landing(spark: SparkSession, path: str, feed: Feed) -> Landing:
    """A feed's CSV folder as input of the daily jobs, which list its new files on every run."""
    return lambda lo, hi: read_csv_landing(spark, path, feed, lo, hi)


def lines_between(landing: Landing, lo: Column | None, hi: Column | None) -> DataFrame:
    """Lines of the files modified after ``lo`` and at or before ``hi``."""
    return in_window(landing, lo, hi) if isinstance(landing, DataFrame) else landing(lo, hi)


def window_bounds(lo: object | None, hi: object | None) -> tuple[Column | None, Column | None]:
    """Timestamp literals of optional UTC bounds."""
    return (None if lo is None else ts_lit(lo), None if hi is None else ts_lit(hi))
