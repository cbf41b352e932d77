"""Processing bookmarks as an append-only log of ``(process_name, watermark_time, seq)``.

A process's current bookmark is its row with the highest ``seq``; setting a bookmark appends
a row with the next ``seq``. Reprocessing can therefore move a bookmark back in time without
rewriting history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.instants import INITIAL_WATERMARK, to_micros
from loanlake.functions.rows import small_frame
from loanlake.operators.latest import latest_by_key

WATERMARK_SCHEMA = T.StructType(
    [
        T.StructField("process_name", T.StringType(), True),
        T.StructField("watermark_time", T.TimestampType(), True),
        T.StructField("seq", T.LongType(), True),
    ]
)

# The six processes of the daily jobs, in seeding order.
PROCESSES = (
    "Ingest customers",
    "Ingest customer_drivers",
    "Ingest transactions",
    "transform customers",
    "transform customer_drivers",
    "transform transactions",
)
TRANSFORM_PREFIX = "transform "


class RewindRefused(ValueError):
    """Raised when a rewind targets an ingest process."""


def current(log: DataFrame, up_to_seq: Column | None = None) -> DataFrame:
    """Current bookmark per process (highest ``seq``, optionally among ``seq <= up_to_seq``)."""
    rows = log if up_to_seq is None else log.where(F.col("seq") <= up_to_seq)
    return latest_by_key(rows, ["process_name"], ["seq"]).select("process_name", "watermark_time", "seq")


def rows(spark: SparkSession, entries: Sequence[tuple[str, int, int]]) -> DataFrame:
    """Watermark rows from ``(process, epoch micros, seq)`` triples."""
    df = small_frame(spark, entries, "process_name string, micros long, seq long").coalesce(1)
    return df.select("process_name", F.timestamp_micros("micros").alias("watermark_time"), "seq")


def seed_rows(log: DataFrame, processes: Sequence[str] = PROCESSES, initial: str = INITIAL_WATERMARK) -> DataFrame:
    """Rows that seed the listed processes absent from ``log``, numbered after its highest ``seq``."""
    spark = log.sparkSession
    wanted = small_frame(spark, [(p, i) for i, p in enumerate(processes)], "process_name string, _pos int")
    missing = wanted.join(log.select("process_name").distinct(), "process_name", "left_anti")
    top = log.select(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
    numbered = missing.withColumn("_top", top.scalar())
    # At most six rows: a global ordering is cheap here.
    w = Window.orderBy("_pos")
    return numbered.select(
        "process_name",
        F.timestamp_micros(F.lit(to_micros(initial))).alias("watermark_time"),
        (F.col("_top") + F.row_number().over(w)).cast("long").alias("seq"),
    )


def next_row(log: DataFrame, process: str, when: Column) -> DataFrame:
    """The row that sets ``process`` to ``when``: seq is one above the log's highest."""
    top = log.select(F.coalesce(F.max("seq"), F.lit(0)).alias("_top"))
    return top.select(
        F.lit(process).alias("process_name"), when.cast("timestamp").alias("watermark_time"), (F.col("_top") + 1).cast("long").alias("seq")
    )


def check_rewind(process: str) -> None:
    """Only transform bookmarks may be set back; ingest batches would overlap otherwise."""
    if not process.startswith(TRANSFORM_PREFIX):
        raise RewindRefused(f"only transform processes can be rewound, not {process!r}")
