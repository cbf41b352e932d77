"""Shared steps: tables written once to shared storage, sizes checked before a broadcast, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.session import checkpoint_root, new_work_folder

BROADCAST_ROWS = 200_000


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back, so that a lost executor
    costs no recomputation and every later read sees the same rows in the same files."""
    folder = new_work_folder(spark, label)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder."""
    checkpoint_root(spark)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows; else Spark chooses."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def sample_texts(docs: DataFrame, each: int, longest: int | None = None) -> DataFrame:
    """About ``each`` distinct texts for every label of ``docs`` (columns text and label, without nulls).

    Texts are counted and chosen by their hash, so copies neither crowd out a label nor enlarge
    the sample. Those over ``longest`` characters only fill up labels with too few others, and
    then only their first ``longest`` characters are returned.
    """
    is_long = F.length("text") > longest if longest else F.lit(False)
    docs = docs.select("text", "label", is_long.cast("int").alias("long"))
    counts: dict = {}
    for r in docs.groupBy("label", "long").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect():
        counts.setdefault(r["label"], [0, 0])[r["long"]] = r["n"]
    if not counts:
        return docs.select("text", "label")
    rates = F.create_map(*(x for label, (short, long) in counts.items() for x in (F.lit(label), F.array(
        F.lit(min(1.0, each / max(short, 1))), F.lit(min(1.0, max(0, each - short) / max(long, 1)))))))
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < rates[F.col("label")][F.col("long")] * (1 << 40))
    text = F.substring("text", 1, longest) if longest else F.col("text")
    return chosen.select(text.alias("text"), "label").distinct()


def part_starts(spark: SparkSession, table: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """For each ``part`` of ``table`` the sum of ``value`` in all earlier parts, within ``by``.

    Parts are write tasks, so the window sorts one row for each task, never the data.
    """
    totals = table.groupBy(*(by or []), "part").agg(F.sum(value).alias("_n"))
    before = Window.partitionBy(*(by or [F.lit(0)])).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*(by or []), "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("part_start"))
    return broadcast_if_small(cut(spark, starts))
