"""Reproducible global shuffle into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loanlake.llm.tables import part_starts, stored

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """The place of each row number below ``n`` under a permutation of 0 to n-1.

    A balanced Feistel network permutes the smallest even-bit domain that holds ``n``; a
    result beyond ``n`` goes through the network again until it falls inside (cycle walking).
    The domain is below 4n, so this takes fewer than four passes on average.
    """
    half = max(1, ((max(n, 2) - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = [int(_mix(np.array([seed], np.uint64), r)[0] >> np.uint64(1)) for r in range(1, ROUNDS + 1)]
    out = rows.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & low
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & low)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def number_rows(spark: SparkSession, rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless global ``row_number`` from 0 in the given order, and their count.

    Rows are range-partitioned, so no key and no task holds more than its share unless that
    many rows are equal in every ``order`` column.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = F.monotonically_increasing_id()
    parts = stored(spark, ordered.withColumn("_id", ids).select(
        "*", F.shiftright("_id", 33).alias("part"), F.col("_id").bitwiseAND((1 << 33) - 1).alias("_at")).drop("_id"), "rows")
    starts = part_starts(spark, parts.withColumn("_one", F.lit(1)), "_one")
    numbered = parts.join(starts, "part").withColumn("row_number", F.col("part_start") + F.col("_at"))
    return numbered.drop("part", "part_start", "_at"), parts.count()


def shard(spark: SparkSession, rows: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``rows`` plus ``shard`` and ``slot``: row counts of shards differ by one at most.

    Row r goes to place p = permute(r); its shard is p mod ``shards`` and its slot p div
    ``shards``, so slots are gapless from 0 and both can be computed from r alone. Rows that
    are equal in ``order`` are numbered in any order. An empty table gives an empty one;
    nulls sort first; columns named shard, slot or row_number are replaced.
    """
    numbered, n = number_rows(spark, rows.drop("shard", "slot", "row_number"), order)

    @F.pandas_udf(LongType())
    def place(row: pd.Series) -> pd.Series:
        return pd.Series(permute(row.to_numpy(), n, seed))

    p: Column = F.col("_place")
    return numbered.withColumn("_place", place("row_number")).withColumn("shard", (p % shards).cast("int")).withColumn(
        "slot", F.floor(p / shards).cast("long")).drop("_place")
