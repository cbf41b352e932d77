"""Newest version per key, and a keyed table as it stood at a point in time.

Deliveries carry no change time, so "newest" is the delivery order of the source line:
greatest file modification time, then greatest file name, then greatest line number.

``row_number() == 1`` over a key window is planned with a ``WindowGroupLimit`` on both sides
of the shuffle, so even a key holding a large share of the rows sends at most one row per
input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ("file_time", "file_name", "line_no")


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """One row per key: the row greatest in ``order`` (all descending). NULL keys form their own key."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def latest_by_key_strict(df: DataFrame, keys: Sequence[str], order: Sequence[str], message: str) -> DataFrame:
    """As ``latest_by_key``, but the query fails with ``message`` when a key's two greatest
    rows tie in ``order``. Only rows of the first rank are shuffled and counted, so a key with many
    versions costs no more than others."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    top = df.withColumn("_pick", F.rank().over(w)).where(F.col("_pick") == 1)
    counted = top.withColumn("_tied", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    first = keys[0]
    guarded = F.when(F.col("_tied") > 1, F.raise_error(F.lit(message))).otherwise(F.col(first))
    return counted.withColumn(first, guarded.cast(df.schema[first].dataType)).drop("_pick", "_tied")


def non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all non-NULL."""
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def latest_snapshots(typed_drivers: DataFrame) -> DataFrame:
    """Deduplicated snapshots: NULL customer or date dropped, newest delivery per (customer_id, date)."""
    return latest_by_key(non_null(typed_drivers, ["customer_id", "date"]), ["customer_id", "date"])


def state_as_of(change_log: DataFrame, keys: Sequence[str], as_of: Column, time_col: str = "file_time",
                order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """A keyed table as it stood at ``as_of``: the newest version per key among changes up to then."""
    return latest_by_key(change_log.where(F.col(time_col) <= as_of), keys, order)
