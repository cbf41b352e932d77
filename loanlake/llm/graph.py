"""Grouping linked items: bounded comparison cells, union-find in a task, components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import broadcast_if_small, cut

SALTS = 8


def spread(spark: SparkSession, rows: DataFrame, cell: str, spread_by: str, most: int) -> DataFrame:
    """``rows`` plus ``low`` and ``high``: comparison groups (cell, low, high) of bounded size.

    A cell with n rows is cut into k = ceil(n / ``most``) parts, and every pair of parts meets
    in one group, so any two rows of a cell share a group of about 2 * ``most`` rows or fewer.
    Cells of up to ``most`` rows stay whole.
    """
    sizes = rows.groupBy(cell).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most)
    crowded = cut(spark, sizes.select(cell, F.ceil(F.col("_n") / most).cast("int").alias("_k")))
    k = F.coalesce("_k", F.lit(1))
    part = F.pmod(F.xxhash64(spread_by), k).cast("int")
    meets = F.transform(F.sequence(F.lit(0), k - 1), lambda o: F.struct(
        F.least(part, o).alias("low"), F.greatest(part, o).alias("high")))
    return rows.join(broadcast_if_small(crowded), cell, "left").withColumn("_meet", F.explode(meets)).select(
        *rows.columns, "_meet.low", "_meet.high")


class Union:
    """Union-find over the numbers 0 to n-1 for arrays of links; roots are the smallest members."""

    def __init__(self, n: int) -> None:
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.parent[a], self.parent[b]
            differ = a != b
            a, b = a[differ], b[differ]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            self.settle()

    def settle(self) -> None:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return
            self.parent = above


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, near) plus ``smallest``, the least of each node and all its neighbours.

    The minimum is a partial aggregate. It joins back on the node and a salt, so a node with
    very many neighbours is spread over several tasks.
    """
    least = pairs.groupBy("node").agg(F.min("near").alias("smallest")).select(
        "node", F.least("node", "smallest").alias("smallest"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("near"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["node", "salt"]).drop("salt")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns a and b, any order, repeats and loops allowed).

    Returns ``node`` and ``component``, the smallest node reachable, for nodes that are not the
    smallest of their component. Alternates two steps until nothing changes: each node hands
    its larger neighbours, then its smaller ones, to its smallest neighbour. Every round is
    written to the checkpoint folder. Null ends are ignored; no links give no rows.
    """
    edges = cut(spark, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).where(
        "node != near").distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near")), F.sum(F.xxhash64("near", "node").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return edges.withColumnRenamed("near", "component")
        before = state
        both = edges.union(edges.select("near", "node"))
        larger = _with_smallest(both).where("near > node").select(F.col("near").alias("node"), F.col("smallest").alias("near")).distinct()
        smaller = _with_smallest(larger)
        edges = cut(spark, smaller.select("node", F.col("smallest").alias("near")).union(
            smaller.select(F.col("near").alias("node"), F.col("smallest").alias("near"))).where("node != near").distinct())
