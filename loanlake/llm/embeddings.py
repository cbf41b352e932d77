"""Near-duplicate vectors by a pigeonhole join over subspaces.

Unit vectors with a cosine of c or more lie within a squared distance of 2 - 2c. After a
rotation that spreads this distance evenly, the dimensions are cut into blocks, each with a
share of the squared distance in proportion to its dimensions. A pair within the whole
distance keeps within the share of at least one block, so joining each block by range
misses no pair. The exact cosine then decides.

Each block is split into cells along its widest directions, more often the more vectors there are.
Directions and cuts come from a bounded sample and only decide how much is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.graph import Union, components
from loanlake.llm.tables import broadcast_if_small, cut, stored

BLOCKS = 4
LEAST_SPLITS, MOST_SPLITS = 2, 16
HOME_ROWS = 16_384
SAMPLE = 4_096
VISITORS = 512
RESIDENT, VISITING, AT_HOME = range(3)  # roles in a cell; the vectors at home also visit it
SLACK = 1e-6  # rounding of single steps; the final test is exact


class Axes(NamedTuple):
    """A rotation and the values at which each rotated dimension is cut."""

    turn: np.ndarray
    cuts: list[np.ndarray]


@lru_cache
def random_axes(dimensions: int, depth: int) -> Axes:
    cuts = [np.zeros(int(place < depth)) for part in blocks(dimensions) for place in range(len(part))]
    return Axes(np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0], cuts)


def fit_axes(units: np.ndarray, depth: int) -> Axes:
    """Principal axes of a sample, dealt to the blocks in turn, so that each begins with wide ones.

    Each of ``depth`` splits of a block halves the intervals of the dimension where they are widest.
    """
    n = units.shape[1]
    wide_first = np.linalg.eigh(np.cov(units.T).reshape(n, n))[1][:, ::-1]
    turn = wide_first[:, np.concatenate([np.arange(n)[b::BLOCKS] for b in range(min(BLOCKS, n))])]
    turned = units @ turn
    halvings = np.zeros(n, int)
    for part in blocks(n):
        for _ in range(depth):
            halvings[part[np.argmax(turned[:, part].std(0) / 2.0 ** halvings[part])]] += 1
    return Axes(turn, [np.quantile(turned[:, d], np.arange(1, 1 << k) / (1 << k)) for d, k in enumerate(halvings)])


def axes_for(dimensions: int, depth: int, learned: Axes | None) -> Axes:
    """The learned axes if they fit vectors of this length, else random ones."""
    return learned if learned and len(learned.cuts) == dimensions else random_axes(dimensions, depth)


def splits(vectors: int, home_rows: int = HOME_ROWS) -> int:
    """How often to halve each block so that a cell is home to about ``home_rows`` vectors."""
    return min(MOST_SPLITS, max(LEAST_SPLITS, int(np.ceil(np.log2(max(vectors, 1) / home_rows)))))


def blocks(dimensions: int) -> list[np.ndarray]:
    return np.array_split(np.arange(dimensions), min(BLOCKS, dimensions))


def _vectors(column: pa.Array) -> np.ndarray:
    """A matrix of unit vectors in double precision; all vectors have the same length."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    largest = np.abs(flat).max(1, keepdims=True)
    flat = flat / largest
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def cells(units: np.ndarray, distance: float, depth: int, learned: Axes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cells of each vector: row, cell number and whether it is the vector's home.

    In every block the intervals between the cuts name the home cell. A vector also visits the cells of
    higher number that its block's share of the distance reaches. Of two near vectors in different
    cells, one therefore visits the other.
    """
    turn, cuts = axes_for(units.shape[1], depth, learned)
    turned = units @ turn
    rows, numbers, homes = [], [], []
    for b, dims in enumerate(blocks(units.shape[1])):
        budget = distance * len(dims) / units.shape[1] + SLACK
        row, spent = np.arange(len(units)), np.zeros(len(units))
        code, home = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64)
        for d in (d for d in dims if len(cuts[d])):
            low, high = np.append(-np.inf, cuts[d]), np.append(cuts[d], np.inf)
            x = turned[row, d, None]
            cost = spent[:, None] + np.maximum(0, np.maximum(low - x, x - high)) ** 2
            at, interval = np.nonzero(cost <= budget)
            row, spent, code = row[at], cost[at, interval], code[at] * len(low) + interval
            home = home * len(low) + np.searchsorted(cuts[d], turned[:, d])
        ahead = code >= home[row]
        rows.append(row[ahead])
        numbers.append(((units.shape[1] * BLOCKS + b) << depth) + code[ahead])
        homes.append(code[ahead] == home[row[ahead]])
    return np.concatenate(rows), np.concatenate(numbers), np.concatenate(homes)


class Cell:
    """The vectors at home in one part of a cell, which visitors are compared with."""

    def __init__(self, block: int, distance: float, cosine: float, turn: np.ndarray) -> None:
        self.block, self.distance, self.cosine, self.turn = block, distance, cosine, turn
        self.keys = self.copies = self.units = self.links = None

    def add(self, keys: np.ndarray, copies: np.ndarray, units: np.ndarray) -> None:
        if self.keys is None:
            self.keys, self.copies, self.units = keys, copies, units
        else:
            self.keys, self.copies = np.append(self.keys, keys), np.append(self.copies, copies)
            self.units = np.concatenate([self.units, units])
        self.turned, self.links = None, np.zeros(len(self.keys), np.int64)

    def visit(self, keys: np.ndarray, units: np.ndarray, at_home: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (visitor, home) linked in this block and in no earlier one.

        Visitors ``at_home`` live in this cell too and meet each other twice; one of the two meetings counts.
        """
        parts = blocks(units.shape[1])
        if self.turned is None:
            self.turned = self.units @ self.turn
            side = self.turned[:, parts[self.block]]
            self.block_side = np.column_stack([-2 * side, (side ** 2).sum(1)]).astype(np.float32).T
        visitors = units @ self.turn
        x = visitors[:, parts[self.block]]
        budgets = np.array([self.distance * len(p) / units.shape[1] for p in parts]) + 1e-12
        # |y|^2 - 2xy <= budget - |x|^2, the left side as one product
        room = (budgets[self.block] + SLACK - (x ** 2).sum(1)).astype(np.float32)
        close = np.column_stack([x, np.ones(len(x))]).astype(np.float32) @ self.block_side <= room[:, None]
        v, h = np.divmod(np.flatnonzero(close), close.shape[1])
        if at_home:
            v, h = v[keys[v] < self.keys[h]], h[keys[v] < self.keys[h]]
        alike = np.einsum("ij,ij->i", units[v], self.units[h]) >= self.cosine
        v, h = v[alike], h[alike]
        apart = (visitors[v] - self.turned[h]) ** 2
        within = np.stack([apart[:, p].sum(1) for p in parts], 1) <= budgets
        first = np.where(within.any(1), within.argmax(1), self.block) == self.block
        return v[first], h[first]


def _links(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(links)], ["a", "b", "links"])


def _counted(keys: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    return _links(keys[links > 0], keys[links > 0], links[links > 0])


def _match(batches: Iterator[pa.RecordBatch], depth: int, distance: float, cosine: float,
           learned: Axes | None) -> Iterator[pa.RecordBatch]:
    """Numbers of links (a = b) and links that connect all that are alike; sorted rows, homes first."""
    current, cell = None, None
    for batch in batches:
        groups = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("cell", "part", "visits")], 1)
        edges = np.flatnonzero((groups[1:] != groups[:-1]).any(1)) + 1
        for a, b in zip([0, *edges], [*edges, len(groups)]):
            if a == b:
                continue
            if current != tuple(groups[a, :2]):
                if cell and cell.keys is not None:
                    yield _counted(cell.keys, cell.links)
                current = tuple(groups[a, :2])
                dimensions, block = divmod(int(current[0]) >> depth, BLOCKS)
                cell = Cell(block, distance, cosine, axes_for(dimensions, depth, learned).turn)
            rows = batch.slice(a, b - a)
            keys, copies = (rows.column(c).to_numpy() for c in ("key", "copies"))
            units = _vectors(rows.column("vector"))
            if not groups[a, 2]:
                cell.add(keys, copies, units)
                continue
            if cell.keys is None:
                continue
            for s in range(0, len(keys), VISITORS):
                here = keys[s:s + VISITORS]
                v, h = cell.visit(here, units[s:s + VISITORS], groups[a, 2] == AT_HOME)
                if not len(v):
                    continue
                cell.links += np.bincount(h, copies[s + v], len(cell.keys)).astype(np.int64)
                yield _counted(here, np.bincount(v, cell.copies[h], len(here)).astype(np.int64))
                found = Union(len(here) + len(cell.keys))
                found.link(v, len(here) + h)
                both = np.concatenate([here, cell.keys])
                linked = np.flatnonzero(found.parent != np.arange(len(both)))
                yield _links(both[linked], both[found.parent[linked]], np.zeros(len(linked), np.int64))
    if cell and cell.keys is not None:
        yield _counted(cell.keys, cell.links)


def _sample_axes(distinct: DataFrame, depth: int) -> Axes | None:
    """Axes of the most common vector length among ``SAMPLE`` distinct vectors, chosen by their hash."""
    sample = distinct.orderBy(F.xxhash64("vector"), "key").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    lengths = sample.value_lengths().to_numpy()
    if not len(lengths):
        return None
    units = _vectors(sample.filter(pa.array(lengths == np.bincount(lengths).argmax())))
    return fit_axes(units, depth) if len(units) > 1 else None


def near_duplicates(spark: SparkSession, vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """For each vector the number of others with at least this cosine, and the component of such links.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing,
    and vectors of different lengths never link. Equal vectors are compared once and counted
    each. ``kept`` marks the smallest id of each component. Repeated rows stay.
    """
    distance = 2 - 2 * cosine
    v = F.col("vector")
    usable = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    distinct = rows.where(usable).groupBy("vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first")) \
        .withColumn("key", F.monotonically_increasing_id())
    distinct = stored(spark, distinct, "distinct-vectors")
    depth = splits(distinct.count())
    shared = spark.sparkContext.broadcast(_sample_axes(distinct, depth))  # grows with the vectors' length, not with their number

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for n in np.unique(lengths):
                part = batch.filter(pa.array(lengths == n))
                row, number, home = cells(_vectors(part.column("vector")), distance, depth, shared.value)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(part.num_rows + 1)).astype(np.int32)
                pairs = pa.StructArray.from_arrays([pa.array(number[order].astype(np.int64)), pa.array(home[order])], ["cell", "home"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), pairs)], [*part.schema.names, "cells"])

    kind = vectors.schema[vector].dataType.simpleString()
    table = stored(spark, distinct.select("key", "first", "copies", "vector").mapInArrow(
        place, f"key long, first long, copies long, vector {kind}, cells array<struct<cell: long, home: boolean>>"), "vectors")
    placed = table.select("key", "copies", "vector", F.explode("cells").alias("c")).select("key", "copies", "vector", "c.*")
    parts = cut(spark, table.select(F.explode("cells").alias("c")).where("c.home").groupBy(F.col("c.cell").alias("cell")).agg(
        F.ceil(F.count(F.lit(1)) / HOME_ROWS).cast("int").alias("k")))
    sized = placed.join(broadcast_if_small(parts), "cell")
    visits = sized.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("k") - 1))).withColumn(
        "visits", F.when(F.col("home"), AT_HOME).otherwise(VISITING))
    homes = sized.where("home").withColumn("part", F.pmod(F.xxhash64("key"), F.col("k")).cast("int")).withColumn("visits", F.lit(RESIDENT))
    columns = ["cell", "part", "visits", "key", "copies", "vector"]
    found = stored(spark, homes.select(columns).union(visits.select(columns)).repartition("cell", "part").sortWithinPartitions(
        "cell", "part", "visits").mapInArrow(lambda b: _match(b, depth, distance, cosine, shared.value), "a long, b long, links long"), "vector-links")

    counts = found.where("links > 0").groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("links"))
    named = table.select("key", "first", "copies", "vector").join(counts, "key", "left").join(
        components(spark, found.select("a", "b")).withColumnRenamed("node", "key"), "key", "left") \
        .withColumn("component", F.coalesce("component", "key"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(smallest, "component").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"))
