"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most 3 bits agree on one of four 16-bit blocks.
Distinct fingerprints meet in one cell for each block value. Within a cell they are sorted by
Gray rank, which puts fingerprints with common bits side by side, and grouped level by level.
Each upper node holds the bits that all its members share. A search walks down from the top,
adds up the differing bits and leaves out whole groups once there are more than 3.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanlake.llm.graph import Union, components, spread
from loanlake.llm.tables import stored

BLOCKS = 4
FAN_OUT = 16
CELL_ROWS = 1024
SEARCHES = 1024


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """Bits set in more than half of the shingle hashes of ``text``; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(code: Column) -> Column:
    """The position of a 64-bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _levels(cell: np.ndarray, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Index levels from the top: each node's first child, shared-bit mask and the shared bits.

    ``cell`` is sorted; a node never spans two cells, and the top level has one node for each.
    """
    ones, zeros = codes, codes
    levels, owner = [], cell
    first = np.arange(len(codes))
    while True:
        shared = ~(ones ^ zeros)
        levels.append((first, shared, ones & shared))
        change = np.append(True, owner[1:] != owner[:-1])
        if change.all():
            return levels[::-1]
        start = np.flatnonzero(change)
        rank = np.arange(len(owner)) - np.repeat(start, np.diff(np.append(start, len(owner))))
        first = np.flatnonzero(rank % FAN_OUT == 0)
        ones, zeros, owner = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first), owner[first]


def near_pairs(cell: np.ndarray, codes: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, in the same cell whose ``codes`` differ in at most ``most`` bits."""
    levels = _levels(cell, codes)
    group = np.cumsum(np.append(False, cell[1:] != cell[:-1]))
    for at in range(0, len(codes), SEARCHES):
        search = np.arange(at, min(at + SEARCHES, len(codes)))
        node, known, apart = group[search], np.zeros(len(search), np.uint64), np.zeros(len(search), np.uint8)
        for depth, (first, shared, bits) in enumerate(levels):
            fresh = shared[node] & ~known
            apart = apart + np.bitwise_count((codes[search] ^ bits[node]) & fresh)
            keep = apart <= most
            search, node, apart = search[keep], node[keep], apart[keep]
            known = shared[node]
            if depth + 1 < len(levels):
                ends = np.append(first[1:], len(levels[depth + 1][0]))
                n = ends[node] - first[node]
                inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                node = np.repeat(first[node], n) + inner
                search, known, apart = np.repeat(search, n), np.repeat(known, n), np.repeat(apart, n)
        later = node > search
        yield search[later], node[later]


def link(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the near fingerprints of each cell; rows come sorted by cell and Gray rank."""

    def connect(rows: pd.DataFrame) -> pa.RecordBatch:
        codes = rows["code"].to_numpy().view(np.uint64)
        cell = rows.groupby(["cell", "low", "high"], sort=False).ngroup().to_numpy()
        found = Union(len(codes))
        for i, j in near_pairs(cell, codes, most):
            found.link(i, j)
        linked = np.flatnonzero(found.parent != np.arange(len(codes)))
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[linked].view(np.int64)), pa.array(codes[found.parent[linked]].view(np.int64))], ["a", "b"])

    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        keys = rows[["cell", "low", "high"]].to_numpy()
        open_from = int(np.flatnonzero((keys != keys[-1]).any(1))[-1] + 1) if (keys != keys[-1]).any() else 0
        rest = rows.iloc[open_from:]  # the last cell may go on in the next batch
        if open_from:
            yield connect(rows.iloc[:open_from])
    if rest is not None and len(rest):
        yield connect(rest)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = 3, most: int = 3,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint and component: the smallest id reachable over near fingerprints.

    Words are separated by ASCII white space, and A-Z is lower-cased. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Repeated rows stay. Only the
    distinct fingerprints are compared, so copies never multiply. ``most`` may be 3 at most.
    """
    if not 0 <= most < BLOCKS:
        raise ValueError(f"most must be from 0 to {BLOCKS - 1}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "code"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    prints = stored(spark, rows.mapInArrow(run, "id long, code long"), "fingerprints")
    block = F.explode(F.array(*(F.struct(
        (F.shiftrightunsigned("code", 16 * b).bitwiseAND(0xFFFF) + (b << 16)).alias("cell")) for b in range(BLOCKS))))
    codes = prints.groupBy("code").agg(F.min("id").alias("first"))
    cells = spread(spark, codes.select("code", block.alias("_b")).select("code", "_b.cell"), "cell", "code", CELL_ROWS)
    links = (
        cells.repartition("cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high", gray_rank(F.col("code")))
        .mapInArrow(lambda batches: link(batches, most), "a long, b long")
    )
    joined = codes.join(components(spark, links).withColumnRenamed("node", "code"), "code", "left") \
        .withColumn("component", F.coalesce("component", "code"))
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    members = joined.join(names, "component").select("code", "component_id")
    return prints.join(members, "code").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
