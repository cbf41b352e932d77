"""Packing token sequences so that every sequence holds the sources in target proportions.

Documents wait in one queue per source. Each sequence grants every queue its share of the
tokens; what a queue cannot spend in whole tokens is its deficit and counts in the next
sequence. After w sequences a queue has spent floor(w * upper) - floor(w * lower) tokens,
where lower and upper bound its share of a sequence, so deficits carry over without a
running state: any task can compute what any sequence holds.

Sources too small for a queue of their own share one. They save up their deficits until these are
worth a portion of a document, so that every stretch of the queue holds them in their proportions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import broadcast_if_small, cut, part_starts, stored
from loanlake.llm.tokens import as_binary, encoder, narrow, slices, vocabulary

SEQUENCE = 4096
# A queue must get at least two tokens of a sequence; smaller sources share one queue.
LEAST_SHARE = 2 / SEQUENCE
PORTION = 64  # tokens that a source of the shared queue spends at once


class Schedule:
    """Which tokens of each queue every sequence takes.

    A phase is a run of sequences with the same shares. It ends when a queue is about to run
    out; single sequences then empty that queue and the others go on in their proportions.
    The last tokens, fewer than a sequence, form sequences of power-of-two length.
    """

    def __init__(self, totals: list[int], weights: list[float] | None = None, size: int = SEQUENCE) -> None:
        left = np.array(totals, np.int64)
        weights = np.array(weights if weights is not None else totals, float)
        self.first: list[int] = []
        self.spent: list[np.ndarray] = []
        self.bounds: list[np.ndarray] = []
        self.n = 0

        def phase(n: int, bounds: np.ndarray) -> None:
            nonlocal left
            self.first.append(self.n)
            self.spent.append(np.array(totals, np.int64) - left)
            self.bounds.append(bounds)
            left = left - np.diff(np.floor(n * bounds)).astype(np.int64)
            self.n += n

        while left.sum() >= size:
            share = np.where(left > 0, np.maximum(weights, weights.sum() * 2 / size), 0.0)
            quota = size * share / share.sum()
            active = left > 0
            n = int(np.min((left[active] - 1) // quota[active]))
            if n > 0:
                bounds = np.concatenate([[0.0], np.cumsum(quota)])
                bounds[np.flatnonzero(active)[-1] + 1:] = size
                phase(n, bounds)
                continue
            whole = np.minimum(left, np.floor(quota).astype(np.int64))
            for q in np.argsort(whole - left):
                whole[q] += min(size - whole.sum(), left[q] - whole[q])
            phase(1, np.concatenate([[0], np.cumsum(whole)]))
        rest = int(left.sum())
        while rest:
            take = 1 << (rest.bit_length() - 1)
            ends = np.minimum(np.cumsum(left), take)
            phase(1, np.concatenate([[0], ends]))
            rest -= take
        self.first_at = np.array(self.first, np.int64)

    def _bound(self, queue: int, sequences: np.ndarray, side: int, after: int = 0) -> np.ndarray:
        phase = np.searchsorted(self.first_at, sequences, "right") - 1
        bounds = np.array([b[queue + side] for b in self.bounds])
        return np.floor((sequences - self.first_at[phase] + after) * bounds[phase]).astype(np.int64)

    def taken(self, queue: int, sequences: np.ndarray) -> np.ndarray:
        """Tokens of ``queue`` in all sequences before each of ``sequences``."""
        phase = np.searchsorted(self.first_at, sequences, "right") - 1
        spent = np.array([s[queue] for s in self.spent])
        return spent[phase] + self._bound(queue, sequences, 1) - self._bound(queue, sequences, 0)

    def offset(self, queue: int, sequences: np.ndarray) -> np.ndarray:
        """Where the tokens of ``queue`` start within each of ``sequences``."""
        return self._bound(queue, sequences, 0, 1) - self._bound(queue, sequences, 0)

    def pieces(self, queue: int, starts: np.ndarray, end: int) -> tuple[np.ndarray, ...]:
        """Cuts the documents that lie at ``starts`` of ``queue`` without gaps up to ``end``.

        Returns for each piece: the document's index, the piece's first and last position (exclusive)
        in the queue, its sequence and its offset there.
        """
        low, high = 0, self.n  # the last sequence that starts at or before the first token
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self.taken(queue, np.array([mid]))[0] <= starts[0] else (low, mid)
        found, step = [np.array([low])], 64
        cuts = self.taken(queue, found[0])
        while cuts[-1] < end and found[-1][-1] + 1 < self.n:
            more = np.arange(found[-1][-1] + 1, min(self.n, found[-1][-1] + 1 + step))
            found.append(more)
            cuts = np.concatenate([cuts, self.taken(queue, more)])
            step *= 2
        sequences = np.concatenate(found)
        inner = cuts[(cuts > starts[0]) & (cuts < end)]
        edges = np.append(np.unique(np.concatenate([starts, inner])), end)
        at = np.searchsorted(cuts, edges[:-1], "right") - 1
        return (np.searchsorted(starts, edges[:-1], "right") - 1, edges[:-1], edges[1:], sequences[at],
                self.offset(queue, sequences[at]) + edges[:-1] - cuts[at])


def encode(spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int, id_column: str, text: str,
           source: str) -> tuple[DataFrame, str]:
    """Token ids of every document, with its place among the documents of its source and write task."""
    content, size = vocabulary(tokenizer)
    stored_as = narrow(size)
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, used = encoder(shared.value).encode, TaskContext.get().partitionId(), {}
        for batch in chain.from_iterable(map(slices, batches)):
            ids, counts = encode(batch.column("text"), end_id)
            starts = []
            for name, n in zip(batch.column("source").to_pylist(), counts.tolist()):
                starts.append(used.get(name, 0))
                used[name] = starts[-1] + n
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("source"), pa.array([part] * len(starts), pa.int64()),
                 pa.array(starts, pa.int64()), pa.array(counts), as_binary(ids, counts, stored_as)],
                ["id", "source", "part", "start", "n", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"))
    table = rows.mapInArrow(run, "id long, source string, part long, start long, n long, ids binary")
    return stored(spark, table, "token-ids"), stored_as


def interleave(spark: SparkSession, table: DataFrame, paces: DataFrame, width: int) -> DataFrame:
    """Portions of the documents of all sources in ``paces``, in one queue and in proportion to their pace.

    A portion is due when its source, at its pace, has saved up for it. Where in the portion that
    is depends on the source, which spreads sources of a single portion over the whole queue.
    ``table`` has each document's ``start`` within its source; the result has that in the queue.
    """
    portions = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(PORTION).cast("long")), lambda at: F.struct(
        at.alias("skip"), F.least(F.lit(PORTION), F.col("n") - at).alias("n"),
        F.substring(F.col("ids"), (at * width + 1).cast("int"), F.lit(PORTION * width)).alias("ids")))
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    due = table.join(broadcast_if_small(paces), "source").select(
        "id", "source", "start", "pace", F.col("n").alias("doc_tokens"), F.explode(portions).alias("_p")).select(
        "id", "source", "doc_tokens", "_p.*", (F.col("start") + F.col("_p.skip")).alias("place"),
        ((F.col("start") + F.col("_p.skip") + F.col("_p.n") * phase) / F.col("pace")).alias("due"))
    order = ["due", "source", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, used = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("n").to_numpy()
            starts = used + np.cumsum(n) - n
            used += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(n), part, np.int64)), pa.array(starts.astype(np.int64))],
                [*batch.schema.names, "part", "start"])

    dealt = due.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "doc_tokens", "skip", "n", "ids")
    queue = stored(spark, dealt.mapInArrow(run, "id long, doc_tokens long, skip long, n long, ids binary, part long, start long"), "shared-queue")
    return queue.join(part_starts(spark, queue, "n"), "part").withColumn("start", F.col("part_start") + F.col("start"))


def pack(spark: SparkSession, docs: DataFrame, tokenizer: str, weights: dict[str, float] | None = None, end_id: int = 2,
         id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Cuts all documents into pieces and places them in sequences of at most 4096 tokens.

    Each document is its token ids followed by ``end_id``. ``weights`` gives the share of each
    source in a sequence while its documents last; by default the share is that of the whole
    corpus, so that all queues end together. Sources too small for two tokens of a sequence share a
    queue with the sum of their weights. Those without a weight get two tokens of a sequence together. A null text is an empty one, a null source is the source ''. Repeated rows are
    packed as often as they occur. An empty table gives no pieces. Every token lies in exactly
    one piece, and no sequence has padding: the last ones have power-of-two lengths.
    """
    table, stored_as = encode(spark, docs, tokenizer, end_id, id_column, text, source)
    totals = cut(spark, table.groupBy("source").agg(F.sum("n").alias("n")))
    n = totals.agg(F.sum("n")).first()[0] or 0
    if weights is None:
        paced = totals.withColumn("pace", F.col("n") / F.lit(float(max(n, 1))))
    else:
        whole = sum(weights.values())
        given = spark.createDataFrame([(k, v / whole) for k, v in weights.items() if v > 0], "source string, share double")
        unweighted = totals.join(given, "source", "left_anti").agg(F.sum("n")).first()[0] or 1
        paced = totals.join(given, "source", "left").select(
            "source", "n", F.coalesce("share", F.col("n") * LEAST_SHARE / F.lit(float(unweighted))).alias("pace"), F.col("share").isNotNull().alias("weighted"))
    large = F.col("pace") >= LEAST_SHARE
    if weights is not None:
        large &= F.col("weighted")
    own = sorted(paced.where(large).collect(), key=lambda r: (-r["pace"], r["source"]))
    shared = paced.where(~large)
    rest, rest_pace = shared.agg(F.sum("n"), F.sum("pace")).first()
    counts, wanted = [r["n"] for r in own], [r["pace"] for r in own]
    if rest:
        counts, wanted = [*counts, rest], [*wanted, rest_pace]
    schedule = Schedule(counts or [0], None if weights is None else wanted or [1.0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values(["queue", "start"], ignore_index=True)
            start, n, queue, skip, whole = (batch[c].to_numpy() for c in ("start", "n", "queue", "skip", "doc_tokens"))
            breaks = np.flatnonzero((queue[1:] != queue[:-1]) | (start[1:] != start[:-1] + n[:-1])) + 1
            for a, b in zip([0, *breaks], [*breaks, len(batch)]):
                if a == b:
                    continue
                doc, first, last, sequence, offset = schedule.pieces(int(queue[a]), start[a:b], int(start[b - 1] + n[b - 1]))
                doc = doc + a
                inner = first - start[doc]
                ids = [np.frombuffer(x, stored_as).astype("<u4") for x in batch["ids"].iloc[a:b]]
                yield pd.DataFrame({
                    "id": batch["id"].array[doc], "start": skip[doc] + inner, "length": last - first,
                    "ids_crc32": [zlib.crc32(ids[d - a][i:i + k].tobytes()) for d, i, k in zip(doc, inner, last - first)],
                    "doc_tokens": whole[doc], "sequence_id": sequence, "offset": offset, "queue": queue[doc]})

    within = table.join(part_starts(spark, table, "n", ["source"]), ["source", "part"]).withColumn("start", F.col("part_start") + F.col("start"))
    columns = ["id", "queue", "start", "n", "ids", "skip", "doc_tokens"]
    placed = []
    if own or not rest:
        queue = F.create_map(*(F.lit(x) for q, r in enumerate(own) for x in (r["source"], q)))[F.col("source")] if own else F.lit(0)
        placed.append(within.withColumns({"queue": queue, "skip": F.lit(0).cast("long"), "doc_tokens": F.col("n")}).where(
            "queue is not null").select(columns))
    if rest:
        portions = interleave(spark, within, shared.select("source", "pace"), np.dtype(stored_as).itemsize)
        placed.append(portions.withColumn("queue", F.lit(len(own))).select(columns))
    placed = reduce(DataFrame.union, placed)
    return placed.mapInPandas(run, "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
                                   "offset long, queue int").withColumnRenamed("id", id_column)
