"""Token files: concatenated id arrays with succinct document boundaries.

A file holds segments, in ascending document id. A segment is one row: its document ids, the
token ids of its documents one after another in the vocabulary's smallest type, and the
ends of the documents in Elias-Fano code: about 2 + log2(mean length) bits for a document.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import broadcast_if_small, cut, part_starts, stored
from loanlake.llm.tokens import as_binary, encoder, narrow, slices, vocabulary
from loanlake.session import new_work_folder

SEGMENT_TOKENS = 4_000_000
SAMPLED = 256
KEPT_PIECES = 400_000  # encoding tasks hold little else
SEGMENT = "part long, segment long, doc_ids array<bigint>, n_tokens long, id_type string, ids binary, ends binary"


class EliasFano:
    """Sorted non-negative numbers: low bits packed, high bits as gaps in unary.

    The i-th number's high part is the position of the i-th one-bit minus i. Every 256th
    such position is stored, so a lookup reads a few bytes instead of the whole code.
    """

    HEAD = "<QQB"

    def __init__(self, code: bytes) -> None:
        self.n, high_bits, self.low_bits = struct.unpack_from(self.HEAD, code)
        at = struct.calcsize(self.HEAD)
        low_size, high_size = (self.n * self.low_bits + 7) // 8, (high_bits + 7) // 8
        self.low = np.frombuffer(code, np.uint8, low_size, at)
        self.high = np.frombuffer(code, np.uint8, high_size, at + low_size)
        self.samples = np.frombuffer(code, "<u4", (self.n + SAMPLED - 1) // SAMPLED, at + low_size + high_size)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = ((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return b"".join([
            struct.pack(cls.HEAD, n, len(high), low_bits), np.packbits(low, bitorder="little").tobytes(),
            np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLED].astype("<u4").tobytes()])

    def _low(self, i: np.ndarray) -> np.ndarray:
        bits = i[:, None] * self.low_bits + np.arange(self.low_bits)
        ones = (self.low[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1
        return ones.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th number, read from the nearest stored position on."""
        at, left = int(self.samples[i // SAMPLED]), i % SAMPLED
        byte = at >> 3
        bits = int(self.high[byte]) & (0xFF << (at & 7))
        while left >= bits.bit_count():
            left -= bits.bit_count()
            byte += 1
            bits = int(self.high[byte])
        for _ in range(left):
            bits &= bits - 1
        one = byte * 8 + (bits & -bits).bit_length() - 1
        return ((one - i) << self.low_bits) | int(self._low(np.array([i]))[0])

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) | self._low(np.arange(self.n))


def write(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2,
          id_column: str = "doc_id", text: str = "text") -> None:
    """Encodes whole texts, each followed by ``end_id``, into token files under ``folder``.

    Null texts are empty, null ids come first, repeated ids keep their rows next to each
    other. A segment closes at 4 million tokens; a longer document has one of its own.
    """
    content, size = vocabulary(tokenizer)
    id_type = narrow(size)
    shared = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            ids, counts = encoder(shared.value, KEPT_PIECES).encode(batch.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([batch.column("id"), as_binary(ids, counts, id_type)], ["id", "ids"])

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        arrays: list[bytes] = []
        width = np.dtype(id_type).itemsize

        def close() -> pd.DataFrame:
            ends = np.cumsum([len(x) // width for x in arrays])
            return pd.DataFrame({"part": [part], "segment": [number], "doc_ids": [names], "n_tokens": [int(ends[-1])],
                                 "id_type": [id_type], "ids": [b"".join(arrays)], "ends": [EliasFano.encode(ends)]})

        for batch in batches:
            for name, ids in zip(batch["id"], batch["ids"]):
                names.append(None if pd.isna(name) else int(name))
                arrays.append(ids)
                size += len(ids) // width
                if size >= SEGMENT_TOKENS:
                    yield close()
                    number, size, names, arrays = number + 1, 0, [], []
        if names:
            yield close()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    encoded = stored(spark, rows.mapInArrow(encode, "id long, ids binary"), "encoded")
    encoded.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(segments, SEGMENT).write.option(
        "compression", "zstd").parquet(folder)


def read(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """One row for each document of the files: its place in the corpus and a checksum of its ids."""
    files = spark.read.schema(SEGMENT).parquet(folder)
    by_part = part_starts(spark, files, "n_tokens")

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = EliasFano(row.ends).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row.ids, row.id_type)
                yield pd.DataFrame({
                    "id": pd.array(row.doc_ids, "Int64"), "start": row.segment_start + starts, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]})

    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("part", "segment", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("_before"))
    placed = places.join(by_part, "part").select("part", "segment", (F.col("part_start") + F.col("_before")).alias("segment_start"))
    return files.join(broadcast_if_small(cut(spark, placed)), ["part", "segment"]).mapInPandas(
        documents, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_column)


def round_trip(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes ``docs`` to new token files on shared storage and reads them back."""
    folder = new_work_folder(spark, "token-files")
    write(spark, docs, folder, tokenizer)
    return read(spark, folder)
