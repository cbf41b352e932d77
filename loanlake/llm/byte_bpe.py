"""Byte-level BPE from a rank file, run by the sentencepiece library, and its inverse.

Sentencepiece merges the pair of neighbours whose joined piece scores highest, the left one of
equals first. With the negative rank as score that is the merge order of the rank file. A model
file is written straight from the vocabulary for this: every byte stands for one character.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tokens import PieceEncoder, as_binary, slices

# Contractions, words, numbers, other signs and white space, each merged separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FIRST = 256  # byte b is written as the character 256 + b, which no normalisation touches
BPE, NORMAL, UNKNOWN = 2, 1, 2  # values of the model format


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file (base64 token and rank on each line) in the order of their ranks."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks are not 0 to {len(ranks) - 1}")
    return tuple(ranks[i] for i in range(len(ranks)))


def as_characters(data: bytes) -> str:
    return (np.frombuffer(data, np.uint8).astype("<u2") + FIRST).tobytes().decode("utf-16-le")


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model(tokens: tuple[bytes, ...]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the positions in ``tokens``.

    The format wants a piece for unknown characters; it comes last and is never used, since every
    byte must be a token.
    """
    if missing := {bytes([b]) for b in range(256)} - set(tokens):
        raise ValueError(f"{len(missing)} single bytes are not in the vocabulary")
    pieces = [_field(1, as_characters(t).encode()) + _field(2, -float(rank)) + _field(3, NORMAL) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, UNKNOWN))
    trainer = _field(3, BPE)
    # No dummy prefix, white space neither removed nor escaped.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to ranks and decodes ranks to bytes."""

    def __init__(self, tokens: tuple[bytes, ...]) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model(tokens))
        self.split = regex.compile(SPLIT)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.encode = PieceEncoder(self._encode).encode

    def _encode(self, pieces: list[str]) -> Iterator[list[int]]:
        words = [self.split.findall(p) for p in pieces]
        coded = iter(self.processor.encode([as_characters(w.encode()) for w in chain.from_iterable(words)], num_threads=1))
        for found in words:
            yield list(chain.from_iterable(next(coded) for _ in found))

    def decode(self, ids: np.ndarray) -> bytes:
        starts, sizes = self.ends[ids], self.ends[ids + 1] - self.ends[ids]
        after = np.cumsum(sizes)
        return self.bytes[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)].tobytes()


_codecs: dict[int, Codec] = {}


def codec(tokens: tuple[bytes, ...]) -> Codec:
    """The worker process's codec for a vocabulary: later tasks find its pieces again."""
    key = hash(tokens)
    if key not in _codecs:
        _codecs[key] = Codec(tokens)
    return _codecs[key]


def encode(spark: SparkSession, texts: Column, ranks: str) -> Column:
    """The token ids of whole texts as binary values, little-endian with four bytes each.

    ``ranks`` is the path of a rank file. Null texts are empty and have no tokens. Strings that look
    like special tokens are ordinary text.
    """
    shared = spark.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([as_binary(*codec(shared.value).encode(part.column("text")), "<u4") for part in slices(batch)]
                                or [pa.array([], pa.binary())])

    return run(F.coalesce(texts, F.lit("")))


def decode(spark: SparkSession, ids: Column, ranks: str) -> Column:
    """The bytes that token ids, as ``encode`` gives them, stand for. Null for null."""
    shared = spark.sparkContext.broadcast(read_ranks(ranks))

    @F.arrow_udf("binary")
    def run(ids: pa.Array) -> pa.Array:
        decoder = codec(shared.value)
        return pa.array([x and decoder.decode(np.frombuffer(x, "<u4")) for x in ids.to_pylist()], pa.binary())

    return run(ids)
