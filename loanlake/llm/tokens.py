"""Batch token encoding that encodes each distinct word once for each worker process."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MARK = "\x00"
# Two white-space characters in a row (RE2 syntax): such texts are cut by PIECE.
RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}"
PIECE = re.compile(r"\s*\S+|\s+")
# Separators that only Python counts as white space: a piece must not end there.
DOUBTFUL = re.compile("[\x1c-\x1f]")
KEPT_PIECES = 200_000
BATCH_BYTES = 4_000_000


class PieceEncoder:
    """Token ids of whole texts, from the ids of their pieces.

    A piece is a run of white space with the word after it, or a comma or full stop after a letter
    with what follows it. Byte-level and lower-casing word vocabularies split at least there, so the
    ids of a text are those of its pieces in order. Pieces repeat, so their ids are kept. Beyond
    ``most`` pieces only those of the current texts stay.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], most: int = KEPT_PIECES) -> None:
        """``encode``: the ids of each of several pieces."""
        self.encode_pieces, self.most = encode, most
        self.numbers: dict[str, int] = {}
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered pieces in a row, and where those of each piece end."""
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        after = np.cumsum(sizes)
        return self.ids[np.repeat(starts - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)], after

    def _learn(self, words: list[str]) -> None:
        new = [w for w in words if w not in self.numbers]
        if len(self.numbers) + len(new) > self.most:
            kept = [w for w in words if w in self.numbers]
            self.ids, ends = self._gather(np.array([self.numbers[w] for w in kept], np.int64))
            self.ends = np.concatenate([[0], ends])
            self.numbers = dict(zip(kept, range(len(kept))))
        found = list(self.encode_pieces(new))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    @staticmethod
    def pieces(texts: pa.Array) -> pa.ListArray:
        """Each text cut before the white space, comma or full stop that follows a word."""
        if pc.any(pc.match_substring(texts, MARK)).as_py():
            return pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        marked = pc.replace_substring(pc.replace_substring(texts, " ", MARK + " "), "\n", MARK + "\n")
        runs = pc.match_substring_regex(texts, RUN)
        if pc.any(runs).as_py():
            cut = [t if DOUBTFUL.search(t) else MARK.join(PIECE.findall(t)) for t in texts.filter(runs).to_pylist()]
            marked = pc.replace_with_mask(marked, runs, pa.array(cut, texts.type))
        return pc.split_pattern(pc.replace_substring_regex(marked, "([a-z])([.,])", f"\\1{MARK}\\2"), MARK)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text's followed by ``end_id`` if given, and their counts.

        Null texts are empty.
        """
        pieces = self.pieces(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        ids, after = self._gather(numbers[coded.indices.to_numpy(zero_copy_only=False)] if words else numbers)
        last = np.cumsum(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
        ends = np.concatenate([[0], after])[last]
        counts = np.diff(ends, prepend=0)
        return (ids, counts) if end_id is None else (np.insert(ids, ends, end_id), counts + 1)


_encoders: dict[int, PieceEncoder] = {}


def encoder(vocabulary: str, most: int = KEPT_PIECES) -> PieceEncoder:
    """The worker process's encoder for the content of a tokenizer's JSON file: later tasks find its pieces again.

    Special tokens of the vocabulary that stand in a text get their own ids, as in a plain call of the library.
    """
    key = hash(vocabulary)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        _encoders[key] = PieceEncoder(lambda pieces: (x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))
    _encoders[key].most = most
    return _encoders[key]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with about ``most`` bytes of ``column``, at least one row each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def vocabulary(path: str) -> tuple[str, int]:
    """The content of a tokenizer file, to send to the executors, and its number of ids."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as f:
        content = f.read()
    return content, Tokenizer.from_str(content).get_vocab_size()


def narrow(size: int) -> str:
    """The smallest little-endian type that holds every id of a vocabulary of ``size`` ids."""
    return "<u2" if size <= 65_536 else "<u4"


def as_binary(ids: np.ndarray, counts: np.ndarray, stored_as: str) -> pa.Array:
    """The ids of each text as one binary value of type ``stored_as``."""
    data = np.ascontiguousarray(ids.astype(stored_as))
    offsets = np.concatenate([[0], np.cumsum(counts)]) * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
