"""Language of each word, and of a whole text, by a linear-chain conditional random field.

A word's evidence is the sum of learned weights of its affixes, inner letter groups and the
word itself; learned transitions say how often a text changes language. The forward-backward
algorithm turns both into a probability of every language for every word, so a passage in
another language does not mislead the rest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import sample_texts
from loanlake.llm.tokens import slices

HASHED = 1 << 16
GROUPS = (2, 3, 4)  # letters in a group; the word's edges count as letters, which makes affixes
CHAIN = 512  # words labelled together; longer texts continue in the next chain
FIT_DOCS = 300  # for each language
FIT_CHARS = 20_000
ROUNDS = 30


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # hashed feature x language
    transitions: np.ndarray  # log weight of one language after another


class Words(NamedTuple):
    """The words of a batch of texts: distinct spellings, their order, and each one's text."""

    spellings: list[str]
    codes: np.ndarray
    owner: np.ndarray


def split(texts: pa.Array) -> Words:
    """Runs of letters in lower case."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\PL+")
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    spellings = coded.dictionary.to_pylist()
    real = np.array([bool(s) for s in spellings], bool)[codes] if spellings else np.zeros(0, bool)
    return Words(spellings, codes[real], owner[real])


def features(spellings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features and the number of the spelling that has each."""
    letters = np.frombuffer((" " + " ".join(spellings) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    edge = letters == 32
    word = np.cumsum(edge) - 1
    found, owners = [pd.util.hash_array(np.array(spellings, object)) % HASHED], [np.arange(len(spellings))]
    for n in GROUPS:
        at = np.arange(max(0, len(letters) - n + 1))
        inner = np.zeros(len(at), bool)
        mixed = np.full(len(at), n, np.uint64)
        for j in range(n):
            inner |= edge[at + j] & (0 < j < n - 1)
            mixed = (mixed ^ letters[at + j]) * np.uint64(0x100000001B3)
        keep = at[~inner & ~(edge[at] & (edge[at + 1] if n == 2 else False))]
        found.append(((mixed[keep] ^ (mixed[keep] >> np.uint64(29))) % np.uint64(HASHED)).astype(np.uint64))
        owners.append(word[keep])
    return np.concatenate(found).astype(np.int64), np.minimum(np.concatenate(owners), len(spellings) - 1)


def evidence(found: np.ndarray, owners: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each spelling's features."""
    return np.stack([np.bincount(owners, weights[found, k], n) for k in range(weights.shape[1])], 1)


class Chains:
    """Words in chains, laid out so that one array step advances all chains by a word."""

    def __init__(self, owner: np.ndarray) -> None:
        n = len(owner)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])) if n else np.zeros(0, int)
        sizes = np.diff(np.append(starts, n))
        cuts = -(-sizes // CHAIN)
        inner = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        starts = np.repeat(starts, cuts) + inner * CHAIN
        sizes = np.minimum(np.repeat(sizes, cuts) - inner * CHAIN, CHAIN)
        order = np.argsort(-sizes, kind="stable")
        self.starts, sizes = starts[order], sizes[order]
        self.active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]) if n else 0)]

    def posteriors(self, scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word, and the expected number of each transition."""
        k = scores.shape[1] if scores.ndim == 2 else 1
        seen = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
        follow = np.exp(transitions - transitions.max())
        forward, norm = np.empty_like(seen), np.empty(len(seen))
        for t, n in enumerate(self.active):
            at = self.starts[:n] + t
            now = seen[at] * (forward[at - 1] @ follow if t else 1 / k)
            norm[at] = total = now.sum(1)
            forward[at] = now / total[:, None]
        backward, changes = np.ones_like(seen), np.zeros((k, k))
        for t in range(len(self.active) - 1, 0, -1):
            at = self.starts[:self.active[t]] + t
            later = seen[at] * backward[at] / norm[at][:, None]
            backward[at - 1] = later @ follow.T
            changes += forward[at - 1].T @ later * follow
        both = forward * backward
        return both / both.sum(1, keepdims=True), changes


def train(texts: pa.Array, labels: list[str]) -> Model:
    """Fits the field to texts of known main language.

    All words start with their text's language. Half way, each word takes the language that
    the field finds most likely for it, so that quoted passages teach real transitions.
    """
    languages = sorted(set(labels))
    k = len(languages)
    words = split(texts)
    weights, transitions = np.zeros((HASHED, k)), np.eye(k) * 2.0
    if not len(words.codes):
        return Model(languages, weights.astype(np.float32), transitions)
    found, owners = features(words.spellings)
    chains = Chains(words.owner)
    numbers = np.array([languages.index(x) for x in labels])[words.owner]
    inside = words.owner[1:] == words.owner[:-1]
    weight_steps, transition_steps = np.full_like(weights, 1e-6), np.full((k, k), 1e-6)
    for turn in range(ROUNDS):
        likely, expected = chains.posteriors(evidence(found, owners, len(words.spellings), weights)[words.codes], transitions)
        if turn == ROUNDS // 2:
            numbers = likely.argmax(1)
        wrong = -likely
        wrong[np.arange(len(numbers)), numbers] += 1
        by_word = np.stack([np.bincount(words.codes, wrong[:, j], len(words.spellings)) for j in range(k)], 1)
        gradient = np.stack([np.bincount(found, by_word[owners, j], HASHED) for j in range(k)], 1) - 0.01 * weights
        observed = np.bincount(numbers[:-1][inside] * k + numbers[1:][inside], minlength=k * k).reshape(k, k)
        change = observed - expected - 0.01 * transitions
        weight_steps += gradient ** 2
        transition_steps += change ** 2
        weights += 0.2 * gradient / np.sqrt(weight_steps)
        transitions += 0.2 * change / np.sqrt(transition_steps)
    return Model(languages, weights.astype(np.float32), transitions)


def fit(spark: SparkSession, docs: DataFrame, text: str = "text", label: str = "lang", docs_each: int = FIT_DOCS) -> Model:
    """Learns from about ``docs_each`` distinct texts of each language, chosen by a hash of the text.

    Texts of over 20,000 characters take part, with their beginning, where a language has too few
    others. Rows without text or label do not.
    """
    usable = docs.select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("label")).where(
        "text is not null and label is not null")
    chosen = sample_texts(usable, docs_each, FIT_CHARS).toPandas().sort_values(["label", "text"])
    if chosen.empty:
        return Model([], np.zeros((HASHED, 0), np.float32), np.zeros((0, 0)))
    return train(pa.array(chosen["text"], pa.string()), chosen["label"].tolist())


def identify(spark: SparkSession, docs: DataFrame, model: Model, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The main language of each text and its share of the letters.

    ``lang_pred`` is ``und`` with score 0 for null texts and texts without a letter. Ties go to
    the language that sorts first. ``shares`` holds every language's expected share. Repeated rows stay.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        k = len(known.languages)
        for batch in (s for b in batches for s in slices(b)):
            words = split(batch.column("text"))
            totals = np.zeros((batch.num_rows, k))
            if len(words.codes) and k:
                scores = evidence(*features(words.spellings), len(words.spellings), known.weights)[words.codes]
                likely, _ = Chains(words.owner).posteriors(scores, known.transitions)
                letters = np.array([len(s) for s in words.spellings])[words.codes]
                totals = np.stack([np.bincount(words.owner, likely[:, j] * letters, batch.num_rows) for j in range(k)], 1)
            whole = totals.sum(1)
            share = totals / np.maximum(whole, 1e-300)[:, None]
            names = [known.languages[b] if w > 0 else "und" for b, w in zip(share.argmax(1) if k else whole, whole)]
            best = share.max(1) if k else whole
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names), pa.array(np.minimum(best, 1.0)), pa.array(list(share), pa.list_(pa.float64()))],
                ["id", "lang_pred", "score", "shares"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, lang_pred string, score double, shares array<double>").withColumnRenamed("id", id_column)
