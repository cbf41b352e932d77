"""Toxic passages by maximum-scoring segment search over token log-odds.

Each token scores the log-odds of toxic against clean text, smoothed by a Dirichlet prior:
words take their prior from all words that begin alike, those from the whole corpus. A
linear scan finds every passage whose score no longer or shorter stretch can raise. Extreme-value
statistics say how likely a clean text of the same length holds such a passage by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+")
STEM_CHARS = 4
PRIOR = 2.0  # pseudo-documents of the Dirichlet prior
# Likelihood ratios needed to enter the lexicon; there are far fewer word beginnings to test than words.
WORD_EVIDENCE, STEM_EVIDENCE = 24.0, 14.0
LEXICON = 50_000
FIT_ROWS = 10_000
NEUTRAL = -0.25  # any other token


class Passage(NamedTuple):
    """Tokens start to end (exclusive) of a text and the sum of their scores."""

    start: int
    end: int
    score: float


def passages(at: np.ndarray, scores: np.ndarray, neutral: float = NEUTRAL) -> list[Passage]:
    """All maximal scoring segments of a text, in one pass over its positive tokens.

    ``at`` are the positions of tokens with positive ``scores``; every other token scores
    ``neutral``, below zero. Each candidate keeps the running total before and after it; a new
    one joins an earlier one that began lower and ended lower (Ruzzo and Tompa). Each also keeps
    the last one before it that began lower, so the search back skips those between.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for position, score in zip(at.tolist(), scores.tolist()):
        before = total + neutral * (position - last)
        total, last = before + score, position + 1
        start, low = position, before
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= total:
                found.append((start, last, low, total, j))
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
    return [Passage(a, b, high - low) for a, b, low, high, _ in found]


class Model(NamedTuple):
    """Scores of toxic words and word beginnings, and how segment scores become a probability."""

    words: dict[str, float]
    stems: dict[str, float]
    rate: float  # exponent of the chance that a clean text reaches a segment score
    slope: float
    offset: float

    def scan(self, text: str | None) -> tuple[int, list[Passage]]:
        """Number of tokens and the toxic passages of a text."""
        tokens = TOKEN.findall((text or "").lower())
        hits = [(i, s) for i, t in enumerate(tokens)
                if (s := self.words.get(t) or self.stems.get(t[:STEM_CHARS]))]
        at, scores = (np.array(x) for x in zip(*hits)) if hits else (np.zeros(0, int), np.zeros(0))
        return len(tokens), passages(at, scores)

    def surprise(self, n: int, found: list[Passage]) -> float:
        """How far the passages exceed what chance brings in ``n`` clean tokens, in natural logs."""
        return sum(max(0.0, self.rate * p.score - math.log1p(n)) for p in found)

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, self.slope * surprise + self.offset))))


def _evidence(toxic: Column, clean: Column, toxic_docs: int, clean_docs: int) -> Column:
    """Likelihood ratio of a token's document counts against equal rates in both classes."""
    share = toxic_docs / (toxic_docs + clean_docs)
    n = toxic + clean

    def part(k: Column, p: float) -> Column:
        return F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)

    return 2 * (part(toxic, share) + part(clean, 1 - share))


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
        label: str = "toxic", rows: int = FIT_ROWS) -> Model:
    """Learns from the texts of at most ``rows`` labelled documents, the first by a hash of their id.

    Equal texts count once. Documents without a text, and labels other than 0 and 1, are left
    out. Without an example of both classes the model finds nothing toxic.
    """
    chosen = labels.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(rows)
    sample = docs.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")).where("text is not null").join(
        F.broadcast(chosen), "id").groupBy(F.xxhash64("text")).agg(F.first("text").alias("text"), F.max("toxic").alias("toxic")).select(
        "text", "toxic").persist()
    docs = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic_docs, clean_docs = docs.get(1, 0), docs.get(0, 0)
    if not toxic_docs or not clean_docs:
        sample.unpersist()
        return Model({}, {}, 1.0, 1.0, -5.0)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    once = sample.select("toxic", words.alias("words"))
    stems = F.array_distinct(F.transform("words", lambda w: F.substring(w, 1, STEM_CHARS)))
    units = once.select("toxic", F.explode("words").alias("unit"), F.lit(False).alias("stem")).union(
        once.select("toxic", F.explode(stems), F.lit(True)))
    counts = units.where("unit != ''").groupBy("unit", "stem").agg(
        F.sum("toxic").alias("y1"), F.sum(1 - F.col("toxic")).alias("y0"))
    strong = counts.withColumn("evidence", _evidence(F.col("y1"), F.col("y0"), toxic_docs, clean_docs)).where(
        (F.col("y1") / toxic_docs > F.col("y0") / clean_docs) & (F.col("evidence") >= F.when(F.col("stem"), STEM_EVIDENCE).otherwise(WORD_EVIDENCE)))
    lexicon = strong.orderBy(F.desc("evidence"), "unit", "stem").limit(LEXICON).toPandas()

    whole = toxic_docs / (toxic_docs + clean_docs)

    def log_odds(y1: float, y0: float, prior: float) -> float:
        toxic_share = (y1 + PRIOR * prior) / (y1 + y0 + PRIOR)
        return math.log(toxic_share / (1 - toxic_share)) - math.log(whole / (1 - whole))

    by_stem = lexicon[lexicon["stem"]]
    stem_share = {u: (y1 + PRIOR * whole) / (y1 + y0 + PRIOR) for u, y1, y0 in zip(by_stem["unit"], by_stem["y1"], by_stem["y0"])}
    stem_scores = {u: s for u, y1, y0 in zip(by_stem["unit"], by_stem["y1"], by_stem["y0"]) if (s := log_odds(y1, y0, whole)) > 0}
    by_word = lexicon[~lexicon["stem"]]
    word_scores = {u: s for u, y1, y0 in zip(by_word["unit"], by_word["y1"], by_word["y0"])
                   if (s := log_odds(y1, y0, stem_share.get(u[:STEM_CHARS], whole))) > 0}

    # The rate solves sum(p * exp(rate * score)) = 1 over the tokens of clean texts.
    raw = Model(word_scores, stem_scores, 1.0, 1.0, 0.0)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scans = [raw.scan(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "n": [n for n, _ in scans],
                                "scores": [[p.score for p in found] for _, found in scans]})

    seen = sample.select("text", "toxic").mapInPandas(scan, "toxic int, n long, scores array<double>").toPandas()
    sample.unpersist()
    clean = seen[seen["toxic"] == 0]
    hits = np.concatenate([np.zeros(0), *clean["scores"]])
    tokens = int(clean["n"].sum()) + 1
    chance = (len(hits) + 0.5) / tokens
    typical = float(hits.mean()) if len(hits) else float(np.mean([*word_scores.values(), *stem_scores.values(), 1.0]))
    low, high = 0.0, 50.0
    for _ in range(60):
        rate = (low + high) / 2
        grown = chance * math.exp(min(700.0, rate * typical)) + (1 - chance) * math.exp(rate * NEUTRAL)
        low, high = (low, rate) if grown > 1 else (rate, high)
    model = raw._replace(rate=(low + high) / 2)
    surprise = np.array([model.surprise(n, [Passage(0, 0, s) for s in scores]) for n, scores in zip(seen["n"], seen["scores"])])
    slope, offset = _logistic(surprise, seen["toxic"].to_numpy(float))
    return model._replace(slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by Newton's method with a weak prior."""
    scale = max(float(x.std()), 1e-9)
    design = np.stack([x / scale, np.ones(len(x))], 1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 0.01 * beta
        beta += np.clip(np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient), -2, 2)
    return max(0.0, float(beta[0] / scale)), float(beta[1])


def score(spark: SparkSession, docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` plus a struct column ``toxicity``: score from 0 to 1, and the toxic passages.

    Passages are given by their first and last (exclusive) token. Null and empty texts have no
    passage and get the lowest score. Other columns pass through; a column ``toxicity`` is replaced.
    """
    shared = spark.sparkContext.broadcast(model)  # the lexicon holds at most 50,000 entries

    @F.pandas_udf("score double, passages array<struct<start: int, end: int, score: double>>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        scans = [known.scan(t) for t in texts]
        return pd.DataFrame({"score": [known.probability(known.surprise(*s)) for s in scans],
                             "passages": [[p._asdict() for p in found] for _, found in scans]})

    return docs.withColumn("toxicity", rate(F.col(text).cast("string")))
