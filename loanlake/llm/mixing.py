"""Mixing documents to target domain weights by soft membership.

A classifier fitted to a labelled table gives every document a probability for each domain.
Rates then say how often each document is wanted, so that the expected tokens of every domain
match the targets. The rates solve a nonnegative least-squares problem: of all that meet the
targets they are the nearest to one. Each gradient step, scaled by the curvature between the
domains, moves every document's rate by a combination of its probabilities, and rates below zero
are projected to zero. The sum of the steps is one number for each domain, so rates are
recomputed in the scan and never stored or joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.quality import let
from loanlake.llm.tables import sample_texts, stored

FIT_ROWS = 2_000
WORD_BUCKETS = 4_096
CLOSE = 1e-3  # largest error of a domain's share, relative to its target


class Mixture(NamedTuple):
    """A domain classifier, each wanted domain's pull on the rates, and the largest rate.

    The classifier knows ``domains`` in this order: those with a pull come first.
    """

    domains: list[str]
    classifier: PipelineModel
    pulls: list[float]
    scale: float


def fit_classifier(labelled: DataFrame, domains: list[str], text: str, domain: str, rows: int = FIT_ROWS) -> tuple[PipelineModel, list[str]]:
    """A word-based classifier and the domains it knows: those of ``domains`` that the labelled table has texts of.

    It is fitted to about ``rows`` distinct texts, as many for each domain. Without any it only counts words.
    """
    usable = labelled.select(F.col(text).cast("string").alias("text"), F.col(domain).cast("string").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(domains))
    sample = stored(labelled.sparkSession, sample_texts(usable, rows // max(1, len(domains))), "domain-texts")
    present = {r["label"] for r in sample.select("label").distinct().collect()}
    known = [d for d in domains if d in present]
    stages = [RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}]+")]
    number = F.lit(0.0)
    if known:
        number = F.create_map(*(F.lit(x) for i, d in enumerate(known) for x in (d, float(i))))[F.col("label")]
        stages += [
            HashingTF(inputCol="_words", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True),
            LogisticRegression(featuresCol="_counts", labelCol="_label", probabilityCol="_shares", rawPredictionCol="_raw",
                               predictionCol="_best", regParam=0.01, maxIter=15)]
    return Pipeline(stages=stages).fit(sample.select(F.col("text").alias("_text"), number.alias("_label"))), known


def _classified(docs: DataFrame, classifier: PipelineModel, text: str) -> DataFrame:
    """``docs`` plus its number of words ``_n`` and its domain probabilities ``_p``."""
    ready = classifier.transform(docs.withColumn("_text", F.coalesce(F.col(text).cast("string"), F.lit(""))))
    shares = vector_to_array("_shares") if "_shares" in ready.columns else F.array().cast("array<double>")
    return ready.withColumn("_n", F.size(F.array_remove("_words", ""))).withColumn("_p", shares).drop(
        "_text", "_words", "_counts", "_raw", "_shares", "_best")


def _wanted(p: Column, k: int) -> Column:
    """The shares of the first ``k`` domains in a document, adding up to one; null if another domain has the largest share."""
    first = F.slice(p, 1, k)
    total = F.aggregate(first, F.lit(0.0), lambda a, b: a + b)
    return F.when(F.array_max(first) >= F.array_max(p), F.transform(first, lambda x: x / total))


def _rate(p: Column, pulls: list[float]) -> Column:
    """One plus the pulls of the domains by the document's probabilities, never below zero."""
    return F.greatest(F.lit(0.0), sum((p[k] * float(g) for k, g in enumerate(pulls)), F.lit(1.0)))


def fit_pulls(members: DataFrame, target: dict[str, float]) -> tuple[list[float], float]:
    """The pull of each domain, in the order of ``target``, and the largest rate that they give.

    ``members`` holds the words ``_n`` and domain probabilities ``_p`` of each document. Steps go on
    until every domain is close to its target. Targets that no rates can meet raise an error.
    """
    wanted = np.array(list(target.values()))
    k = len(wanted)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    at, step, length = np.zeros(k), np.zeros(k), 1.0
    cost, slope, nearest = np.inf, 0.0, (np.inf, wanted)
    while True:
        pulls = at + length * step
        p, n, r = F.col("_p"), F.col("_n"), F.col("_r")
        moved = F.when(r > 0, n).otherwise(0)
        found = members.select("_n", "_p", _rate(p, pulls.tolist()).alias("_r")).agg(
            F.sum(n), F.max(r), F.sum(n * r * r), F.max(sum((p[i] * float(g) for i, g in enumerate(pulls)), F.lit(0.0))),
            *(F.sum(n * r * p[i]) for i in range(k)), *(F.sum(moved * p[i] * p[j]) for i, j in pairs)).first()
        if not found[0]:
            return [0.0] * k, 1.0
        squares, shares = found[2] / found[0], np.array(found[4:4 + k]) / found[0]
        error = float(np.abs(shares / wanted - 1).max())
        if error < CLOSE:
            return pulls.tolist(), found[1]
        nearest = min(nearest, (error, shares), key=lambda x: x[0])
        # Any mix of the documents is pulled at most as much as the most pulled document.
        beyond = pulls @ wanted > found[3] + 1e-9 * np.abs(pulls).max()
        if beyond or length < 1e-9:
            gaps = ", ".join(f"{d} {s:.4f} instead of {t:.4f}" for d, s, t in zip(target, nearest[1], wanted))
            raise ValueError(f"the documents cannot be mixed to the target shares; nearest: {gaps}")
        reached = squares / 2 - pulls @ wanted
        if reached > cost - 1e-4 * length * slope:
            length /= 2
            continue
        curvature = np.zeros((k, k))
        for (i, j), x in zip(pairs, found[4 + k:]):
            curvature[i, j] = curvature[j, i] = x / found[0]
        at, cost, length = pulls, reached, 1.0
        step = np.linalg.solve(curvature + 1e-9 * np.eye(k), wanted - shares)
        slope = step @ (wanted - shares)


def fit(spark: SparkSession, docs: DataFrame, labelled: DataFrame, weights: dict[str, float], text: str = "text",
        domain: str = "lang") -> Mixture:
    """Fits rates under which ``docs`` has each domain's share of words as ``weights`` say.

    The error of a domain counts relative to its target. Rates are scaled so that the largest
    is one: no document is repeated, and as many as possible stay.

    Domains without a labelled text are left out, and the others share their weight. Documents of a domain with
    weight 0 are not wanted at all. Without any labelled text, as in an empty table, all documents stay.
    Weights that no choice of documents can meet raise a ``ValueError``.
    """
    classifier, domains = fit_classifier(labelled, sorted(weights, key=lambda d: (weights[d] <= 0, d)), text, domain)
    wanted = [d for d in domains if weights[d] > 0]
    if not wanted:
        return Mixture(domains, classifier, [], 1.0)
    target = {d: weights[d] / sum(weights[w] for w in wanted) for d in wanted}
    members = _classified(docs.select(text), classifier, text).select("_n", _wanted(F.col("_p"), len(wanted)).alias("_p"))
    return Mixture(domains, classifier, *fit_pulls(stored(spark, members, "domains").where("_n > 0 and _p is not null"), target))


def rates(docs: DataFrame, mixture: Mixture, id_column: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` plus a struct column ``mix``: words, domain probabilities, rate from 0 to 1, and whether it is taken.

    A document is taken if a hash of its id, even between 0 and 1, lies below its rate. Null and
    empty texts have no words and are always taken. A column ``mix`` is replaced.
    """
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)

    def decide(m: Column) -> Column:
        k = len(mixture.pulls)
        if k:
            rate = let(_wanted(m["p"], k), lambda p: F.when(p.isNull(), 0.0).otherwise(_rate(p, mixture.pulls) / mixture.scale))
        else:
            rate = F.lit(0.0 if mixture.domains else 1.0)
        rate = F.when(m["n"] == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), rate))
        return let(rate, lambda r: F.struct(
            m["n"].cast("long").alias("n_words"), m["p"].alias("shares"), r.alias("rate"), (draw < r).alias("taken")))

    # The classifier runs once for each text, however often its result is used.
    member = F.struct(F.col("_n").alias("n"), F.col("_p").alias("p"))
    return _classified(docs.drop("mix"), mixture.classifier, text).withColumn("mix", let(member, decide)).drop("_n", "_p")
