"""Toxicity, language and mixing: held-out accuracy and met targets on made-up texts."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import language, mixing, toxicity
from loanlake.llm.tables import sample_texts

# Invented vocabularies; the marked words stand for insults.
WORDS = {"aa": ["kando", "kamir", "kosta", "kelim", "kuron"], "bb": ["weblith", "wobrith", "wusleth", "waldoth", "wimroth"]}
MARKED = ["zzgrub", "zzgrob", "qqvex"]


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        lang = "aa" if i % 3 else "bb"
        words = [rng.choice(WORDS[lang]) + rng.choice("aeiou") for _ in range(rng.randint(20, 90))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[5:5] = [rng.choice(MARKED) for _ in range(3)]
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(1000, None, None, None), (1001, "", "aa", 0), (1002, "12 !?", "bb", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)


def test_maximal_segments_equal_their_definition():
    """The segments are those of the recursive definition: best segment, then both sides."""

    def best(scores, offset=0):
        top = max(((sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if top[0] <= 0:
            return []
        a = -top[2]
        b = a - top[1]
        return [*best(scores[:a], offset), (a + offset, b + offset), *best(scores[b:], offset + b)]

    rng = random.Random(2)
    for _ in range(150):
        scores = [rng.choice([-1.0, -1.0, 1.37, 2.61, 0.53]) for _ in range(12)]
        at = np.array([i for i, s in enumerate(scores) if s > 0], int)
        got = toxicity.passages(at, np.array([scores[i] for i in at]), -1.0)
        assert [(p.start, p.end) for p in got] == best(scores)


@pytest.mark.parametrize("first", [0.5, 1e6])
def test_many_segments_take_linear_time(first):
    n = 60_000
    began = time.process_time()
    assert len(toxicity.passages(np.arange(n) * 10, np.array([first] + [0.5] * (n - 1)))) == n
    assert time.process_time() - began < 5


def test_held_out_toxic_texts_are_found(spark, texts):
    model = toxicity.fit(spark, texts.drop("toxic"), texts.where("doc_id % 4 != 1").select("doc_id", "toxic"))
    scored = toxicity.score(spark, texts, model).select("doc_id", "toxic", "toxicity").collect()
    assert all((r["toxicity"]["score"] >= 0.5) == bool(r["toxic"]) for r in scored)
    found = next(r["toxicity"]["passages"] for r in scored if r["doc_id"] == 5)
    assert (found[0]["start"], found[0]["end"]) == (5, 8)


def test_without_both_classes_nothing_is_toxic(spark, texts):
    model = toxicity.fit(spark, texts, texts.where("toxic = 0").select("doc_id", "toxic"))
    assert toxicity.score(spark, texts, model).where("toxicity.score >= 0.5").count() == 0


def test_held_out_languages_and_texts_without_letters(spark, texts):
    model = language.fit(spark, texts.where("doc_id % 4 != 1"))
    got = language.identify(spark, texts, model).join(texts.select("doc_id", "lang"), "doc_id").collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 1000 else "und") for r in got)


def test_foreign_passages_keep_their_language(spark, texts):
    model = language.fit(spark, texts)
    mixed = spark.createDataFrame([(1, " ".join(["kandoa"] * 30 + ["weblithe"] * 10))], "doc_id long, text string")
    row = language.identify(spark, mixed, model).first()
    assert row["lang_pred"] == "aa" and row["shares"] == pytest.approx([180 / 260, 80 / 260], abs=0.05)


def test_rates_meet_the_targets(spark, texts):
    mixture = mixing.fit(spark, texts, texts, {"aa": 0.5, "bb": 0.5})
    m = mixing.rates(texts, mixture)
    expected = m.agg(*(F.sum(F.col("mix.n_words") * F.col("mix.rate") * F.col("mix.shares")[k]) for k in range(2))).first()
    assert expected[0] == pytest.approx(expected[1], rel=0.01)
    assert m.where("mix.rate < 0 or mix.rate > 1").count() == 0 and m.count() == texts.count()


@pytest.mark.parametrize("docs", [[985, 6, 6, 3], [95, 2, 2, 1], [1, 1, 1, 997]])
def test_rare_domains_reach_their_targets(spark, docs):
    # Made-up documents that belong to one domain for 97 % and to each other one for 1 %.
    rows = [(100, [0.97 if j == k else 0.01 for j in range(4)]) for k, n in enumerate(docs) for _ in range(n)]
    members = spark.createDataFrame(rows, "_n long, _p array<double>")
    target = {"en": 0.6, "fr": 0.15, "de": 0.15, "es": 0.1}
    pulls, scale = mixing.fit_pulls(members, target)
    rated = members.withColumn("r", mixing._rate(F.col("_p"), pulls))
    sums = rated.agg(F.max("r"), *(F.sum(F.col("r") * F.col("_p")[k]) for k in range(4))).first()
    assert sums[0] == pytest.approx(scale)
    assert [s / sum(sums[1:]) for s in sums[1:]] == pytest.approx(list(target.values()), rel=2e-3)


def test_rates_may_fall_to_zero_and_unreachable_targets_are_an_error(spark):
    # Made-up probabilities of two domains.
    members = spark.createDataFrame([(10, [0.9, 0.1]), (10, [0.5, 0.5]), (10, [0.2, 0.8])], "_n long, _p array<double>")
    pulls, _ = mixing.fit_pulls(members, {"a": 0.88, "b": 0.12})
    assert members.where(mixing._rate(F.col("_p"), pulls) == 0).count() == 1
    with pytest.raises(ValueError, match="instead of 0.9500"):
        mixing.fit_pulls(members, {"a": 0.95, "b": 0.05})


def test_missing_and_unwanted_domains(spark, texts):
    empty = texts.limit(0)
    assert mixing.rates(empty, mixing.fit(spark, empty, empty, {"aa": 0.5, "bb": 0.5})).count() == 0
    assert mixing.rates(texts, mixing.fit(spark, empty, empty, {"aa": 0.5, "bb": 0.5})).where("mix.taken").count() == texts.count()
    # Nothing is labelled cc, so aa and bb share its weight.
    even = mixing.rates(texts, mixing.fit(spark, texts, texts, {"aa": 0.4, "bb": 0.4, "cc": 0.2}))
    words = even.agg(*(F.sum(F.col("mix.n_words") * F.col("mix.rate") * F.col("mix.shares")[k]) for k in range(2))).first()
    assert words[0] == pytest.approx(words[1], rel=0.01)
    for weights, kept in (({"aa": 1.0, "bb": 0.0}, {"aa"}), ({"bb": 2.0}, {"aa", "bb"}), ({"aa": 0.0}, set())):
        taken = mixing.rates(texts, mixing.fit(spark, texts, texts, weights)).where("mix.taken and mix.n_words > 0")
        assert {r["lang"] for r in taken.select("lang").distinct().collect()} == kept


def test_copied_and_long_texts_are_learned(spark, texts):
    # Made-up words: all rows of cc are copies of one text, the only text of dd is a long one.
    copied, long = " ".join(["mupfel", "mapfol", "mopful"] * 9), " ".join(["thyrrx", "thorrx"] * 2000)
    rows = [(i, copied, "cc") for i in range(3000)] + [(5000, long, "dd")]
    docs = texts.select("doc_id", "text", "lang").union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    model = language.fit(spark, docs, docs_each=20)
    assert model.languages == ["aa", "bb", "cc", "dd"]
    got = language.identify(spark, docs.where("doc_id in (2999, 5000) and lang > 'bb'"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {2999: "cc", 5000: "dd"}
    sample = sample_texts(docs.where("text is not null").withColumnRenamed("lang", "label"), 20, 20_000)
    assert sample.where("label = 'cc'").count() == 1 and sample.where("label = 'aa'").count() < 60
    mixing.fit_classifier(docs, ["aa", "cc"], "text", "lang", rows=40)
