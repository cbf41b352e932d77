"""Spelling variants compared with a comparison of every pair of words."""

from __future__ import annotations

import random

import pytest

from loanlake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(words: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [v for v in words if one_apart(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v is not None and words[v] >= ratio * words[w] else None for w, v in best.items()}

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return {w: (form[w], root(w), words[w], len(near[w]), words.get(form[w])) for w in words}


@pytest.mark.parametrize("ratio,partitions", [(2, 1), (10, 8)])
def test_variants_match_a_comparison_of_all_pairs(spark, ratio, partitions):
    # Made-up words of few letters, so that many are close to each other, with runs of equal letters.
    pick = random.Random(ratio)
    words = {"".join(pick.choice("abé𝒳" if pick.random() < 0.2 else "ab") for _ in range(pick.randint(1, 7))): int(10 ** pick.uniform(0, 4)) for _ in range(250)}
    words |= {"a" * 3000: 7, "a" * 3001: 70, "zz": 5}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(partitions)
        got = {r["word"]: tuple(r)[1:] for r in spelling.group(spark, table, ratio).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == expected(words, ratio)


def test_words_of_texts(spark, docs):
    rows = spark.createDataFrame([(1, "Élan ÉLAN naïve_NAÏVE x1y", "w"), (2, None, "w"), (3, "", "w"), (3, "×élan", "w")], "doc_id long, text string, word string")
    assert sorted(r["word"] for r in spelling.runs(rows).collect()) == sorted(["Élan", "Élan", "naïve", "naÏve", "x", "y", "×élan"])
    assert sorted(r["word"] for r in spelling.runs(rows, least=5).collect()) == ["naÏve", "naïve", "×élan"]
    counted = spelling.count(spelling.runs(rows), least_length=4, least_n=2).collect()
    assert [tuple(r) for r in counted] == [("Élan", 2)]


def test_no_words(spark):
    assert spelling.group(spark, spark.createDataFrame([], "word string, n long")).count() == 0
