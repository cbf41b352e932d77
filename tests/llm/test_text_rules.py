"""Quality rules and URL rules against plain Python versions of their definitions."""

from __future__ import annotations

import re
from collections import Counter

from loanlake.llm import quality, urls


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_their_definition(docs):
    for row in quality.judge(docs.withColumnRenamed("part", "quality")).collect():
        q = row["quality"]
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == counts(row["text"])
        assert q.base_failed == (q.n_words < 50 or 100 * q.n_repeat_words > 50 * q.n_words)
        assert not (q.kept and q.base_failed)


def test_empty_table(docs):
    assert quality.judge(docs.limit(0)).count() == 0


def test_longest_rule_wins_and_prefixes_fit(spark):
    rules = urls.rule_table(spark, [
        ("org/", "allow"), ("example.org/en/1", "block"), ("*casino*", "block"), ("a.com", "allow"), ("", "block")])
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.org/en/123?x#y"), (2, "https://example.org/en/2"), (3, "https://example.org"), (4, None),
        (5, "no scheme"), (6, "http://my-casinos.net/"), (7, "http://a.com?q=/"), (8, "http://ba.com/"), (1, "http://WWW.Example.org/en/123?x#y"),
    ], "page_id long, url string")
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"]) for r in urls.judge(pages, rules).fillna("-").collect())
    assert got == [
        (1, "www.example.org", "/en/123", "example.org/en/1"), (1, "www.example.org", "/en/123", "example.org/en/1"),
        (2, "example.org", "/en/2", "org/"), (3, "example.org", "", "-"), (4, "", "", "-"), (5, "", "", "-"),
        (6, "my-casinos.net", "/", "*casino*"), (7, "a.com", "", "a.com"), (8, "ba.com", "/", "-")]


def test_words_at_an_open_end_are_not_needed(spark):
    rules = urls.compile_rules(urls.rule_table(spark, [("example.org/en/1", "block")])).collect()
    assert sorted(rules[0]["needs"]) == ["en", "example", "org"]


def test_index_finds_what_running_every_rule_finds(spark):
    # Made-up patterns, open at either end or in the middle, over made-up addresses.
    patterns = ["*casino-", "*spam-", "*bets*", "shop.com/en/1", "*a*", "org/*pills", "*-x.", "Ex.org/A", "*/wp-login.php"]
    parts = ["my-casino-1", "spamspam-x", "bestbets", "shop", "x", "Ex", "cart-x.y", "pills", "pill"]
    made = [f"http://{a}.{t}/{b}" for a in parts for t in ("com", "org") for b in ("en/12", "A/pills", "wp-login.php", "Casino-", "")]
    compiled = urls.compile_rules(urls.rule_table(spark, [(p, "block") for p in patterns]))
    got = {r["url"]: (r["host"] + r["path"], r["rule"]) for r in urls.judge(
        spark.createDataFrame([(u,) for u in made], "url string"), urls.rule_table(spark, [(p, "block") for p in patterns])).collect()}
    places = spark.createDataFrame([(u, place) for u, (place, _) in got.items()], "url string, place string")
    fits = places.crossJoin(compiled).selectExpr("url", "pattern", "place rlike regex as fits").where("fits").collect()
    for u in made:
        fitting = sorted((-len(r["pattern"]), r["pattern"]) for r in fits if r["url"] == u)
        assert got[u][1] == (fitting[0][1] if fitting else None)
    assert {rule for _, rule in got.values()} >= {"*casino-", "*spam-", "*bets*", "*a*", "*-x."}


def test_only_rules_without_a_token_run_everywhere(spark):
    rules = urls.compile_rules(urls.rule_table(spark, [(p, "block") for p in (*urls.BLOCKED_PATTERNS, "*a*")]))
    places = spark.createDataFrame([(["en"],)], "words array<string>")
    assert [r["pattern"] for r in urls.file_rules(rules, places).where("word = ''").collect()] == ["*a*"]
