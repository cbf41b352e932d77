"""URL filtering by pattern rules that are looked up through their rarest literal token.

A rule reads ``host/path``: it fits the host and its subdomains, and paths that start with
the given one. ``*`` stands for any text; a rule that begins with ``*`` may start anywhere.
Each rule is filed under the one of its tokens that occurs in the fewest URLs. The tokens of
a URL fetch the rules filed under them, and only those run as regular expressions. Tokens are
whole words and, for words that a rule gives only in part, runs of three letters or digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import broadcast_if_small, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words in host names and paths that mark pages unfit for a training corpus.
BLOCKED_PATTERNS = (
    "*-pills.", "*casino-", "*adult-", "*-bets.", "*spam-", "*ads-track.", "*/wp-login.php", "*/cart/",
)


def lower_ascii(c: Column) -> Column:
    return F.translate(c, UPPER, LOWER)


def host(url: Column) -> Column:
    """The host of ``url``, A-Z in lower case; empty for null or without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def words(c: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(lower_ascii(c), r"[^0-9a-z]+"), ""))


def parts(word_list: Column) -> Column:
    """The distinct runs of three characters in words, marked so that none equals a word."""
    return F.array_distinct(F.flatten(F.transform(F.filter(word_list, lambda w: F.length(w) >= 3), lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) - 2), lambda i: F.concat(F.lit("~"), F.substring(w, i, 3))))))


def compile_rules(rules: DataFrame) -> DataFrame:
    """Rules (pattern, verdict) with their regular expression, and the whole words and word parts they need.

    A word counts only where separators enclose it in the pattern: ``/en/1`` also fits
    ``/en/123``, so ``1`` need not be a word of the URL. Null and empty patterns are left out.
    """
    p = F.col("pattern")
    quoted = F.array_join(F.transform(
        F.split(p, r"\*"), lambda s: F.concat(F.lit(r"\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))), ".*")
    inner = F.regexp_extract_all(lower_ascii(p), F.lit(r"(?:^|(?<=[^0-9a-z*]))([0-9a-z]+)(?=[^0-9a-z*])"), 1)
    start = F.when(p.startswith("*"), F.lit("(?s)^")).otherwise(F.lit(r"(?s)^(?:[^/]*\.)?"))
    end = F.when(p.contains("/") | p.startswith("*"), F.lit("")).otherwise(F.lit("(?=/|$)"))
    return rules.where(F.length(p) > 0).select(
        p, "verdict", F.concat(start, quoted, end).alias("regex"), F.array_distinct(inner).alias("needs"),
        parts(words(p)).alias("need_parts")).distinct()


def file_rules(rules: DataFrame, urls: DataFrame) -> DataFrame:
    """Each compiled rule under its rarest token (column ``word``) among ``urls`` (column ``words``).

    Only rules that hold neither a whole word nor three letters in a row are filed under the empty
    word, which every URL looks up.
    """
    needed = rules.select("pattern", F.explode(F.concat("needs", "need_parts")).alias("word"))
    seen = urls.select(F.explode("words").alias("word")).join(needed.select("word").distinct(), "word", "left_semi") \
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarest = needed.join(seen, "word", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))["word"].alias("word"))
    return rules.join(rarest, "pattern", "left").withColumn("word", F.coalesce("word", F.lit("")))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``rule_verdict`` of the longest rule that fits.

    ``rules`` has columns pattern and verdict. Ties in length go to the pattern that sorts
    first, then to the smaller verdict. Without a fitting rule both are null, as for null
    URLs. Repeated pages keep their rows; columns of these names in ``pages`` are replaced.
    """
    pages = pages.drop("host", "path", "rule", "rule_verdict").withColumn("host", host(F.col(url))).withColumn(
        "path", path(F.col(url)))
    target = F.concat("host", "path")
    places = pages.select(target.alias("_place")).distinct().where("_place != ''") \
        .withColumn("words", words(F.col("_place"))).withColumn("words", F.concat("words", parts(F.col("words"))))
    # Stored first, the rules have a known size: a small set goes to the URLs, whose tokens then need no shuffle.
    spark = pages.sparkSession
    filed = broadcast_if_small(stored(spark, file_rules(compile_rules(rules), places), "url-rules"))
    best = (
        places.select("_place", F.explode(F.array_append("words", F.lit(""))).alias("word"))
        .join(filed, "word")
        .where(F.expr("_place rlike regex"))
        .groupBy("_place")
        .agg(F.min(F.struct((-F.length("pattern")).alias("n"), "pattern", "verdict")).alias("_best"))
    )
    return (
        pages.withColumn("_place", target).join(best, "_place", "left")
        .withColumn("rule", F.col("_best.pattern")).withColumn("rule_verdict", F.col("_best.verdict"))
        .drop("_place", "_best")
    )


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    return spark.createDataFrame(rules, "pattern string, verdict string")
