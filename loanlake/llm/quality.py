"""Document quality rules: a threshold table compiled into one projection.

Every measure is a built-in column expression over the text of a single row, so the verdict
needs no shuffle and no user function, whatever the size of the corpus.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as on was by are be this from at or "
    "le la les de des et un une en que est pour dans sur au du il ne pas "
    "der die das und den von zu mit sich ist auf für nicht ein eine dem im "
    "el los las del y por con una su para es se no lo como"
).split()


class Rule(NamedTuple):
    """Keep a document while ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.25),
    Rule("stop_words", "stop_word_share", 0.01, None),
    Rule("repeated_lines", "repeated_line_share", None, 0.5),
)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur at least twice in ``words``.

    Windows are compared by a 64-bit hash. Sorting (hash, position) brings equal windows
    together; each repeated position then covers the words up to the next repeated position,
    three at most.
    """

    def covered(positions: Column) -> Column:
        n = F.size(positions)
        return F.aggregate(
            F.sequence(F.lit(1), n),
            F.lit(0).cast("long"),
            lambda total, i: total + F.when(i == n, F.lit(3)).otherwise(
                F.least(F.lit(3), F.get(positions, i) - F.get(positions, i - 1))),
        )

    def repeated(windows: Column) -> Column:
        last = F.size(windows) - 1
        twice = F.filter(
            windows,
            lambda w, i: ((i > 0) & (F.get(windows, i - 1)["h"] == w["h"]))
            | ((i < last) & (F.get(windows, i + 1)["h"] == w["h"])),
        )
        return let(F.array_sort(F.transform(twice, lambda w: w["i"])),
                   lambda p: F.when(F.size(p) == 0, F.lit(0).cast("long")).otherwise(covered(p)))

    def count(hashes: Column) -> Column:
        pairs = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(pairs), repeated))

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(hashes, count))


def measures(text: Column) -> Column:
    """The counts of one text as a struct; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

    def counts(t: Column) -> Column:
        def of_words(words: Column) -> Column:
            lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                let(lines, lambda x: F.struct(
                    F.size(x).cast("long").alias("n"),
                    (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
                repeated_window_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: w.isin(stop_words))).cast("long").alias("n_stop_words"),
            )

        return let(F.array_remove(F.split(t, WHITE_SPACE), ""), of_words)

    return let(text, counts)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
          max_repeated_percent: int = 50, text: str = "text") -> DataFrame:
    """``docs`` plus one struct column ``quality`` with the counts, the failed rules and the verdict.

    A document fails the base rules when it has fewer than ``min_words`` words or when more
    than ``max_repeated_percent`` of its words lie in repeated 3-word windows. Null and empty
    texts have no words and fail. All other columns pass through unchanged, except that an
    existing column ``quality`` is replaced. Repeated rows are judged alike.
    """

    def share(part: Column, whole: Column) -> Column:
        return part / F.greatest(whole, F.lit(1))

    def verdict(m: Column) -> Column:
        ratios = {
            "mean_word_chars": share(m["word_chars"], m["n_words"]),
            "symbols_per_word": share(m["n_symbols"], m["n_words"]),
            "stop_word_share": share(m["n_stop_words"], m["n_words"]),
            "repeated_line_share": share(m["lines"]["repeated"], m["lines"]["n"]),
        }
        broken = []
        for rule in rules:
            out = F.lit(False)
            if rule.low is not None:
                out = out | (ratios[rule.measure] < rule.low)
            if rule.high is not None:
                out = out | (ratios[rule.measure] > rule.high)
            broken.append(F.when(out, F.lit(rule.name)))
        base_failed = (m["n_words"] < min_words) | (
            m["n_repeat_words"] * 100 > m["n_words"] * max_repeated_percent)
        return let(F.array_compact(F.array(*broken)), lambda failed: F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["lines"]["repeated"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
            m["n_stop_words"].alias("n_stop_words"), failed.alias("failed_rules"),
            base_failed.alias("base_failed"), (~base_failed & (F.size(failed) == 0)).alias("kept")))

    return docs.withColumn("quality", let(measures(F.col(text)), verdict))
