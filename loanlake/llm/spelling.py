"""Spelling variants: words that differ by one letter, found through the nodes of two tries.

All beginnings of the words form a trie, and so do all endings. A word with one letter left out is
a pair of numbers: the node of what stands before the gap and the node of what follows. Two words
with the same pair differ in that letter alone. A whole word, cut between two letters, is such a
pair as well; where it meets a word with a gap, one has a letter more than the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import cut, stored

LETTERS = "A-Za-zÀ-ÿ"
# What an entry of the pair dictionary is: a gap followed by the letter it left out, any other gap, or a whole word.
REPEATED_GAP, GAP, WHOLE = 0, 1, 2


def runs(docs: DataFrame, least: int = 1, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with ``word``: a row for each run of ``least`` letters or more, A to Z in lower case.

    Letters are those of ``LETTERS``; others keep their case. Null texts have no words.
    """
    found = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rows = docs.select(*(c for c in docs.columns if c not in (text, "word")), F.explode(found).alias("word"))
    plain = F.octet_length("word") == F.length("word")
    return rows.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", capitals, capitals.lower())))


def count(words: DataFrame, least_length: int = 7, least_n: int = 2) -> DataFrame:
    """The distinct values of ``word`` with their number ``n``, without short and rare ones."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n)


def common(a: str, b: str) -> int:
    """How many letters two words share at the beginning."""
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def number_nodes(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``words`` (one column, distinct values) plus ``nodes``: the trie nodes of its beginnings, from the empty one on.

    Nodes are numbered in the order of the words, so the last node of a word tells its place among
    them. Each task numbers the new nodes of its sorted range of words. The first word of a range may share
    its first nodes with the range before; these are settled from one row for each task.
    """
    column = words.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, path, n = TaskContext.get().partitionId(), "", [0], 0
        for batch in batches:
            paths = []
            for word in batch.column(0).to_pylist():
                known = common(last, word)
                path = path[:known + 1] + list(range(n + 1, n + 1 + len(word) - known))
                n, last = n + len(word) - known, word
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(paths), part)), pa.array(paths, pa.list_(pa.int64()))], [column, "part", "nodes"])

    ordered = words.repartitionByRange(column).sortWithinPartitions(column)
    table = stored(spark, ordered.mapInArrow(run, f"{column} string, part long, nodes array<long>"), "trie-nodes")
    ends = table.groupBy("part").agg(F.min(column).alias("first"), F.max(F.struct(column, "nodes")).alias("last")).orderBy("part").collect()
    settled, last, path, n = [], "", [0], 0
    for part, first, (word, nodes) in ends:
        shared = path[:common(last, first) + 1]
        shift = n + 1 - len(shared)
        settled.append((part, shared, shift))
        last, path, n = word, [shared[k] if k < len(shared) else k + shift for k in nodes], nodes[-1] + shift
    offsets = spark.createDataFrame(settled, "part long, shared array<long>, shift long")
    return table.join(F.broadcast(offsets), "part").select(column, F.transform("nodes", lambda k: F.when(
        k < F.size("shared"), F.get("shared", k.cast("int"))).otherwise(k + F.col("shift"))).alias("nodes"))


def neighbours(spark: SparkSession, words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; distinct) its number ``id`` and what lies one letter away.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter, and ``nearest``
    is the most frequent of them: a struct of its n and its negative id; ties go to the first in
    code-point order. Words without neighbours have 0 and null.

    Every pair of words meets at one entry of the pair dictionary only: a letter that stands several
    times in a row counts as left out at its last place. The words at an entry differ in a single
    letter, so an entry holds no more of them than there are letters.
    """
    words = cut(spark, words)
    starts = number_nodes(spark, words.select("word"))
    endings = number_nodes(spark, words.select(F.reverse("word").alias("back"))).select(F.reverse("back").alias("word"), F.col("nodes").alias("ends"))
    known = cut(spark, words.join(starts, "word").join(endings, "word").withColumn("id", F.element_at("nodes", -1)))
    letters, length = F.split("word", ""), F.length("word")

    def entry(at, skipped: int, kind) -> F.Column:
        return F.struct(F.get("nodes", at).alias("before"), F.get("ends", length - at - skipped).alias("after"), kind.alias("kind"))

    gaps = F.transform(F.sequence(F.lit(0), length - 1), lambda i: entry(i, 1, F.when(
        F.get(letters, i).eqNullSafe(F.get(letters, i + 1)), REPEATED_GAP).otherwise(GAP)))
    wholes = F.transform(F.sequence(F.lit(0), length), lambda i: entry(i, 0, F.lit(WHOLE)))
    entries = known.where(length > 0).select("id", "n", F.explode(F.concat(gaps, wholes)).alias("e")).select("e.*", F.struct("n", (-F.col("id")).alias("order"), "e.kind").alias("member"))
    met = entries.groupBy("before", "after").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)

    def others(m) -> F.Column:
        def near(o):
            both_gaps = (m["kind"] != WHOLE) & (o["kind"] != WHOLE) & (m["order"] != o["order"])
            return both_gaps | (m["kind"] + o["kind"] == GAP + WHOLE)
        return F.transform(F.filter("members", near), lambda o: F.struct(o["n"].alias("n"), o["order"].alias("order")))

    found = met.select(F.explode(F.transform("members", lambda m: F.struct((-m["order"]).alias("id"), others(m).alias("near")))).alias("m")).select(
        "m.id", F.size("m.near").alias("n"), F.array_max("m.near").alias("nearest")).where("n > 0")
    near = found.groupBy("id").agg(F.sum("n").alias("n_near"), F.max("nearest").alias("nearest"))
    return known.select("id", "word", "n").join(near, "id", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long")))


def group(spark: SparkSession, words: DataFrame, ratio: int = 10) -> DataFrame:
    """Takes rare words as variants of a frequent one: ``words`` (word, n; distinct) plus form, root, n_near and form_n.

    ``form`` is the most frequent word one letter away, if it occurs at least ``ratio`` (over 1) times as
    often; else null. ``root`` is where forms lead to in the end, the word itself if it has none. ``n_near``
    counts all words one letter away and ``form_n`` is the n of the form. An empty table gives no rows.
    """
    found = neighbours(spark, words)
    is_form = F.col("nearest.n") >= F.col("n") * ratio
    linked = cut(spark, found.select("id", "word", "n", "n_near", F.when(is_form, -F.col("nearest.order")).alias("form_id"),
                                     F.when(is_form, F.col("nearest.n")).alias("form_n")))
    # Every step multiplies n by the ratio, so paths are short; each round doubles the distance covered.
    roots = linked.where("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        moved = cut(spark, roots.join(further, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("id", "root_id")
        if moved.where("moved").isEmpty():
            break
    names = linked.select("id", "word")
    return (linked.join(roots, "id", "left")
            .join(names.toDF("form_id", "form"), "form_id", "left").join(names.toDF("root_id", "root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
