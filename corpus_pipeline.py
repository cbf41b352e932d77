"""From raw documents to packed training sequences.

Each stage reads what the one before it kept and passes documents on with their columns. The
last stage returns the packed pieces. ``run`` writes every stage to shared storage and reads it back.
Ids may be null or repeated, so the first stage gives every row a key that is stored with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import mixing, packing, quality, queries, simhash, toxicity
from loanlake.llm.tables import stored


ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` plus a number for each row, which holds once the result is stored."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


def keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with the row keys of an earlier stage, or else with new stored ones."""
    return docs if ROW_KEY in docs.columns else stored(spark, with_row_key(docs), "row-keys")


def where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], column: str, condition: str) -> DataFrame:
    """Rows of ``docs`` whose verdict, which ``judge`` writes to ``column``, meets the condition.

    A column of that name in ``docs`` stays as it is.
    """
    held = f"_own_{column}"
    kept = judge(docs.withColumnRenamed(column, held)).where(condition).drop(column)
    return kept.withColumnRenamed(held, column).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not find toxic."""
    model = toxicity.fit(spark, docs, queries.table(spark, sf_dir, "labels"))
    return with_row_key(where(docs, lambda d: toxicity.score(spark, d, model), "toxicity", "toxicity.score < 0.5"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return where(docs, quality.judge, "quality", "quality.kept")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, null ids last."""
    docs = keyed(spark, docs)
    groups = simhash.near_duplicates(spark, docs, shingle=3, most=3, id_column=ROW_KEY)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW_KEY)
    first = groups.join(docs.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(first.select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi").select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents thinned so that each language has its target share of words."""
    docs = keyed(spark, docs)
    mixture = mixing.fit(spark, docs, docs, queries.LANGUAGE_WEIGHTS)
    return where(docs, lambda d: mixing.rates(d, mixture, id_column=ROW_KEY), "mix", "mix.taken")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences."""
    return packing.pack(spark, docs, queries.tokenizer("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("language mix", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
