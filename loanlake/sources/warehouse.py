"""Parquet tables under one root folder, written so that a failed or repeated write is safe.

Four write patterns cover every table of the daily jobs:

* **Partition replace** (silver tables, features, daily partitions): the frame is written
  with dynamic partition overwrite, so exactly the partitions present in the frame are
  replaced and all others are untouched. A batch written under its own partition value can
  be rerun any number of times without duplicating rows.
* **Versioned replace** (streamed totals): each publish writes the whole table as a
  new ``version=N`` partition; readers take the highest version. The commit protocol makes
  the new partition visible only when it is complete, so readers never see a half-written
  table, and older versions remain readable for time travel.
* **Hash parts** (customer master, ``loanlake.sources.parts``): an upsert adds files for the parts it changes.
* **Append** (watermarks, audit and error logs): small control rows added per run.

Spark's file commit protocol provides the atomicity; no metadata store is needed. Paths can
be any Hadoop-compatible URI on shared storage.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.rows import small_frame

VERSION = "version"
_VERSION_DIR = re.compile(r"/version=(\d+)/")


class Warehouse:
    """Tables ``<root>/<name>`` of one deployment."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Whether the table's folder exists (created by ``create`` or a first write)."""
        try:
            self.spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS").load(self.path(name))
            return True
        except AnalysisException as e:
            if _is_missing_path(e):
                return False
            raise

    def create(self, name: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
        """Create an empty partitioned table folder; readers then see an empty table of ``schema``."""
        fields = list(schema.fields)
        if VERSION in partition_by and VERSION not in schema.fieldNames():
            fields.append(T.StructField(VERSION, T.IntegerType()))
        empty = small_frame(self.spark, [], T.StructType(fields))
        empty.write.mode("ignore").partitionBy(*partition_by).parquet(self.path(name))

    # ------------------------------------------------------------------ reading

    def read(self, name: str, schema: T.StructType | str | None = None) -> DataFrame:
        """The table's rows; an empty frame of ``schema`` when the table does not exist yet."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.path(name))
        except AnalysisException as e:
            if schema is None or not _is_missing_path(e):
                raise
            return small_frame(self.spark, [], schema)

    def versions(self, name: str) -> list[int]:
        """Published versions of a versioned table, oldest first (metadata listing only)."""
        try:
            # The given schema spares opening files to find one.
            files = self.spark.read.schema(f"{VERSION} int").parquet(self.path(name)).inputFiles()
        except AnalysisException as e:
            if _is_missing_path(e):
                return []
            raise
        return sorted({int(m.group(1)) for f in files for m in [_VERSION_DIR.search(f)] if m})

    def read_version(self, name: str, schema: T.StructType | str, version: int | None = None) -> DataFrame:
        """Rows of one version (default: the latest) of a versioned table; empty before the first."""
        versions = self.versions(name)
        if version is None:
            version = versions[-1] if versions else None
        if version is None or version not in versions:
            return small_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{VERSION}={version}")

    # ------------------------------------------------------------------ writing

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, by: Sequence[str], rebalance: bool = False) -> None:
        """Replace exactly the partitions present in ``df``; other partitions stay as they are.

        With ``rebalance`` the rows are first rebalanced by the partition columns (adaptive
        execution sizes the output tasks and splits a value holding many rows), so each
        partition gets a few well-sized files instead of one file per upstream task.
        """
        if rebalance:
            df = df.hint("rebalance", *by)
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by)
            .parquet(self.path(name))
        )

    def replace_values(self, name: str, df: DataFrame, by: str, values: Sequence, rebalance: bool = True) -> None:
        """Replace the partitions of ``by`` that ``values`` lists; those without rows in ``df`` are empty afterwards."""
        held = Observation()
        self.replace_partitions(name, df.observe(held, F.collect_set(by).alias("held")), [by], rebalance)
        rest = T.StructType([f for f in df.schema if f.name != by])
        for value in set(values) - set(observed(held, "held", [])):
            small_frame(self.spark, [], rest).write.mode("overwrite").parquet(f"{self.path(name)}/{by}={value}")

    def replace_table(self, name: str, df: DataFrame, by: Sequence[str]) -> None:
        """Replace the whole table: partitions that ``df`` does not hold are gone afterwards."""
        df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(
            self.path(name))

    def publish_version(self, name: str, df: DataFrame) -> int:
        """Write ``df`` as the table's next version and return its number.

        The version is written as a new partition with dynamic partition overwrite: Spark
        stages it in a hidden folder and moves the finished partition into place at job
        commit, so a failed write leaves the previous version current. An empty frame
        publishes nothing (the previous version stays current).
        """
        versions = self.versions(name)
        version = (versions[-1] + 1) if versions else 1
        self.replace_partitions(name, df.withColumn(VERSION, F.lit(version)), [VERSION])
        return version


def observed(obs: Observation, name: str = "rows", empty: object = 0):
    """A figure collected during a write; an input without rows leaves none, which reads as ``empty``."""
    try:
        return obs.get.get(name, empty)
    except Py4JJavaError as e:
        if "toPyRow" in str(e):
            return empty
        raise


def _is_missing_path(e: AnalysisException) -> bool:
    cond = getattr(e, "getCondition", None) or getattr(e, "getErrorClass", None)
    code = cond() if cond else None
    markers = ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")
    return code in markers or any(m in str(e) for m in markers)

