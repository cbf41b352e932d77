"""Keyed tables in hash parts, where an upsert rewrites only the parts that its keys fall in.

New files never replace old ones. A publish writes its parts in a folder of its own and then stores one
small row that says which publish holds each part. Only that row makes it visible: a failed
write leaves the table as it was, readers never see half of one, and untouched parts keep their files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.rows import small_frame
from loanlake.sources.warehouse import VERSION, Warehouse, observed

PART = "part"
MAP_SCHEMA = "version int, parts array<int>"


class PartedTable:
    """Table ``name`` of a warehouse with one row per ``key``.

    ``parts`` counts for the first publish only; later ones keep the number that the table has. Choose it so that a
    part fills a file or two. The table has one writer.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType, key: str, parts: int = 16):
        self.wh, self.name, self.schema, self.key = warehouse, name, schema, key
        self._new_parts = parts

    def _map(self) -> tuple[int, list[int | None]]:
        """The last publish, and for each part the publish that holds it (None: the part is empty)."""
        row = self.wh.read(f"_control/{self.name}_parts", MAP_SCHEMA).orderBy(F.desc("version")).first()
        return (row["version"], row["parts"]) if row else (0, [None] * self._new_parts)

    def _part(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def _read(self, held: dict[int, int | None]) -> DataFrame:
        paths = [f"{self.wh.path(self.name)}/{VERSION}={v}/{PART}={p}" for p, v in held.items() if v is not None]
        if not paths:
            return small_frame(self.wh.spark, [], self.schema)
        return self.wh.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows as last published."""
        return self._read(dict(enumerate(self._map()[1])))

    def _publish(self, last: int, parts: list[int | None], rows: DataFrame, touched: list[int]) -> None:
        held = Observation()
        rows = rows.withColumn(PART, self._part(len(parts))).observe(held, F.collect_set(PART).alias("held"))
        self.wh.replace_partitions(self.name, rows.withColumn(VERSION, F.lit(last + 1)).hint("rebalance", PART), [VERSION, PART])
        filled = set(observed(held, "held", []))
        now = [(last + 1 if p in filled else None) if p in touched else v for p, v in enumerate(parts)]
        self.wh.append(f"_control/{self.name}_parts", small_frame(self.wh.spark, [(last + 1, now)], MAP_SCHEMA).coalesce(1))

    def replace(self, rows: DataFrame) -> None:
        """Publishes ``rows`` as the whole table."""
        last, parts = self._map()
        self._publish(last, parts, rows, list(range(len(parts))))

    def upsert(self, rows: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
        """Merges ``rows`` into the parts of their keys; ``merge`` gets the stored rows of these parts and ``rows``.

        Returns whether there were any rows. Nothing is published without.
        """
        last, parts = self._map()
        touched = [r[0] for r in rows.select(self._part(len(parts))).distinct().collect()]
        if touched:
            self._publish(last, parts, merge(self._read({p: parts[p] for p in touched}), rows), touched)
        return bool(touched)
