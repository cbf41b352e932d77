"""The past of a table by customer and date, reduced to what a point-in-time lookup needs.

A lookup from some date on needs every later row, but of all earlier ones only each customer's last. These
are stored as a base for the first day of a month, so a lookup reads one row for each customer and the
dates it covers, however many years the table holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.rows import small_frame
from loanlake.operators.latest import latest_by_key
from loanlake.sources.warehouse import Warehouse

BEFORE = "before"
NEWEST = ("date", "file_time", "InputFile", "line_no")


class BoundedHistory:
    """Bases of table ``name``, which holds one row per customer_id and date and is partitioned by date.

    A base counts once its day is recorded, after its rows are written. A build that fails before that is made
    up for by the next lookup. The table has one writer.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: T.StructType):
        self.wh, self.name, self.schema = warehouse, name, schema
        self._bases, self._log = f"{name}_bases", f"_control/{name}_bases"

    def cuts(self) -> list[date]:
        """Days that have a base, at most one a month."""
        return sorted(r[BEFORE] for r in self.wh.read(self._log, f"{BEFORE} date").distinct().collect())

    def _base(self, cuts: list[date]) -> DataFrame:
        rows = self.wh.read(self._bases, T.StructType([*self.schema.fields, T.StructField(BEFORE, T.DateType())]))
        return rows.where(F.col(BEFORE).isin(cuts))

    def _store(self, rows: DataFrame) -> None:
        """Reduces ``rows`` to the last one of each customer and base, and stores these bases."""
        self.wh.replace_partitions(self._bases, latest_by_key(rows, [BEFORE, "customer_id"], NEWEST), [BEFORE], rebalance=True)

    def read(self, first: date, last: date) -> DataFrame:
        """Rows that answer every lookup from ``first`` to ``last``: all of these dates, and each customer's last row before.

        The base of the month of ``first`` is built from the one before it when it is missing.
        """
        table = self.wh.read(self.name, self.schema)
        cut, known = first.replace(day=1), self.cuts()
        if cut not in known:
            start = max((c for c in known if c < cut), default=None)
            past = table.where(F.col("date") < F.lit(cut))
            if start is not None:
                past = past.where(F.col("date") >= F.lit(start)).unionByName(self._base([start]).drop(BEFORE))
            elif past.isEmpty():
                return table.where(F.col("date") <= F.lit(last))
            self._store(past.withColumn(BEFORE, F.lit(cut)))
            self.wh.append(self._log, small_frame(self.wh.spark, [(cut,)], f"{BEFORE} date").coalesce(1))
        recent = table.where((F.col("date") >= F.lit(cut)) & (F.col("date") <= F.lit(last)))
        return recent.unionByName(self._base([cut]).drop(BEFORE))

    def refresh(self, dates: list[date]) -> None:
        """Takes rows of the given dates, which were just written, into every base of a later day."""
        later = [c for c in self.cuts() if c > min(dates)] if dates else []
        if later:
            changed = self.wh.read(self.name, self.schema).where(F.col("date").isin([d for d in dates if d < later[-1]]))
            served = F.filter(F.array(*(F.lit(c) for c in later)), lambda c: c > F.col("date"))
            self._store(changed.withColumn(BEFORE, F.explode(served)).unionByName(self._base(later)))
