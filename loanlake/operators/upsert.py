"""Keyed merges: upsert and insert-if-absent, for one batch or for a whole sequence of files.

``merge_by_key`` merges one source batch into a target with SQL ``MERGE`` semantics on plain
Parquet data: a matched target row takes all of the source row's other columns (NULLs
included), unmatched source rows are inserted, nothing is deleted, and a NULL key part never
matches. Duplicate target keys are all updated and all kept.

For a sequence of file-by-file merges the final table does not depend on replaying the files
one at a time: ``merge_files_by_key`` and ``insert_files_if_absent`` compute it in one pass
with aggregates over (key, file position), so the work grows with the data and not with the
number of files, and no key is ever gathered into a single task beyond its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """Raised when a merge source holds one key on several different rows."""


def _all_keys(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_by_key(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``MERGE INTO target USING source ON keys WHEN MATCHED UPDATE * WHEN NOT MATCHED INSERT *``.

    ``source`` must hold each non-NULL key at most once (check with ``duplicate_keys``).
    Planned as one full outer join with a match marker, so both sides shuffle once on the key.
    """
    cols = target.columns
    t = target.select(*cols, F.lit(True).alias("_in_t"))
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    cond = [t[k] == s[f"_s_{k}"] for k in keys]
    j = t.join(s, cond, "full_outer")
    from_source = F.col("_in_s").isNotNull()
    return j.select(*[F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in cols])


def duplicate_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur on more than one row of ``source``."""
    return source.where(_all_keys(keys)).groupBy(*keys).count().where(F.col("count") > 1).drop("count")


def merge_files_by_key(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                       file_order: Sequence[str] = ("file_time", "file_name")) -> tuple[DataFrame, DataFrame]:
    """The table after merging every file of ``rows`` in file order, one merge per file.

    Within a file, rows equal in all typed columns count once. A file in which one non-NULL
    key occurs with different values fails as a whole and changes nothing; later files still
    merge. Returns ``(table, failed_files)``: for each non-NULL key the row of the last
    successful file holding it, plus every row with a NULL key part from successful files.
    """
    typed = list(keys) + list(value_cols)
    per_file = rows.select(*typed, *file_order).distinct()
    failed = (
        per_file.where(_all_keys(keys))
        .groupBy(*file_order, *keys)
        .count()
        .where(F.col("count") > 1)
        .select(*file_order)
        .distinct()
    )
    good = per_file.join(failed, list(file_order), "left_anti")
    keyed = good.where(_all_keys(keys))
    last = keyed.join(_file_per_key(keyed, keys, file_order, F.max), list(keys) + list(file_order)).select(*typed)
    unkeyed = good.where(~_all_keys(keys)).select(*typed)
    return last.unionByName(unkeyed), failed


def _file_per_key(keyed: DataFrame, keys: Sequence[str], file_order: Sequence[str], pick) -> DataFrame:
    """The first or last file position per key, as columns ready for an equi-join.

    A partial aggregate reduces each key map-side, and joining back on key plus file
    position spreads even a very frequent key over the files that hold it.
    """
    pos = keyed.groupBy(*keys).agg(pick(F.struct(*file_order)).alias("_pos"))
    return pos.select(*keys, *[F.col(f"_pos.{c}").alias(c) for c in file_order])


def insert_files_if_absent(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                           file_order: Sequence[str] = ("file_time", "file_name")) -> DataFrame:
    """The table after loading every file of ``rows`` in file order, adding only new keys.

    Within a file, rows equal in all typed columns count once. A non-NULL key is stored by
    the first file that holds it, once per distinct row of that file; stored rows never
    change. Rows with a NULL key part never match and are always added.
    """
    typed = list(keys) + list(value_cols)
    per_file = rows.select(*typed, *file_order).distinct()
    keyed = per_file.where(_all_keys(keys))
    firsts = keyed.join(_file_per_key(keyed, keys, file_order, F.min), list(keys) + list(file_order)).select(*typed)
    unkeyed = per_file.where(~_all_keys(keys)).select(*typed)
    return firsts.unionByName(unkeyed)
