"""Frames of few rows stay inside the query plan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loanlake.functions.rows import small_frame


def test_small_frames_need_no_job(spark):
    frame = small_frame(spark, [("a", None, [1, None]), ("b", dt.date(2024, 1, 2), [3])], "x string, d date, n array<int>")
    assert [tuple(r) for r in frame.collect()] == [("a", None, [1, None]), ("b", dt.date(2024, 1, 2), [3])]
    nothing = small_frame(spark, [], "id long, d date, n array<int>, t timestamp")
    left = spark.range(3).join(F.broadcast(nothing), "id", "left_anti")
    assert left.count() == 3 and "Join" not in left._jdf.queryExecution().optimizedPlan().toString()
