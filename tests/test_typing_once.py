"""Delivered files are read and typed once."""

from __future__ import annotations

import datetime as dt

from loanlake.functions.rows import small_frame
from loanlake.plans.jobs import SNAPSHOTS_DAILY, DailyJobs
from loanlake.sources.feeds import DRIVERS
from loanlake.sources.warehouse import Warehouse


def test_snapshot_files_are_read_once(spark, scratch):
    # Made-up snapshots of two customers.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("2024-01-05", c, "3000", "70", "5.0", "GOLD", "d.csv", dt.datetime(2024, 1, 6), n) for n, c in enumerate(("C1", "C2"), 2)]
    schema = ", ".join(f"{c} string" for c in DRIVERS.cells) + ", file_name string, file_time timestamp, line_no int"
    lines = small_frame(spark, rows, schema)
    jobs = DailyJobs(spark, Warehouse(spark, scratch), {DRIVERS.name: lines.mapInArrow(counted, lines.schema)})
    jobs.setup()
    jobs.silver_drivers()
    assert read.value == 2
    assert jobs.wh.read(SNAPSHOTS_DAILY).count() == 2
