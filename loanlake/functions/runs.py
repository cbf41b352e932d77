"""Column expressions over the scheduler's run records.

A task run carries a JSON context whose ``tags`` hold the job id, job run id, task run id and
start and end times in epoch milliseconds (all as text), and a map of write metrics such as
``numOutputRows``. The run log keeps these as typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlake.functions.cells import INT_PATTERN


def context_tag(context: Column | str, key: str) -> Column:
    """Text of ``tags.<key>`` in a run context, NULL when absent."""
    ctx = F.col(context) if isinstance(context, str) else context
    return F.get_json_object(ctx, f"$.tags.{key}")


def integer_text_as_long(text: Column) -> Column:
    """64-bit integer of a text, NULL unless it is a signed run of digits that fits."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("long"))


def epoch_millis_text(text: Column) -> Column:
    """Timestamp of epoch milliseconds given as text, NULL when absent or not an integer."""
    return F.timestamp_millis(integer_text_as_long(text))


def metric_count(metrics: Column | str, key: str = "numOutputRows") -> Column:
    """A write metric as a 64-bit integer, 0 when the key is absent or not an integer."""
    m = F.col(metrics) if isinstance(metrics, str) else metrics
    return F.coalesce(integer_text_as_long(F.try_element_at(m, F.lit(key))), F.lit(0).cast("long"))
