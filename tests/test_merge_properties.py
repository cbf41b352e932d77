"""Properties of the keyed merges on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import mismatches, spark_rows
from loanlake.operators.upsert import merge_by_key
from loanlake.plans.jobs import upsert_newest

SCHEMA = "customer_id string, v string, file_time long, InputFile string, line_no int"

ids = st.sampled_from(["C1", "C2", "C3", "c1", "C1 "])
values = st.one_of(st.none(), st.sampled_from(["a", "b", ""]))
versions = st.lists(st.tuples(ids, values, st.integers(0, 5), st.sampled_from(["f1", "f2"]), st.integers(2, 6)),
                    min_size=0, max_size=8, unique_by=lambda r: (r[2], r[3], r[4]))
SLOW = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _newest(rows):
    best = {}
    for r in rows:
        if r[0] not in best or (r[2], r[3], r[4]) > (best[r[0]][2], best[r[0]][3], best[r[0]][4]):
            best[r[0]] = r
    return list(best.values())


@SLOW
@given(versions, st.integers(0, 8))
def test_newest_wins_in_any_delivery_order(spark, rows, split):
    first, second = rows[:split], rows[split:]
    empty = spark.createDataFrame([], SCHEMA)
    a = spark.createDataFrame(_newest(first), SCHEMA)
    b = spark.createDataFrame(_newest(second), SCHEMA)
    one_way = upsert_newest(upsert_newest(empty, a), b)
    other_way = upsert_newest(upsert_newest(empty, b), a)
    expected = _newest(first + second)
    assert not mismatches(spark_rows(one_way), expected)
    assert not mismatches(spark_rows(other_way), expected)
    assert not mismatches(spark_rows(upsert_newest(one_way, b)), expected)


@SLOW
@given(versions, versions)
def test_merge_twice_equals_once(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, SCHEMA)
    source = spark.createDataFrame(_newest(source_rows), SCHEMA)
    once = merge_by_key(target, source, ["customer_id"])
    twice = merge_by_key(once, source, ["customer_id"])
    assert not mismatches(spark_rows(once), spark_rows(twice))
