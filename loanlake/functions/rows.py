"""Small frames of values that the caller already holds, such as control rows."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """``rows`` as a frame that is part of the query plan.

    Rows given to ``createDataFrame`` as a list pass through Python workers, which takes longer than writing them. Spark
    also sees here that a frame without rows is empty, and leaves out joins with it.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [pa.array([row[i] for row in rows]) for i in range(len(schema))]
    return spark.createDataFrame(pa.Table.from_arrays(columns, names=schema.names), schema)
