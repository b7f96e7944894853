"""Create DataFrames from configuration rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose exact size the planner knows, so it is safe to broadcast.

    Rows are passed through Arrow and embedded in the plan, so reading them needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
