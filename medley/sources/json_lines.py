"""Read and write lists as JSON Lines, one object per key, for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession

from medley.sources.files import Folder
from medley.sources.workspace import latest_version_path

LIST_SCHEMA = (
    "store_key string, members array<struct<candidate_id: string, score: double>>"
)


def write_lists(lists: DataFrame, path: str) -> None:
    """Write (store_key, members) as UTF-8 JSON Lines, superseding any previous export."""
    with Folder(lists.sparkSession, path).new_version() as version_path:
        lists.select("store_key", "members").write.json(version_path, encoding="UTF-8")


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export. A malformed line fails the read instead of being parsed as nulls."""
    return spark.read.schema(LIST_SCHEMA).json(
        latest_version_path(spark, path), mode="FAILFAST"
    )
