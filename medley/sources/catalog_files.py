"""Read and write catalog files with the song, album and singer ids to generate lists for."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, concat, lit, when

from medley.sources.files import Folder
from medley.sources.frames import small_frame

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse_catalog_ids(lines: DataFrame) -> DataFrame:
    """Parse (entity_class, line) into (entity_class, item_id), trimming ids and dropping blanks."""
    item_id = btrim("line", lit(" \t")).alias("item_id")
    return lines.select("entity_class", item_id).filter("item_id <> ''")


def write_catalog_folder(lines: DataFrame, path: str) -> str:
    """Write (entity_class, line) as UTF-8 text partitioned by class and return the version path."""
    line = col("line")
    # Readers strip a byte order mark at the start of a file; a leading space keeps it in the id.
    padded_line = when(
        line.startswith(_BYTE_ORDER_MARK), concat(lit(" "), line)
    ).otherwise(line)
    writer = lines.select("entity_class", padded_line.alias("value")).write.partitionBy(
        "entity_class"
    )
    with Folder(lines.sparkSession, path).new_version() as version_path:
        writer.text(version_path)
    return version_path


def read_catalog_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read catalog ids from the text files under ``root/entity_class=<class>/``."""
    lines = spark.read.schema("line string, entity_class string").text(root)
    if not lines.inputFiles():
        return small_frame(spark, [], "entity_class string, item_id string")
    return parse_catalog_ids(lines)


def read_catalog_files(
    spark: SparkSession, paths_by_class: Mapping[str, str]
) -> DataFrame:
    """Read catalog ids from text files, given one path per entity class."""
    dfs = [
        spark.read.text(path)
        .select(lit(entity_class), "value")
        .toDF("entity_class", "line")
        for entity_class, path in paths_by_class.items()
    ]
    return parse_catalog_ids(reduce(DataFrame.unionByName, dfs))
