"""Read a Parquet table as a stream and process all available data."""

import math
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame

from medley.sources.files import Folder
from medley.sources.tables import Tables

BatchHandler = Callable[[DataFrame, int], None]

# Maximum bytes read per micro-batch: the session config key and its default.
BATCH_BYTES_SETTING = "spark.medley.batchBytes"
BATCH_BYTES = 2**34


def table_stream(
    tables: Tables, table_name: str, inbox_dir: str, num_batches: int
) -> DataFrame:
    """Stream a table's rows in micro-batches of bounded size, regardless of the backlog.

    A directory is streamed in place, and files added later are picked up by the next run. A single
    file cannot be streamed directly: whenever it has changed, its new rows are copied to
    ``inbox_dir`` and delivered in about ``num_batches`` micro-batches.
    """
    spark = tables.spark
    path = tables.path(table_name)
    df = tables[table_name]
    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(df.schema).option("maxFileAge", "36500d")
    if not (source := Folder(spark, path)).is_folder():
        inbox = Folder(spark, inbox_dir)
        _copy_to_inbox(
            df, source, inbox, max(num_batches, math.ceil(source.size() / max_bytes))
        )
        max_bytes = min(max_bytes, math.ceil(1.25 * inbox.size("ready") / num_batches))
        reader = reader.option("recursiveFileLookup", True)
        path = f"{inbox_dir}/ready"
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(path)


def drain(stream: DataFrame, handler: BatchHandler, checkpoint_dir: str) -> None:
    """Run ``handler`` on every micro-batch available since the last checkpoint, then stop."""
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def batch_label(batch_id: int) -> str:
    """Return the label that identifies a batch's commit in a versioned table."""
    return f"batch-{batch_id}"


def _copy_to_inbox(
    df: DataFrame, source: Folder, inbox: Folder, num_files: int
) -> None:
    marker = f"taken/{source.size()}-{source.modified_at().timestamp()}"
    if inbox.exists(marker):
        return
    rows_per_file = math.ceil(df.count() / num_files)
    if inbox.exists("ready"):
        reader = df.sparkSession.read.schema(df.schema).option(
            "recursiveFileLookup", True
        )
        df = df.exceptAll(reader.parquet(f"{inbox.path}/ready"))
    copy_id = uuid4().hex
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{inbox.path}/copying/{copy_id}"
    )
    inbox.promote(f"copying/{copy_id}", f"ready/{copy_id}")
    inbox.touch(marker)
