"""A table of the events a stream has ingested, used to deduplicate redelivered events."""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StringType, StructType

from medley.functions.times import DAY, period_index
from medley.sources.files import Folder

# Device clocks can report any date. Days wrap around at this period to bound the partition count.
RING_DAYS = 512

Day = date | int


def ring_day(timestamp_col: str) -> Column:
    return pmod(period_index(timestamp_col, DAY), lit(RING_DAYS)).alias("ring_day")


class EventLedger:
    """Deduplicated events stored under ``path/<day column>=<day>/attempt=<batch id>-<uuid>/``.

    A redelivered event is an exact duplicate, so it maps to the original's day partition however
    late it arrives. Each batch is therefore checked only against its own partitions, not the full
    history. A write attempt is visible to readers only once it has a marker in ``_finished``.
    """

    def __init__(self, spark: SparkSession, path: str, day_col: str = "event_day"):
        self.day = day_col
        self._folder = Folder(spark, path)

    def admit(self, events: DataFrame, batch_id: int) -> tuple[DataFrame, set[Day]]:
        """Append the events not seen in earlier batches and return them with the batch's days."""
        days = set(events.agg(collect_set(self.day)).first()[0])
        committed = self._finished_attempts(days)
        attempt = next(
            (name for name in committed if name.startswith(f"{batch_id}-")), None
        )
        if attempt is None:
            attempt = f"{batch_id}-{uuid4().hex}"
            existing = self._read(events, days, committed)
            self._append(
                events.distinct().join(existing, "event_id", "left_anti"), attempt
            )
        return self._read(events, days, [attempt]), days

    def read(
        self, template: DataFrame, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Read the events for ``days`` (all days by default) using the schema of ``template``."""
        return self._read(template, days, self._finished_attempts(days))

    def _append(self, events: DataFrame, attempt: str) -> None:
        writer = (
            events.withColumn("attempt", lit(attempt)).hint("rebalance", self.day).write
        )
        writer.mode("append").partitionBy(self.day, "attempt").parquet(
            self._folder.path
        )
        self._folder.touch(f"_finished/{attempt}")

    def _day_folders(self, days: Collection[Day] | None) -> list[str]:
        stored_days = self._folder.values_of(self.day)
        requested_days = set(map(str, days or ()))
        return [
            f"{self.day}={d}"
            for d in stored_days
            if days is None or d in requested_days
        ]

    def _finished_attempts(self, days: Collection[Day] | None) -> list[str]:
        partitions = self._day_folders(days)
        attempts = {
            name
            for day in partitions
            for name in self._folder.values_of("attempt", day)
        }
        return [
            name
            for name in sorted(attempts)
            if self._folder.exists(f"_finished/{name}")
        ]

    def _read(
        self, template: DataFrame, days: Collection[Day] | None, attempts: list[str]
    ) -> DataFrame:
        paths = [
            f"{self._folder.path}/{partition}" for partition in self._day_folders(days)
        ]
        if not paths:
            return template.limit(0)
        schema = StructType(list(template.schema)).add("attempt", StringType())
        reader = template.sparkSession.read.schema(schema).option(
            "basePath", self._folder.path
        )
        return (
            reader.parquet(*paths)
            .filter(col("attempt").isin(attempts))
            .select(*template.columns)
        )
