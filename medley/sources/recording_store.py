"""A fake serving store that records the commands it receives, for dry runs and audits."""

import json
from collections import Counter
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis

from medley.shipping import pickle_module_by_value
from medley.sources.files import Folder
from medley.sources.store import ConnectionFactory

pickle_module_by_value(__name__)

_RECORD_SCHEMA = (
    "store_key string, step int, command string, candidate_id string, score double,"
    " expires_at bigint"
)


class RecordingClient:
    """A client that acts as its own pipeline. Each ``execute`` writes one file to a shared folder.

    The file is written under a hidden name and renamed when complete, so each batch is atomic.
    """

    def __init__(self, folder_uri: str):
        self._files, self._folder = FileSystem.from_uri(folder_uri)
        self._lines: list[str] = []
        self._steps: Counter[str] = Counter()

    def pipeline(self, transaction: bool = True) -> "RecordingClient":
        self.close()
        return self

    def delete(self, key: str) -> None:
        self._record(key, "delete")

    def zadd(self, key: str, mapping: Mapping[str, float]) -> None:
        for member, score in mapping.items():
            self._record(key, "add", candidate_id=member, score=score)

    def pexpireat(self, key: str, when: datetime) -> None:
        self._record(key, "expire", expires_at=round(1000 * when.timestamp()))

    def execute(self) -> list:
        filename = f"{uuid4().hex}.json"
        with self._files.open_output_stream(f"{self._folder}/_{filename}") as stream:
            stream.write("".join(self._lines).encode())
        self._files.move(f"{self._folder}/_{filename}", f"{self._folder}/{filename}")
        self.close()
        return []

    def close(self) -> None:
        """Discard commands that were queued but not executed."""
        self._lines.clear()
        self._steps.clear()

    def _record(self, key: str, command: str, **fields) -> None:
        self._steps[key] += 1
        record = {
            "store_key": key,
            "step": self._steps[key],
            "command": command,
            **fields,
        }
        self._lines.append(json.dumps(record) + "\n")


def create_recording_store(spark: SparkSession, path: str) -> ConnectionFactory:
    """Initialize a recording folder and return a connection factory whose clients write to it."""
    folder = Folder(spark, path)
    folder.touch("_RECORDING")
    return partial(RecordingClient, folder.uri)


def read_recorded_commands(spark: SparkSession, path: str) -> DataFrame:
    """Read the recorded commands, numbered per key, deduplicating any that were resent."""
    records = spark.read.schema(_RECORD_SCHEMA).json(path, mode="FAILFAST").distinct()
    return records.withColumn("expires_at", timestamp_millis("expires_at"))
