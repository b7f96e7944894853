"""Parquet snapshots partitioned by product and run date."""

import re
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from medley.session import setting
from medley.sources.files import COMPLETE_MARKER, COMPRESSION, Folder
from medley.sources.frames import small_frame

# Lists are stored as one row per candidate, so a popular song's list can span many files.
BLENDED_SCHEMA = (
    "item_id string, store_key string, candidate_id string, score double,"
    " product string, run_date date"
)
# Within a list, rank is either set on every row or null on every row.
RANKED_SCHEMA = f"{BLENDED_SCHEMA}, rank int"
IMPORTED_SCHEMA = (
    "store_key string, line_no bigint, candidate_id string, score double, rank int,"
    " product string, run_date date"
)

# Staging folder for in-progress and failed writes. Readers ignore it.
ATTEMPTS_DIR = "_attempts"

# Maximum number of snapshots a task writes concurrently before falling back to sorting its rows.
OPEN_SNAPSHOTS = 32

# Characters that Spark escapes as %XX in partition folder names.
_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


class IncompleteSnapshot(RuntimeError):
    """Raised when a snapshot is missing or only partially written."""


class SnapshotId(NamedTuple):
    product: str
    run_date: date

    @property
    def folder(self) -> str:
        product = _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", self.product
        )
        return f"product={product}/run_date={self.run_date.isoformat()}"


class SnapshotStore:
    """Versioned snapshots stored under ``root/product=<name>/run_date=<day>/``.

    Reads use the latest complete version of each partition.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = BLENDED_SCHEMA):
        self.spark = spark
        self.root = root
        self._no_rows = small_frame(spark, [], schema)
        self._folder = Folder(spark, root)

    def write(self, df: DataFrame, snapshots: Iterable[SnapshotId]) -> None:
        """Replace the given snapshots with the matching rows of ``df`` in a single pass.

        A given snapshot with no matching rows becomes empty. All other snapshots are unchanged.

        Each attempt writes to its own staging folder. In a shared one, Spark's job commit would
        also pick up committed task output from a crashed or still-running application.
        """
        attempt_dir = f"{ATTEMPTS_DIR}/{uuid4().hex}"
        writer = df.select(*self._no_rows.columns).write.partitionBy(
            "product", "run_date"
        )
        with setting(
            self.spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_SNAPSHOTS + 1
        ):
            writer.parquet(f"{self.root}/{attempt_dir}", compression=COMPRESSION)
        for folder in (snapshot.folder for snapshot in snapshots):
            version = f"{folder}/version={self._folder.next_version(folder)}"
            if self._folder.exists(f"{attempt_dir}/{folder}"):
                self._folder.promote(f"{attempt_dir}/{folder}", version)
            self._folder.touch(f"{version}/{COMPLETE_MARKER}")

    def is_complete(self, snapshot: SnapshotId) -> bool:
        return self._folder.newest_version(snapshot.folder) is not None

    def started(self) -> list[SnapshotId]:
        """Return all snapshots that have a partition folder, complete or not."""
        return [
            SnapshotId(unquote(product), date.fromisoformat(run_date))
            for product in self._folder.values_of("product")
            for run_date in self._folder.values_of("run_date", f"product={product}")
        ]

    def completed(self) -> list[SnapshotId]:
        """Return all snapshots that have a complete, readable version."""
        return list(filter(self.is_complete, self.started()))

    def read(self, snapshots: Iterable[SnapshotId]) -> DataFrame:
        """Read the given snapshots, raising ``IncompleteSnapshot`` if any is missing or partial."""
        paths = {s.folder: self._folder.newest_version(s.folder) for s in snapshots}
        if incomplete_folders := [
            folder for folder, path in paths.items() if path is None
        ]:
            raise IncompleteSnapshot(
                f"not complete in {self.root}: {', '.join(incomplete_folders)}"
            )
        if not paths:
            return self._no_rows
        reader = self.spark.read.schema(self._no_rows.schema).option(
            "basePath", self.root
        )
        return reader.parquet(*paths.values()).select(*self._no_rows.columns)
