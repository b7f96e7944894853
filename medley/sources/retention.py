"""Find stale output folders that readers no longer need, using only filesystem metadata."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import SparkSession

from medley.sources.files import COMPLETE_MARKER, Folder
from medley.sources.snapshots import ATTEMPTS_DIR, SnapshotStore
from medley.sources.stored import open_serving_table


def find_stale_folders(
    spark: SparkSession, out_dir: str, retention_cutoff: date, modified_cutoff: datetime
) -> Iterator[tuple[str, str]]:
    """Yield (path, reason) for each stale folder.

    Incomplete folders modified after ``modified_cutoff`` are skipped, as they may still be in use.
    """
    root = Folder(spark, f"{out_dir}/snapshots")
    store = SnapshotStore(spark, root.path)
    latest_run_dates = dict(sorted(store.completed()))
    incomplete_folders = [
        f"{ATTEMPTS_DIR}/{name}" for name in root.children(ATTEMPTS_DIR)
    ]
    for snapshot in store.started():
        current_path = root.newest_version(snapshot.folder)
        for version in root.versions(snapshot.folder):
            path = f"{root.path}/{version}"
            if not root.exists(f"{version}/{COMPLETE_MARKER}"):
                incomplete_folders.append(version)
            elif path != current_path:
                yield path, "superseded"
            elif (
                retention_cutoff
                >= snapshot.run_date
                != latest_run_dates[snapshot.product]
            ):
                yield path, "aged"
    for name in incomplete_folders:
        if root.modified_at(name) <= modified_cutoff and _contains_data(root, name):
            yield f"{root.path}/{name}", "abandoned"
    for path in open_serving_table(spark, out_dir).superseded():
        yield path, "superseded"


def _contains_data(root: Folder, name: str) -> bool:
    """Return whether a folder is large enough to contain data files.

    A completed attempt leaves only a marker and its checksum, smaller than any Parquet file.
    """
    return root.size(name) > 64
