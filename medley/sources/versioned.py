"""A keyed, merge-on-read Parquet table with atomic commits.

Each commit writes a new directory, ``<number>-<kind>-<label>``, and becomes visible only once that
directory is marked complete. A failed write therefore leaves the previous state readable, and a job
can read the table while computing the next state. Files are never deleted.

A ``full`` version is a snapshot of the table, a ``changes`` version is the delta from one upsert,
and a ``merged`` version compacts all deltas since the last snapshot.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit, max_by, pmod, struct, xxhash64

from medley.operators.joins import hash_prefixed_join, spread_join
from medley.sources.files import COMPLETE_MARKER, COMPRESSION, Folder
from medley.sources.frames import small_frame

# Optional tombstone column in the input to ``upsert``: a true value deletes the key.
REMOVED_COLUMN = "removed"

# Stores each row's cluster number in the files of a clustered table.
CLUSTER_COLUMN = "cluster_no"

# Once this many deltas are pending, the next upsert compacts them to keep reads fast.
MAX_PENDING_CHANGES = 16

_KEY_BUCKETS = 4096
_VERSION_NAME_PATTERN = re.compile(r"([0-9]{10})-(full|merged|changes)-(.*)")


class _Version(NamedTuple):
    name: str
    number: int
    kind: str
    label: str


def key_bucket(*key: str) -> Column:
    """Return a hash bucket expression for clustering a table on its lookup columns."""
    return pmod(xxhash64(*key), lit(_KEY_BUCKETS))


class VersionedTable:
    """A single-writer table with one row per ``key``.

    ``initial`` provides the table's contents until the first write. ``cluster`` is an optional
    integer expression that files are sorted by, so reads can use Parquet statistics to skip the
    clusters they do not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        cluster: Column | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self._folder = Folder(spark, path)
        self._starts_empty = initial is None
        self._initial = small_frame(spark, [], schema) if initial is None else initial
        self._cluster = cluster

    def is_unwritten(self) -> bool:
        return not self._current()

    def has(self, label: str) -> bool:
        """Return whether ``label`` has been committed. Jobs use this to make writes idempotent."""
        return any(v.label == label and self._is_complete(v) for v in self._versions())

    def read(
        self, keys: DataFrame | None = None, cluster_filter: Column | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted to those matching a row in ``keys``.

        ``keys`` contains key columns, and ``cluster_filter`` is a predicate on ``CLUSTER_COLUMN``.
        Both are applied before versions are merged, so once a key satisfies the predicate, all its
        later versions must too.
        """

        def scan(versions: Sequence[_Version]) -> DataFrame:
            df = self._scan(versions)
            return df if cluster_filter is None else df.filter(cluster_filter)

        current = self._current()
        base = (
            scan([current.pop(0)])
            if current and current[0].kind == "full"
            else self._initial
        )
        base = _filter_by_keys(base, keys).select(*self._initial.columns)
        if not current:
            return base
        changes = _filter_by_keys(scan(current), keys)
        return self._apply(base, self._newest(changes) if len(current) > 1 else changes)

    def most_rows(self) -> int:
        """Return an upper bound on the current row count without merging versions."""
        current = self._current()
        row_count = self._scan(current).count() if current else 0
        return (
            row_count
            if current and current[0].kind == "full"
            else row_count + self._initial.count()
        )

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Read ``keys`` from a table clustered by ``key_bucket``, scanning only their buckets."""
        if self.is_unwritten():
            return self.read(keys)
        buckets = keys.agg(collect_set(self._cluster)).first()[0]
        return self.read(
            keys, expr(f"{CLUSTER_COLUMN} IN ({', '.join(map(str, [-1, *buckets]))})")
        )

    def ever_held(self, *columns: str) -> DataFrame:
        """Return distinct ``columns`` values across the initial rows and all committed versions."""
        df = self._initial.select(*columns)
        if versions := list(filter(self._is_complete, self._versions())):
            df = df.union(self._scan(versions).select(*columns))
        return df.distinct()

    def replace(self, df: DataFrame, label: str) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage.

        Columns outside the table schema are written to this version's files, but ``read`` ignores
        them.
        """
        missing = set(self._initial.columns) - set(df.columns)
        if missing:
            raise ValueError(f"the rows lack the columns {sorted(missing)}")
        return self._commit(df, "full", label)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert, update or delete the keys in ``changes``.

        Compaction rewrites the whole table only once the deltas reach half the snapshot's size.
        """
        if REMOVED_COLUMN not in changes.columns:
            changes = changes.withColumn(REMOVED_COLUMN, lit(False))
        changes = changes.select(*self._initial.columns, REMOVED_COLUMN)
        current = self._current()
        deltas = [version for version in current if version.kind != "full"]
        if not current and self._starts_empty:
            self.replace(
                changes.filter(f"NOT {REMOVED_COLUMN}").drop(REMOVED_COLUMN), label
            )
        elif len(deltas) < MAX_PENDING_CHANGES:
            self._commit(changes, "changes", label)
        elif 3 * self._size(deltas) >= self._size(current):
            self.replace(self._apply(self.read(), changes), label)
        else:
            prior_changes = self._newest(self._scan(deltas)).join(
                changes, self.key, "left_anti"
            )
            self._commit(changes.unionByName(prior_changes), "merged", label)

    def amend(
        self, deleted: DataFrame, label: str, added: DataFrame | None = None
    ) -> None:
        """Delete and add rows in one commit. If a key is in both inputs, ``added`` takes precedence.

        Only the changed rows are written, unless the table still depends on its initial rows. In
        that case a full snapshot is written, making the table directory self-contained.
        """
        changes = deleted.select(
            *self._initial.columns, lit(True).alias(REMOVED_COLUMN)
        )
        if added is not None:
            added = added.select(
                *self._initial.columns, lit(False).alias(REMOVED_COLUMN)
            )
            changes = added.unionByName(changes.join(added, self.key, "left_anti"))
        if any(version.kind == "full" for version in self._current()):
            self.upsert(changes, label)
        else:
            self.replace(self._apply(self.read(), changes), label)

    def superseded(self) -> list[str]:
        """Return the version directories that new readers no longer need, for retention cleanup."""
        current = self._current()
        latest = current[-1].number if current else 0
        return [
            self._path(v)
            for v in self._versions()
            if v.number < latest and v not in current
        ]

    def _versions(self) -> list[_Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self._folder.children())
        )
        return [_Version(m[0], int(m[1]), m[2], m[3]) for m in matches]

    def _current(self) -> list[_Version]:
        """Return the latest snapshot and the active deltas after it, oldest first."""
        current = []
        for version in filter(self._is_complete, reversed(self._versions())):
            if version.kind == "full":
                return [version, *current]
            if not current or current[0].kind == "changes":
                current.insert(0, version)
        return current

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        schema = f"{self.schema}, {REMOVED_COLUMN} boolean, version_no bigint, {CLUSTER_COLUMN} bigint"
        return self.spark.read.schema(schema).parquet(*map(self._path, versions))

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_columns = [name for name in self._initial.columns if name not in self.key]
        latest = max_by(struct(*value_columns, REMOVED_COLUMN), "version_no").alias(
            "newest"
        )
        return changes.groupBy(*self.key).agg(latest).select(*self.key, "newest.*")

    def _apply(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = hash_prefixed_join(base, changes, self.key, "left_anti").select(
            *base.columns
        )
        return unchanged.unionByName(
            changes.filter(f"NOT {REMOVED_COLUMN}").select(*base.columns)
        )

    def _commit(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        # Include incomplete versions so a new version never reuses a failed write's directory.
        version_no = 1 + max(
            (version.number for version in self._versions()), default=0
        )
        name = f"{version_no:010d}-{kind}-{label}"
        output_df = df
        if kind != "full":
            output_df = output_df.withColumn(
                "version_no", lit(version_no).cast("bigint")
            )
        if self._cluster is not None:
            output_df = output_df.withColumn(
                CLUSTER_COLUMN, self._cluster.cast("bigint")
            )
            output_df = output_df.hint(
                "rebalance", CLUSTER_COLUMN
            ).sortWithinPartitions(CLUSTER_COLUMN)
        output_df.write.parquet(f"{self._folder.path}/{name}", compression=COMPRESSION)
        self._folder.touch(f"{name}/{COMPLETE_MARKER}")
        return self.spark.read.schema(df.schema).parquet(f"{self._folder.path}/{name}")

    def _size(self, versions: Sequence[_Version]) -> int:
        return sum(self._folder.size(version.name) for version in versions)

    def _is_complete(self, version: _Version) -> bool:
        return self._folder.exists(f"{version.name}/{COMPLETE_MARKER}")

    def _path(self, version: _Version) -> str:
        return f"{self._folder.path}/{version.name}"


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    return df if keys is None else spread_join(df, keys, keys.columns, "left_semi")
