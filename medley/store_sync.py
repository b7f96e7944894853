"""Sync a serving table to a sorted-set store, writing only the keys that differ."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from medley.config import validate_expiry
from medley.operators import serving
from medley.operators.joins import spread_join
from medley.operators.partitioning import sized_shuffle_partitions
from medley.sources.file_store import FileStore
from medley.sources.store import (
    ConnectionFactory,
    fetch_members,
    replace_lists,
    send_updates,
)
from medley.sources.versioned import VersionedTable
from medley.sources.workspace import stage


def guard_live_store(connect: ConnectionFactory, expires_at: datetime) -> None:
    """Reject an expiry in the past, unless the store is a ``FileStore``, which has no clock."""
    if not isinstance(connect, FileStore):
        validate_expiry(expires_at)


def push_table(
    table: VersionedTable, connect: ConnectionFactory, as_of: datetime
) -> DataFrame:
    """Sync the store to match the serving table rows that are unexpired at ``as_of``.

    Only keys that have ever appeared in the table are compared, so model keys are unaffected. The
    diff uses the store's current state, so a rerun or retry applies only the remaining changes.
    Returns the ``action`` required for each key.
    """
    with sized_shuffle_partitions(table.spark, table.most_rows()):
        target = serving.to_store_state(stage(serving.live(table.read(), as_of)), as_of)
        current = fetch_members(table.ever_held(*serving.LIST_KEY), connect)
        actions = stage(serving.diff_store_states(current, target))

        upserts = actions.filter("action IN ('create', 'replace')")
        replace_lists(
            stage(spread_join(target, upserts, serving.LIST_KEY, "left_semi")), connect
        )
        deletes_and_expiries = actions.filter(
            "action IN ('delete', 'expire')"
        ).withColumns(
            {
                "replaces": expr("action = 'delete'"),
                "members": array().cast(
                    "array<struct<candidate_id: string, score: double>>"
                ),
            }
        )
        send_updates(deletes_and_expiries, connect, col("expires_at"))
    return actions.drop("expires_at")
