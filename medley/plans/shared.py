"""Input loaders shared across job modules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from medley.config import Product
from medley.operators.ownership import with_rank_and_owner
from medley.operators.ranking import top_k
from medley.operators.serving import live
from medley.operators.text_snapshots import (
    DATED_LIST_KEY,
    explode_list_members,
    snapshot_lists,
)
from medley.sources.snapshots import SnapshotStore
from medley.sources.tables import Tables


def served_lists(
    tables: Tables,
    as_of: datetime,
    cap: int | None = None,
    only: Sequence[Product] | None = None,
) -> DataFrame:
    """Return the served rows live at ``as_of``, ranked and tagged with product and item."""
    members = live(tables.served, as_of)
    return with_rank_and_owner(members, tables.catalog, tables.products, cap, only)


def snapshot_history(
    tables: Tables, snapshot_dir: str | None, product: str | None = None
) -> DataFrame:
    """Return ranked rows from all snapshots, optionally filtered to one product.

    Reads the folders under ``snapshot_dir`` if set, otherwise the snapshot_lines table.
    """
    if snapshot_dir is not None:
        store = SnapshotStore(tables.spark, snapshot_dir)
        rows = store.read(s for s in store.completed() if product in (None, s.product))
        return top_k(rows.drop("item_id"), DATED_LIST_KEY, None)
    lines = tables["snapshot_lines"]
    if product is not None:
        lines = lines.filter(col("product") == product)
    return explode_list_members(snapshot_lists(lines))
