"""Parse text snapshot lines into lists and their members.

Each list is a single line, so it is sorted and ranked within its row and members are never
shuffled. Lines are deduplicated first, and members are parsed only for the lines that remain.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, to_date

from medley.functions import tuple_text

DATED_LIST_KEY = ["store_key", "product", "run_date"]

_LIST_COLUMNS = ("product", "run_date", "store_key", "line_no", "pairs")


def filter_lines_by_day(lines: DataFrame, day: date) -> DataFrame:
    return lines.filter(f"run_day = '{day:%Y%m%d}'")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines unchanged."""
    return lines.filter(~tuple_text.is_well_formed(col("line")))


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into (product, run_date, store_key, line_no, pairs)."""
    line = col("line")
    return lines.filter(tuple_text.is_well_formed(line)).select(
        "product",
        to_date("run_day", "yyyyMMdd").alias("run_date"),
        tuple_text.extract_key(line).alias("store_key"),
        "line_no",
        tuple_text.extract_pairs(line).alias("pairs"),
    )


def get_latest_lists(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's latest list by run date and line number, with a count of ``versions``."""
    value_cols = ", ".join(name for name in _LIST_COLUMNS if name not in keys)
    latest = expr(f"max_by(struct({value_cols}), struct(run_date, line_no)) AS newest")
    grouped = lists.groupBy(*keys).agg(latest, count("*").alias("versions"))
    return grouped.select(*keys, "newest.*", "versions")


def drop_empty_lists(lists: DataFrame) -> DataFrame:
    return lists.filter("pairs <> ''")


def snapshot_lists(lines: DataFrame) -> DataFrame:
    """Keep the latest list per key, product and run date, then drop empty lists."""
    return drop_empty_lists(
        get_latest_lists(parse_snapshot_lines(lines), DATED_LIST_KEY)
    ).drop("versions")


def explode_list_members(lists: DataFrame) -> DataFrame:
    """Explode ``pairs`` into one row per candidate, with its score and its rank in the list."""
    other_cols = [name for name in lists.columns if name != "pairs"]
    members = posexplode(tuple_text.parse_members(col("pairs"))).alias(
        "place", "member"
    )
    return lists.select(*other_cols, members).selectExpr(
        *other_cols, "member.*", "place + 1 AS rank"
    )


def to_list_updates(lists: DataFrame, cap: int | None) -> DataFrame:
    """Convert ``pairs`` to the update columns used for publishing: (replaces, members).

    ``members`` holds the top ``cap`` entries with a positive score. ``replaces`` is true whenever
    the input list is non-empty, even if none of its entries qualify as members.
    """
    members = F.filter(
        tuple_text.parse_members(col("pairs")), lambda member: member["score"] > 0
    )
    if cap is not None:
        members = F.slice(members, 1, cap)
    return lists.withColumns(
        {"replaces": expr("pairs <> ''"), "members": members}
    ).drop("pairs")


def get_updates_for_day(lines: DataFrame, day: date, cap: int | None) -> DataFrame:
    """Return ``to_list_updates`` for one day. If products share a key, the last write wins."""
    return to_list_updates(
        get_latest_lists(
            parse_snapshot_lines(filter_lines_by_day(lines, day)), ["store_key"]
        ),
        cap,
    )
