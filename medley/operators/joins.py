"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from medley.sources.workspace import stage

# Approximate number of members on each side of a self-join tile.
TILE_ROWS = 512

# Approximate number of input rows of one key per task in a fan-out join.
FAN_OUT_ROWS = 2_048


def spread_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, splitting hot keys of ``rows`` across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come straight from a
    shuffle and the next step does not depend on the join's partitioning. A lookup table grouped by
    the join key, or a later ranking by that key, silently disables the splitting. Adding a derived
    column to the join key gives the join its own shuffles, so both conditions always hold.

    No join hints are used: Spark still broadcasts ``other`` when it is small enough. ``how`` is
    inner, left, left_semi or left_anti.
    """
    if how in ("left_semi", "left_anti"):
        # The right side cannot be split, so deduplicate it before the shuffle.
        other = other.select(*on).distinct()
    if how != "inner":
        return hash_prefixed_join(rows, other, on, how)
    # An inner join may broadcast ``rows`` instead, leaving one task to emit the entire hot key. A
    # left join cannot, and the optimizer keeps it outer as long as the filter reads both sides.
    other = _with_key_hash(other, on).withColumn("_match", col("_spread"))
    joined = _with_key_hash(rows, on).join(other, ["_spread", *on], "left")
    return joined.filter("_match <=> _spread").drop("_spread", "_match")


def hash_prefixed_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with a hash of the first join key as the leading sort key.

    Sorts first compare an 8-byte prefix of the leading key, which most store keys have in common.
    """
    joined = _with_key_hash(rows, on).join(
        _with_key_hash(other, on), ["_spread", *on], how
    )
    return joined.drop("_spread")


def salted_fan_out_join(
    rows: DataFrame,
    lists: DataFrame,
    key: str,
    salt_by: str,
    task_rows: int = FAN_OUT_ROWS,
) -> DataFrame:
    """Inner-join each of ``rows`` to every entry of its list, salting hot keys.

    AQE detects skew from a join's input bytes, so it misses keys that only become large after the
    fan-out. Here each key's row count determines its number of salts, and its list is replicated
    for each salt. ``rows`` is read twice.
    """
    salt_counts = rows.groupBy(key).agg(expr(f"ceil(count(*) / {task_rows}) AS _salts"))
    hot_keys = stage(salt_counts.filter("_salts > 1"))
    row_salt = expr(f"pmod(xxhash64({salt_by}), coalesce(_salts, 1))")
    all_salts = expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    salted = (
        spread_join(rows, hot_keys, [key], "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    replicated = (
        spread_join(lists, hot_keys, [key], "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return spread_join(salted, replicated, [key, "_salt"]).drop("_salt")


def tiled_pairs(
    rows: DataFrame, group_col: str, size_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pair the ``member`` values that share a group, as (group, low, high) with low < high.

    ``size_col`` holds the group's row count. Large groups are split into square tiles that are
    joined in separate tasks, so no task pairs a whole group. The output is still quadratic in the
    group size, so callers should first filter to the groups whose pairs they need.
    """
    tiled = rows.filter(f"{size_col} > 1").selectExpr(
        group_col,
        "member",
        f"int(ceil({size_col} / {tile_rows})) AS tiles",
        "int(pmod(xxhash64(member), tiles)) AS own_tile",
    )
    tiled = tiled.withColumn("other_tile", expr("explode(sequence(0, tiles - 1))"))
    left = tiled.selectExpr(
        group_col, "own_tile AS across", "other_tile AS down", "member AS low"
    )
    right = tiled.selectExpr(
        group_col, "other_tile AS across", "own_tile AS down", "member AS high"
    )
    # Use a fixed partition count, because tiles are small in bytes however many pairs they yield.
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = [group_col, "across", "down"]
    pairs = left.repartition(partitions, *tile_key).join(
        right.repartition(partitions, *tile_key), tile_key
    )
    return pairs.filter("low < high").select(group_col, "low", "high")


def _with_key_hash(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    return rows.withColumn("_spread", expr(f"hash(string({on[0]}))"))
