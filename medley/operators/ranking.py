"""Rank rows within groups without sorting an entire large group in a single task.

A sort order is a sequence of non-null SQL expressions, each sorted ascending. Negate a numeric
expression to sort it descending.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from medley.sources.workspace import stage

RANK_ORDER = ("-score", "candidate_id")

# One task ranks up to about SLICE_ROWS rows of a group, unless the session setting overrides it.
# Slices grow if a table would need more than MAX_SLICE_BOUNDARIES, which bounds broadcast size.
SLICE_ROWS_SETTING = "spark.medley.sliceRows"
SLICE_ROWS = 100_000
MAX_SLICE_BOUNDARIES = 2**16

# Salted pre-ranking adds a shuffle of all groups, so it only runs above this many slices of rows.
_SLICES_PER_SAMPLE_GROUP = 100


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    k: int | None,
    order_by: Sequence[str] = RANK_ORDER,
    rank: str = "rank",
    input_files: int = 0,
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1, or all rows if ``k`` is None.

    ``order_by`` must break all ties. For a small ``k``, Spark limits each group to ``k`` rows per
    input partition before the shuffle, which shrinks skewed groups. If there are so many partitions
    that the result is still too large, a salted partial top-k runs first. Spark does not push down
    the limit for a larger ``k``, so that case uses ``rank_in_groups``.

    If ``df`` comes directly from a scan rather than a shuffle, pass its number of ``input_files``.
    """
    conf = df.sparkSession.conf
    if k is None or k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        ranked = rank_in_groups(df, keys, order_by, rank)
        if k is not None:
            ranked = ranked.filter(f"{rank} <= {k}")
        return ranked.withColumn(rank, F.expr(f"int({rank})"))

    def limit_per_group(input_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(*map(F.expr, order_by))
        return input_df.withColumn(rank, row_number().over(window)).filter(
            f"{rank} <= {k}"
        )

    max_group_rows = k * max(int(conf.get("spark.sql.shuffle.partitions")), input_files)
    num_salts = math.ceil(
        max_group_rows / (_SLICES_PER_SAMPLE_GROUP * get_slice_rows(df))
    )
    if num_salts > 1:
        salted = df.withColumn("_heat", spark_partition_id() % num_salts)
        df = limit_per_group(salted, [*keys, "_heat"]).select(*df.columns)
    return limit_per_group(df, keys)


def top_k_per_list(
    df: DataFrame, keys: Sequence[str], k: int | None, rank: str = "rank"
) -> DataFrame:
    """Run ``top_k`` with a hash as the leading sort key, for lists that often share a first key."""
    hashed = df.withColumn("_list", xxhash64(*keys))
    return top_k(hashed, ["_list", *keys], k, rank=rank).drop("_list")


def with_store_key_hash(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add ``key_hash`` and return the DataFrame and its keys for ranking by ``store_key``.

    The hash comes first because store keys share long prefixes, which slow down sort comparisons.
    """
    return df.withColumn("key_hash", xxhash64("store_key")), ["key_hash", "store_key"]


def rank_in_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = RANK_ORDER,
    rank: str = "rank",
) -> DataFrame:
    """Add each row's exact rank in its group: 1 plus the number of rows strictly before it.

    Large groups are range-partitioned into slices. Slices are ranked in separate tasks, then offset
    by the row count of the preceding slices. ``df`` is evaluated several times and must be
    deterministic; stage it first if it is expensive to compute.
    """
    slice_rows = get_slice_rows(df)
    row_count = df.count()
    if row_count <= slice_rows:
        return df.withColumn(rank, _rank_within(keys, order_by).cast("bigint"))

    sliced = _slice_groups(df, keys, order_by, row_count, slice_rows)
    sizes = (
        sliced.filter("_is_cut").groupBy(*keys, "_slice").agg(count("*").alias("_rows"))
    )
    running_total = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = sizes.select(
        *keys, "_slice", (running_total - col("_rows")).alias("_before")
    )

    local_rank = _rank_within(["_slice", "_salt", *keys], order_by)
    return sliced.join(broadcast(offsets), [*keys, "_slice"], "left").select(
        *df.columns, (F.expr("coalesce(_before, 0L)") + local_rank).alias(rank)
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum within each group.

    Nulls are ignored, and ``order_by`` must break all ties. Large groups are sliced as in
    ``rank_in_groups``, and each slice starts from the maximum of the preceding slices. ``df`` is
    evaluated several times.
    """

    def cumulative_max(*group_keys: str) -> Column:
        window = Window.partitionBy(*group_keys).orderBy(*map(F.expr, order_by))
        return F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    slice_rows = get_slice_rows(df)
    row_count = df.count()
    if row_count <= slice_rows:
        return df.withColumn(column, cumulative_max(*keys))

    sliced = _slice_groups(df, keys, order_by, row_count, slice_rows)
    maxima = (
        sliced.filter("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(F.max(column).alias("_peak"))
    )
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_maxima = maxima.select(
        *keys, "_slice", F.max("_peak").over(preceding).alias("_before")
    )
    sliced = sliced.join(broadcast(prior_maxima), [*keys, "_slice"], "left")
    combined_max = greatest("_before", cumulative_max("_slice", *keys))
    return sliced.withColumn(column, combined_max).select(*df.columns)


def number_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add 1-based row numbers to a few very large groups using one range-partitioned sort.

    ``key`` must have low cardinality: no more values than the configuration has rows. Rows are
    numbered per partition, then offset by their group's row count in the preceding partitions.
    """
    sort_cols = [col(key), *map(F.expr, order_by)]
    partitioned = (
        df.repartitionByRange(num_partitions, *sort_cols)
        if num_partitions
        else df.repartitionByRange(*sort_cols)
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_cols)
    index_cols = {"_part": spark_partition_id(), "_id": monotonically_increasing_id()}
    indexed = stage(sorted_df.withColumns(index_cols))
    stats = indexed.groupBy(key, "_part").agg(
        F.expr("min(_id) _first"), F.expr("count(*) _rows")
    )
    running_total = F.sum("_rows").over(Window.partitionBy(key).orderBy("_part"))
    offsets = stats.select(
        key, "_part", (running_total - F.expr("_rows + _first - 1")).alias("_shift")
    )
    numbered = indexed.join(broadcast(offsets), [key, "_part"])
    return numbered.selectExpr(*df.columns, f"_id + _shift AS {output_col}")


def collect_ranked_lists(
    ranked: DataFrame, keys: Sequence[str], element_expr: str, output_col: str
) -> DataFrame:
    """Collect the output of a capped ``top_k`` into one array per group, in rank order."""
    array_expr = (
        f"sort_array(collect_list(struct(rank, {element_expr} AS element))).element"
    )
    return ranked.groupBy(*keys).agg(F.expr(array_expr).alias(output_col))


def get_slice_rows(df: DataFrame) -> int:
    """Return the session's limit on how many rows of one group a task may sort."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS)))


def _rank_within(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    # Spark first compares an 8-byte prefix of the leading key, so a hash resolves most comparisons.
    return F.rank().over(
        Window.partitionBy(xxhash64(*keys), *keys).orderBy(*map(F.expr, order_by))
    )


def _slice_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_count: int,
    slice_rows: int,
) -> DataFrame:
    """Add ``_slice``, which increases with the sort order, and ``_salt``, which only splits ties.

    Slice boundaries are sampled by row hash, so a group gets them in proportion to its size and
    most groups get none. Rows that tie with a boundary form their own slice. They all share one
    rank, so even a very large tie can be salted across many tasks.
    """
    sample_size = min(
        MAX_SLICE_BOUNDARIES // 2, 4 * math.ceil(row_count / slice_rows), row_count
    )
    sort_fields = ", ".join(f"{expr} AS _{i}" for i, expr in enumerate(order_by))
    keyed = df.select(
        "*",
        F.expr(f"struct({sort_fields}) AS _place"),
        xxhash64(*df.columns).alias("_draw"),
    )
    boundaries = (
        keyed.filter(f"pmod(_draw, {row_count // sample_size}) = 0")
        .select("_draw", *keys, "_place")
        .orderBy("_draw", *keys, "_place")
        .limit(2 * sample_size)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_set(_place)) AS _cuts"))
    )

    # Binary search for the number of boundaries at or before each row, one projection per bit.
    sliced = keyed.join(broadcast(boundaries), list(keys), "left").withColumn(
        "_passed", lit(0)
    )
    for bit in reversed(range((2 * sample_size).bit_length())):
        boundary_reached = f"get(_cuts, _passed + {2**bit - 1}) <= _place"
        sliced = sliced.withColumn(
            "_passed", F.expr(f"_passed + if({boundary_reached}, {2**bit}, 0)")
        )

    on_boundary = "get(_cuts, _passed - 1) = _place"
    return sliced.select(
        *df.columns,
        F.expr("_cuts IS NOT NULL AS _is_cut"),
        F.expr(f"2 * _passed - if({on_boundary}, 1, 0) AS _slice"),
        F.expr(f"if({on_boundary}, pmod(hash(_draw), {sample_size}), 0) AS _salt"),
    )
