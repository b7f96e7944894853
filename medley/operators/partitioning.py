"""Repartition by row count so that task size stays constant as the input grows.

Spark sizes tasks by compressed bytes, and scores compress very well. They need many times more
memory in a sort or a hash table, and a blend then expands each score into one row per product.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from medley.operators.ranking import get_slice_rows
from medley.session import setting

# Target number of rows per task. The session setting overrides the default.
TASK_ROWS_SETTING = "spark.medley.taskRows"
TASK_ROWS = 500_000

# Expected number of sampled rows for a list at the long-list threshold.
_SAMPLES_PER_LONG_LIST = 100

# Long-list keys are inlined in the query plan, so only this many of the longest lists are split.
_MAX_LONG_LISTS = 4_096

# A transformation that processes each list in a DataFrame independently.
ListTransform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` rows, at least the session's shuffle partition count."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / rows_per_task),
    )


def repartition_for_rows(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition about ``row_count`` rows to group or join on ``keys``, assuming no key skew."""
    if row_count <= get_slice_rows(rows):
        return rows
    return rows.repartition(task_count(rows.sparkSession, row_count), *keys)


def sized_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Set the shuffle partition count for ``rows`` rows, for actions run inside the context.

    Unlike ``repartition_for_rows``, this still allows map-side aggregation, broadcast joins and
    skew join optimization.
    """
    return setting(spark, "spark.sql.shuffle.partitions", task_count(spark, rows))


@dataclass(frozen=True)
class ListLayout:
    """Skew-aware partitioning for a table of lists with one row per ``key`` and ``candidate_id``.

    A short list stays in one partition, where it can be grouped, joined and ranked without another
    shuffle. Long lists are also partitioned by candidate. The sizes are estimates: they only affect
    partitioning, never which rows are processed.
    """

    key: str
    rows: int
    long_rows: int
    long_keys: Sequence[str]

    @classmethod
    def of(cls, lists: DataFrame, key: str) -> "ListLayout":
        """Estimate list sizes by sampling the key column in a single pass."""
        slice_rows = get_slice_rows(lists)
        fraction = min(1.0, _SAMPLES_PER_LONG_LIST / slice_rows)
        sampled = lists.select(key).sample(fraction, seed=0)
        sizes = sampled.groupBy(key).agg(
            expr(f"ceil(count(*) / {fraction!r}D) AS size")
        )
        long_list = (
            f"if(size > {slice_rows} AND {key} IS NOT NULL, struct(size, {key}), NULL)"
        )
        long_keys = f"slice(sort_array(collect_list({long_list}), false).{key}, 1, {_MAX_LONG_LISTS})"
        agg_exprs = (
            "coalesce(sum(size), 0)",
            f"coalesce(sum({long_list}.size), 0)",
            long_keys,
        )
        return cls(key, *sizes.selectExpr(*agg_exprs).first())

    def short(self, rows: DataFrame, key: str | None = None) -> DataFrame:
        """Select and repartition short-list rows, or those of a table joined to them on ``key``."""
        key = key or self.key
        if self.long_keys:
            rows = rows.filter(isnull(key) | ~col(key).isin(self.long_keys))
        return repartition_for_rows(rows, [key], self.rows - self.long_rows)

    def long(self, rows: DataFrame) -> DataFrame:
        """Select long-list rows and repartition them by key and candidate."""
        rows = rows.filter(col(self.key).isin(self.long_keys))
        return repartition_for_rows(rows, [self.key, "candidate_id"], self.long_rows)

    def apply(self, rows: DataFrame, transform: ListTransform) -> DataFrame:
        """Apply ``transform`` to short and long lists separately and union the results."""
        parts = (
            [self.short(rows), self.long(rows)]
            if self.long_keys
            else [self.short(rows)]
        )
        return union_all(map(transform, parts))


def transform_per_list(
    rows: DataFrame, key: str, transform: ListTransform, short_rows: int | None = None
) -> DataFrame:
    """Apply ``transform`` using the input's ``ListLayout``. Stage expensive inputs first.

    If no list is long, pass the row count as ``short_rows`` to skip the sampling pass.
    """
    layout = (
        ListLayout.of(rows, key)
        if short_rows is None
        else ListLayout(key, short_rows, 0, [])
    )
    return layout.apply(rows, transform)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
