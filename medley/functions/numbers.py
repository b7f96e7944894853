"""Column expressions for validating and bucketing upstream scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Scores within this absolute tolerance are considered equal.
SCORE_TOLERANCE = 1e-12


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    return expr(f"{column} > double('-inf') AND {column} < double('inf')")


def finite_or_zero(column: str) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return when(is_finite(column), col(column)).otherwise(0.0)


def score_bucket(score_sql: str) -> Column:
    """Map a SQL score expression to a monotonic log-scale bucket, with 256 buckets per doubling.

    This allows range partitioning without sampling the scores first.
    """
    return expr(
        f"floor(signum({score_sql}) * 256 * log2(1 + least(abs({score_sql}), 1e12D) * 1e9D))"
    )
