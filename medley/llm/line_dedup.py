"""Remove boilerplate: lines that recur in many documents, such as menus and licence notices."""

from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    posexplode,
    split,
    xxhash64,
)

from medley.llm.documents import ascii_lower, document_key, pack_rows, unpack_rows
from medley.operators.joins import spread_join
from medley.sources.workspace import stage

MIN_DOCUMENTS = 10
MIN_LENGTH = 1

# Use 128 bits in total, since a corpus can have enough lines for 64-bit hashes to collide.
_LINE_HASH_COLUMNS = ["hash_a", "hash_b"]


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = MIN_LENGTH,
    with_counts: bool = False,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents, keeping every row.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. Lines shorter than
    ``min_length`` characters after trimming are always kept. Retained lines keep their original
    order and content. ``with_counts`` adds ``n_lines`` (before removal) and ``n_dropped``.

    A null or empty text counts as one empty line. A text is returned unchanged if no lines are
    removed, and becomes empty if all are. Duplicate rows count as one document and are all
    returned. Runtime is linear in the text length. Empty input returns no rows.
    """
    drop_positions = stage(
        _find_positions_to_drop(documents, min_documents, min_length)
    )
    # Use a shuffle hash join so that the texts are streamed instead of sorted.
    joined = spread_join(
        pack_rows(documents), drop_positions.hint("shuffle_hash"), ["document"], "left"
    )
    joined = joined.select("row", "dropped", _lines("row.text").alias("lines"))
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    output_columns = {
        "text": expr(
            f"if(dropped IS NULL, row.text, array_join({retained_lines_expr}, chr(10)))"
        )
    }
    if with_counts:
        output_columns["n_lines"] = expr("bigint(size(lines))")
        output_columns["n_dropped"] = expr("bigint(coalesce(array_size(dropped), 0))")
    return unpack_rows(joined, **output_columns)


def _find_positions_to_drop(
    documents: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return (document, dropped) for documents with lines to drop. Lines are shuffled as hashes."""
    hashes = [xxhash64(lit(name), "key").alias(name) for name in _LINE_HASH_COLUMNS]
    lines = stage(
        documents.select(document_key().alias("document"), "text")
        .select("document", posexplode(_lines("text")).alias("position", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .withColumn("key", ascii_lower(col("line")))
        .select("document", "position", length("line").alias("length"), *hashes)
    )
    lines = lines.filter(col("length") >= min_length).drop("length")
    document_counts = lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        count_distinct("document").alias("documents")
    )
    frequent_hashes = stage(document_counts.filter(col("documents") >= min_documents))
    lines_to_drop = spread_join(lines, frequent_hashes, _LINE_HASH_COLUMNS, "left_semi")
    return lines_to_drop.groupBy("document").agg(
        collect_set("position").alias("dropped")
    )


def _lines(text_column: str) -> Column:
    return split(coalesce(text_column, lit("")), "\n")
