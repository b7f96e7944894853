"""Column expressions and DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def utf8(text: Column | str = "text") -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. ``lower`` is much faster, but is equivalent only for ASCII text."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def text_digest() -> Column:
    return xxhash64(utf8())


def document_key() -> Column:
    """Build the (doc_id, digest) join key. It is never null, so rows with a null id still join."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"), text_digest().alias("digest")
    )


def pack_rows(documents: DataFrame) -> DataFrame:
    """Nest rows as (row, document) structs so input columns cannot collide with temporary ones."""
    return documents.select(struct("*").alias("row"), document_key().alias("document"))


def unpack_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Restore the columns nested by ``pack_rows``, overwriting or appending ``result_columns``."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in names}
    columns |= {name: column.alias(name) for name, column in result_columns.items()}
    return df.select(*columns.values())


def hash_sample(df: DataFrame, size: int, *key_columns: Column | str) -> DataFrame:
    """Return up to ``size`` rows with the smallest key hashes, as a deterministic sample.

    A prefilter keeps about twice ``size`` rows, so the final sort stays small.
    """
    key_hash = shiftrightunsigned(xxhash64(*key_columns), 2)
    fraction = min(1.0, (2 * size + 64) / max(df.count(), 1))
    return df.filter(key_hash <= int(fraction * 2**62)).orderBy(key_hash).limit(size)
